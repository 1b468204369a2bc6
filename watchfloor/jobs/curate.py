"""Main ETL job: validate, quarantine, enrich and aggregate alerts, then publish the six curated tables."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.concurrency import run_concurrently
from watchfloor.operators.enrich import add_calendar_fields, alerts_enriched
from watchfloor.operators.periods import filter_reporting_period
from watchfloor.operators.quality import (
    check_export_schemas,
    quarantined_alerts,
    filter_valid_alerts,
)
from watchfloor.operators.reconcile import count_stage_rows
from watchfloor.operators.summaries import (
    build_summary_tables,
    build_summary_aggregates,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    ANALYST_SCHEMA,
    ASSET_SCHEMA,
    LONG,
    RAW_EXPORT_SCHEMAS,
    table,
)
from watchfloor.sources.csv_exports import CsvExportReader
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.scratch import materialize
from watchfloor.sources.stores import ParquetStore, TableStore

logger = logging.getLogger(__name__)

RUN_SCHEMA = table(run_id=LONG)


def curate(
    alerts: DataFrame,
    assets: DataFrame,
    roster: DataFrame,
    store: TableStore,
    policy: Policy = DEFAULT_POLICY,
    period_end: date | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the six curated tables and ``quarantine``, and return all seven stored tables.

    Summaries are computed from the stored wide table, so the joins run once and the tables are consistent.
    If ``period_end`` is set, the curated tables cover only the reporting period. The quarantine is never
    filtered by period and is always Parquet, because its rejection reasons are an array column.
    """
    valid_df = filter_valid_alerts(alerts, policy.quality_rules)
    if period_end is not None:
        valid_df = filter_reporting_period(
            add_calendar_fields(valid_df), period_end, policy.period_days
        )
    rejected_df = quarantined_alerts(alerts, policy.quality_rules)

    def write_enriched() -> DataFrame:
        wide_df = alerts_enriched(
            valid_df, assets, roster, policy, by_date=store.can_partition
        )
        return store.write("alerts_enriched", wide_df, by_date=True, gathered=True)

    enriched_df, quarantine_df = run_concurrently(
        store.spark,
        write_enriched,
        lambda: ParquetStore(store.spark, store.folder).write(
            "quarantine", rejected_df.hint("rebalance")
        ),
    )
    summaries = store.write_all(
        build_summary_tables(*build_summary_aggregates(enriched_df))
    )
    return {"quarantine": quarantine_df, "alerts_enriched": enriched_df, **summaries}


def curate_from_csv(
    raw_dir: str,
    store: TableStore,
    policy: Policy = DEFAULT_POLICY,
    multiline: bool = False,
    locations: Mapping[str, str] | None = None,
    names: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Curate the CSV exports in ``raw_dir``, and return the row count of every stage.

    Reads the ``alerts``, ``assets`` and ``roster`` subdirectories, unless ``locations`` overrides one with
    a file, directory or glob relative to ``raw_dir``. A schema mismatch does not fail the load: the file
    is recorded in the ``schema_report`` table, and its rows are validated against the quality rules.
    For files restored from line archives, ``names`` maps each dataset to its ``get_archived_file_names`` result.
    """
    spark = store.spark
    paths = {
        dataset: f"{raw_dir}/{(locations or {}).get(dataset, dataset)}"
        for dataset in RAW_EXPORT_SCHEMAS
    }
    readers = {
        dataset: CsvExportReader(spark, path, multiline, (names or {}).get(dataset))
        for dataset, path in paths.items()
    }
    alerts, assets, roster = run_concurrently(
        spark,
        readers["alerts"].alerts,
        lambda: materialize(readers["assets"].read(ASSET_SCHEMA.names)),
        lambda: materialize(readers["roster"].read(ANALYST_SCHEMA.names)),
    )
    tables, ingested_count, _ = run_concurrently(
        spark,
        lambda: curate(alerts, assets, roster, store, policy),
        alerts.count,
        lambda: _write_schema_report(readers, ParquetStore(spark, store.folder)),
    )
    # Derive counts from the quarantine and the stored total to avoid rescanning the large tables.
    rejected_count_df = tables.pop("quarantine").selectExpr("count(*) AS rejected")
    validation_counts_df = rejected_count_df.selectExpr(
        f"stack(3, 'ingested', {ingested_count}L, 'valid', {ingested_count} - rejected, 'quarantined', rejected)"
    )
    del tables["alerts_enriched"]
    enriched_count_df = tables["kpi_summary"].selectExpr(
        "'alerts_enriched'", "total_alerts"
    )
    return (
        validation_counts_df.union(enriched_count_df)
        .union(count_stage_rows(tables))
        .toDF("stage", "row_count")
    )


def publish_curated(
    alerts: DataFrame,
    assets: DataFrame,
    roster: DataFrame,
    table_set: AtomicTableSet,
    run_id: int,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Run ``curate`` and publish its tables atomically, so readers never see a mix of two runs.

    The single-row ``run`` table records the ``run_id``.
    """
    with table_set.publish() as store:
        store.write(
            "run",
            store.spark.range(1, numPartitions=1).select(
                F.lit(run_id).cast("long").alias("run_id")
            ),
        )
        curate(alerts, assets, roster, store, policy)


def _write_schema_report(
    readers: dict[str, CsvExportReader], store: TableStore
) -> None:
    findings_df = check_export_schemas(
        {dataset: reader.headers for dataset, reader in readers.items()}
    )
    mismatch_count = store.write(
        "schema_report", findings_df.filter("finding != 'present'")
    ).count()
    if mismatch_count:
        logger.warning(
            "%d columns are missing or unexpected; see %s",
            mismatch_count,
            store.path("schema_report"),
        )
