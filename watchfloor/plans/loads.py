"""Queries that run a batch job on the landing tables and return results read back from its output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchfloor.jobs import refresh
from watchfloor.jobs.analysis import analyse
from watchfloor.jobs.curate import curate, curate_from_csv
from watchfloor.jobs.export import export_raw_extract
from watchfloor.jobs.incremental import IncrementalLoad, split_by_arrival
from watchfloor.jobs.revisions import RevisedAlerts
from watchfloor.operators.reconcile import reconcile_dates, reconcile_totals
from watchfloor.plans import inputs
from watchfloor.plans.kpis import KPI_SUMMARY_SQL
from watchfloor.plans.noise import FALSE_POSITIVES_BY_SOURCE_SQL
from watchfloor.plans.operations import SHIFT_PERFORMANCE_SQL
from watchfloor.plans.sql import (
    IS_VALID,
    LATEST_REVISIONS,
    SOURCE_COLUMNS,
    WITH_ALERTS,
    WITH_CSV_RECORDS,
    z_scores_sql,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    ALERT_SCHEMA,
    ENRICHED_ALERT_SCHEMA,
    RAW_EXPORT_SCHEMAS,
    STRING,
)
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.scratch import checkpoint, new_scratch_path, get_scratch_dir
from watchfloor.sources.stores import CatalogStore, CsvStore, ParquetStore

REFRESH_DATES = (date(2025, 5, 11), date(2025, 5, 12))
BATCH_BOUNDARIES = (date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 1))

# Batch 3 is submitted twice to simulate a replay after a restart.
BATCH_SUBMISSIONS = (1, 2, 3, 3, 4)

_CURATED_ROW_COUNTS = """
SELECT 'alerts_enriched' AS table_name, count(*) AS row_count FROM enriched
UNION ALL SELECT 'kpi_summary', 1
UNION ALL SELECT 'daily_volume_by_source', count(DISTINCT row(alert_timestamp::DATE, source_system)) FROM enriched
UNION ALL SELECT 'severity_by_source', count(DISTINCT row(source_system, severity)) FROM enriched
UNION ALL SELECT 'analyst_performance', count(DISTINCT row(assigned_analyst, analyst_shift)) FROM enriched
UNION ALL SELECT 'risk_by_business_unit', count(DISTINCT row(business_unit, asset_criticality)) FROM enriched"""


def _empty_to_null_sql(schema: StructType) -> str:
    return ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == STRING else f.name
        for f in schema
    )


def curated_etl_from_csv(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Curate the raw CSV exports into six CSV tables plus a quarantine table, and return row counts per stage."""
    raw_dir = inputs.restore_exports(spark, data_dir, *RAW_EXPORT_SCHEMAS)
    store = CsvStore(spark, new_scratch_path(spark, "curated"))
    return curate_from_csv(
        raw_dir, store, policy, names=inputs.load_export_names(spark, data_dir)
    )


CURATED_ETL_FROM_CSV_SQL = f"""{WITH_CSV_RECORDS}, enriched AS (
    SELECT *, shift AS analyst_shift
    FROM csv_alerts LEFT JOIN csv_assets USING (asset_id) LEFT JOIN csv_roster ON assigned_analyst = analyst_id
    WHERE {IS_VALID}
)
SELECT 'ingested' AS stage, count(*) AS row_count FROM csv_alerts
UNION ALL SELECT 'valid', count(*) FROM csv_alerts WHERE {IS_VALID}
UNION ALL SELECT 'quarantined', count(*) FROM csv_alerts WHERE ({IS_VALID}) IS NOT TRUE
UNION ALL {_CURATED_ROW_COUNTS}"""


def curated_parquet_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Curate the landing tables into Parquet and reconcile each stored date against the daily volume table."""
    store = ParquetStore(spark, new_scratch_path(spark, "curated"))
    return reconcile_dates(curate(*read_inputs(spark, data_dir), store, policy))


CURATED_PARQUET_LOAD_SQL = f"""{WITH_ALERTS}
SELECT alert_date, count(*) AS alert_count, count(*) FILTER (sla_breached_calc) AS breached_count,
    count(*) FILTER (is_business_hours) AS business_hours_count, count(business_unit) AS with_unit_count,
    count(analyst_shift) AS with_shift_count, count(*) AS daily_table_count
FROM enriched GROUP BY ALL"""


def curated_catalog_load(
    spark: SparkSession,
    data_dir: str,
    database: str = "watchfloor_curated",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the six curated tables to the catalog, overwriting the previous run, and reconcile their totals."""
    store = CatalogStore(
        spark, f"{get_scratch_dir(spark)}/watchfloor/{database}.db", database
    )
    # Materialize the totals now because the next run overwrites the underlying files.
    return checkpoint(
        reconcile_totals(curate(*read_inputs(spark, data_dir), store, policy))
    )


CURATED_CATALOG_LOAD_SQL = f"""{WITH_ALERTS}
SELECT *, (SELECT count(*) FROM valid) AS alert_total FROM ({_CURATED_ROW_COUNTS})"""


def curated_csv_reload(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Round-trip the enriched alerts through CSV. Empty strings become null; all other values are preserved."""
    store = CsvStore(spark, new_scratch_path(spark, "curated"))
    return store.write("alerts_enriched", inputs.enriched(spark, data_dir, policy))


CURATED_CSV_RELOAD_SQL = (
    f"{WITH_ALERTS} SELECT {_empty_to_null_sql(ENRICHED_ALERT_SCHEMA)} FROM enriched"
)


def raw_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all alerts, the inventory and the roster to CSV, and return the alerts read back from the export."""
    return export_raw_extract(
        *read_inputs(spark, data_dir), new_scratch_path(spark, "extract")
    )["alerts"]


RAW_EXTRACT_EXPORT_SQL = f"SELECT {_empty_to_null_sql(ALERT_SCHEMA)} FROM alerts"


def anomaly_analysis_findings(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Curate the landing tables, analyse the stored output, and return a single-row summary of findings."""
    output_dir = new_scratch_path(spark, "analysis")
    curated_store = ParquetStore(spark, f"{output_dir}/curated")
    curate(*read_inputs(spark, data_dir), curated_store, policy)
    return analyse(
        curated_store.read_curated(),
        ParquetStore(spark, f"{output_dir}/reports"),
        policy,
    )["findings"]


ANOMALY_ANALYSIS_FINDINGS_SQL = f"""{WITH_ALERTS}
SELECT kpi.*, (SELECT count(*) FROM tool_scores WHERE is_anomaly) AS anomaly_count,
    tool.source_system AS noisiest_source, tool.false_positive_rate_pct AS noisiest_source_fp_rate_pct,
    shift.analyst_shift AS riskiest_shift, shift.sla_breach_rate_pct AS riskiest_shift_breach_rate_pct
FROM ({KPI_SUMMARY_SQL}) AS kpi
LEFT JOIN ({FALSE_POSITIVES_BY_SOURCE_SQL}) AS tool ON tool.position = 1 AND tool.false_positive_rate_pct IS NOT NULL
LEFT JOIN ({SHIFT_PERFORMANCE_SQL}) AS shift ON shift.position = 1"""


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = REFRESH_DATES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the daily batch for consecutive dates with a shared output directory, and return the run log."""
    output_dir = new_scratch_path(spark, "refresh")
    for run_date in run_dates:
        refresh.daily_refresh(
            *read_inputs(spark, data_dir), run_date, output_dir, policy
        )
    return refresh.read_run_log(spark, output_dir)


DAILY_REFRESH_SQL = f"""{WITH_ALERTS}, runs AS (
    SELECT unnest({[str(day) for day in REFRESH_DATES]}::DATE[]) AS run_date
), in_period AS (
    SELECT * FROM runs JOIN valid ON received_at < run_date AND alert_date BETWEEN run_date - 90 AND run_date - 1
), run_days AS (
    SELECT run_date AS run, alert_date, count(*) AS alert_count FROM in_period GROUP BY ALL
)
SELECT run_date, run_date - 90 AS period_start, count(alert_id) AS total_alerts,
    count(*) FILTER (received_at::DATE = run_date - 1 AND alert_date < run_date - 1) AS late_alerts,
    count(*) FILTER (sla_breached_calc) AS breached_count,
    (SELECT count(*) FROM alerts WHERE received_at < run_date AND ({IS_VALID}) IS NOT TRUE) AS quarantined_count,
    (SELECT count(*) FROM ({z_scores_sql("run_days", "run")}) WHERE run = run_date AND is_anomaly) AS anomaly_count
FROM runs LEFT JOIN in_period USING (run_date) GROUP BY run_date"""


def incremental_daily_load(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[date] = BATCH_BOUNDARIES,
    submissions: Sequence[int] = BATCH_SUBMISSIONS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load alerts in batches by arrival time and return the stored daily volumes with first and last batch IDs."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    batches = split_by_arrival(alerts, boundaries)
    loader = IncrementalLoad(spark, new_scratch_path(spark, "incremental"), policy)
    for batch_id in submissions:
        loader.submit(batch_id, batches[batch_id], assets, roster)
    return loader.daily_volume.read()


INCREMENTAL_DAILY_LOAD_SQL = f"""{WITH_ALERTS}
SELECT alert_date, source_system, count(*) AS alert_count, min(batch) AS first_batch, max(batch) AS last_batch
FROM (SELECT *, 1 + {" + ".join(f"(received_at >= DATE '{day}')::INT" for day in BATCH_BOUNDARIES)} AS batch FROM valid)
GROUP BY ALL"""


def alert_revision_upsert(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Store the valid alerts, upsert the latest valid revision of each alert, and return the resulting table."""
    alert_store = RevisedAlerts(spark, new_scratch_path(spark, "revised"), policy)
    alert_store.load(read_landing(spark, data_dir, "alerts"))
    alert_store.merge(read_landing(spark, data_dir, "alert_revisions"), batch_id=1)
    return alert_store.read()


ALERT_REVISION_UPSERT_SQL = f"""{WITH_ALERTS}, latest AS ({LATEST_REVISIONS})
SELECT * FROM latest UNION ALL SELECT {SOURCE_COLUMNS}, NULL FROM valid ANTI JOIN latest USING (alert_id)"""
