"""Streaming jobs that append alerts to tables: CSV ingestion, enrichment and deduplication."""

import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.concurrency import run_concurrently
from watchfloor.jobs.incremental import IncrementalLoad
from watchfloor.operators.enrich import add_calendar_fields, enricher_by_date
from watchfloor.operators.joins import prefilter, union_sources
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import ALERT_SCHEMA, DATE, REJECTED_CSV_ALERT_SCHEMA, table
from watchfloor.sources.csv_exports import CsvExportReader
from watchfloor.sources.partitioned import BatchTable, collect_distinct_dates
from watchfloor.sources.scratch import staged
from watchfloor.streaming.job import StreamJob

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class CsvIngestStream(StreamJob):
    """Ingests alert CSV files as they arrive and appends each record to ``valid_alerts`` or ``quarantine``.

    The input is the stream of paths from ``watch_files``, because each file has its own header.
    For files restored from a line archive, pass the output of ``get_archived_file_names`` as ``names``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: Policy = DEFAULT_POLICY,
        names: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir, policy)
        self.names = names
        self.valid = BatchTable(spark, f"{output_dir}/valid_alerts", ALERT_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", REJECTED_CSV_ALERT_SCHEMA
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has at most files_per_batch rows. Escape the paths, as Spark treats them as globs.
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        rules = self.policy.quality_rules
        with ExitStack() as stack:
            reader = CsvExportReader(
                self.spark,
                paths,
                False,
                self.names,
                lambda df: stack.enter_context(staged(df)),
            )
            alerts = reader.alerts()
            run_concurrently(
                self.spark,
                lambda: self.valid.write(batch_id, filter_valid_alerts(alerts, rules)),
                lambda: self.quarantine.write(
                    batch_id, quarantined_alerts(alerts, rules)
                ),
            )

    def result(self) -> DataFrame:
        """Return total, valid and quarantined record counts per source system."""
        records = union_sources(
            self.valid.read().selectExpr("source_system", "true AS is_valid"),
            self.quarantine.read().selectExpr("source_system", "false AS is_valid"),
        )
        return records.groupBy("source_system").agg(
            F.count("*").alias("record_count"),
            F.count_if("is_valid").alias("valid_count"),
            F.count_if(~F.col("is_valid")).alias("quarantined_count"),
        )


class EnrichmentStream(StreamJob):
    """Appends valid alerts to the wide table ``alerts_enriched`` and invalid alerts to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        assets: DataFrame,
        roster: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, output_dir, policy)
        self.enrich = enricher_by_date(assets, roster, policy)
        self.tables = IncrementalLoad(spark, output_dir, policy)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.add_alerts_with(batch_id, batch_df, self.enrich, gathered=True)

    def result(self) -> DataFrame:
        return self.tables.enriched.read().drop("batch_id")


class DeduplicationStream(StreamJob):
    """Deduplicates valid alerts into ``distinct_alerts``, no matter how late a duplicate arrives.

    Duplicates match on all ten source columns and therefore share a date. The output table serves as
    the deduplication state: each micro-batch is compared with earlier batches in the same date partitions.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, output_dir, policy)
        self.passed_on = BatchTable(
            spark,
            f"{output_dir}/distinct_alerts",
            table(*ALERT_SCHEMA, alert_date=DATE),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_alerts = add_calendar_fields(
            filter_valid_alerts(stream, self.policy.quality_rules)
        )
        return super().writers(valid_alerts.selectExpr(*self.passed_on.schema.names))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_alerts = self.passed_on.read(collect_distinct_dates(batch_df)).filter(
            F.col("batch_id") < batch_id
        )
        combined = batch_df.withColumn("batch_id", F.lit(batch_id)).unionByName(
            prefilter(existing_alerts, batch_df.select("alert_id"))
        )
        first_seen = combined.groupBy(*batch_df.columns).agg(
            F.min("batch_id").alias("batch_id")
        )
        self.passed_on.write(batch_id, first_seen.filter(F.col("batch_id") == batch_id))

    def result(self) -> DataFrame:
        return self.passed_on.read().selectExpr(*ALERT_SCHEMA.names)
