"""Incremental loading of the curated alerts and daily volumes."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.concurrency import run_concurrently, repartition_by_keys
from watchfloor.functions.clock import timestamp_literal
from watchfloor.operators.enrich import Enricher, enricher, enricher_by_date
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    CURATED_SCHEMAS,
    DATE,
    ENRICHED_ALERT_SCHEMA,
    INT,
    LONG,
    REJECTED_ALERT_SCHEMA,
    STRING,
    table,
)
from watchfloor.sources.partitioned import (
    BatchTable,
    DatePartitionedTable,
    collect_distinct_dates,
    filter_by_dates,
)

DAILY_VOLUME = table(
    *CURATED_SCHEMAS["daily_volume_by_source"], first_batch=INT, last_batch=INT
)
BATCH_VOLUME = table(fired_on=DATE, source_system=STRING, alert_count=LONG)


def filter_by_arrival(
    alerts: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return alerts with ``received_at`` in ``[start, end)``. ``None`` leaves that side unbounded."""
    if start is not None:
        alerts = alerts.filter(F.col("received_at") >= timestamp_literal(start))
    return (
        alerts
        if end is None
        else alerts.filter(F.col("received_at") < timestamp_literal(end))
    )


def split_by_arrival(
    alerts: DataFrame, boundaries: Sequence[date]
) -> dict[int, DataFrame]:
    """Split alerts at ascending arrival-time boundaries into batches numbered from 1."""
    intervals = pairwise([None, *boundaries, None])
    return {
        batch_id: filter_by_arrival(alerts, *interval)
        for batch_id, interval in enumerate(intervals, start=1)
    }


class IncrementalLoad:
    """Incremental loader for the ``alerts_enriched``, ``quarantine`` and ``daily_volume_by_source`` tables.

    ``batch_volumes`` stores each batch's alert counts per date and source system. A batch ID must always
    identify the same rows. To recover from an interruption, resubmit the batch.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.policy = policy
        self.enriched = BatchTable(
            spark, f"{output_dir}/alerts_enriched", ENRICHED_ALERT_SCHEMA
        )
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", REJECTED_ALERT_SCHEMA
        )
        self.batch_volumes = BatchTable(
            spark, f"{output_dir}/batch_volumes", BATCH_VOLUME
        )
        self.daily_volume = DatePartitionedTable(
            spark, f"{output_dir}/daily_volume_by_source", DAILY_VOLUME
        )

    def submit(
        self, batch_id: int, alerts: DataFrame, assets: DataFrame, roster: DataFrame
    ) -> None:
        """Load a batch of landing alerts and update the daily volumes for the affected alert dates.

        Volumes are recomputed from the per-batch counts rather than incremented, so retries are
        idempotent. Stored alerts are not rescanned, and other date partitions are not rewritten.
        """
        self.add_alerts(batch_id, alerts, assets, roster)
        counts_df = self.batch_volumes.read().withColumnRenamed(
            "fired_on", "alert_date"
        )
        volumes_df = (
            filter_by_dates(
                counts_df,
                collect_distinct_dates(counts_df.filter(F.col("batch_id") == batch_id)),
            )
            .groupBy("alert_date", "source_system")
            .agg(
                F.sum("alert_count").alias("alert_count"),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            )
        )
        self.daily_volume.overwrite_dates(repartition_by_keys(volumes_df, "alert_date"))

    def add_alerts(
        self, batch_id: int, alerts: DataFrame, assets: DataFrame, roster: DataFrame
    ) -> None:
        """Write a batch's enriched valid alerts and their daily counts, and quarantine its invalid alerts."""
        self.add_alerts_with(
            batch_id,
            alerts,
            enricher_by_date(assets, roster, self.policy),
            gathered=True,
        )

    def add_alerts_with(
        self, batch_id: int, alerts: DataFrame, enrich: Enricher, gathered: bool = False
    ) -> None:
        """Like ``add_alerts``, but with an enricher reused across batches. Set ``gathered`` if it partitions by date."""
        rules = self.policy.quality_rules
        valid_df = filter_valid_alerts(alerts, rules)
        run_concurrently(
            self.spark,
            lambda: self.enriched.write(batch_id, enrich(valid_df), gathered),
            lambda: self.quarantine.write(batch_id, quarantined_alerts(alerts, rules)),
            lambda: self.batch_volumes.write(
                batch_id, _aggregate_daily_volumes(valid_df)
            ),
        )

    def add_daily_batches(
        self, alerts: DataFrame, assets: DataFrame, roster: DataFrame
    ) -> None:
        """Like ``add_alerts``, but bulk-load one batch per full arrival day, using the epoch day as the batch ID."""
        rules = self.policy.quality_rules
        batches_df = alerts.withColumn(
            "batch_id", F.unix_date(F.to_date("received_at"))
        )
        valid_df = filter_valid_alerts(batches_df, rules)
        run_concurrently(
            self.spark,
            lambda: self.enriched.write_many(
                enricher(assets, roster, self.policy)(valid_df)
            ),
            lambda: self.quarantine.write_many(quarantined_alerts(batches_df, rules)),
            lambda: self.batch_volumes.write_many(
                _aggregate_daily_volumes(valid_df, "batch_id")
            ),
        )

    def storage_report(self, first_open_date: date) -> DataFrame:
        """Return the batch count, directory count and control totals for each date partition."""
        return (
            self.enriched.read_with_folders()
            .groupBy(
                "alert_date", (F.col("alert_date") < first_open_date).alias("is_closed")
            )
            .agg(
                F.size(F.collect_set("batch_id")).alias("batch_count"),
                F.size(F.collect_set("folder")).alias("folder_count"),
                F.count("*").alias("alert_count"),
                F.count_if("false_positive").alias("false_positive_count"),
                F.sum("time_to_triage_minutes").alias("total_triage_minutes"),
            )
        )


def _aggregate_daily_volumes(valid_df: DataFrame, *keys: str) -> DataFrame:
    fired_on = F.to_date("alert_timestamp").alias("fired_on")
    return valid_df.groupBy(fired_on, "source_system", *keys).agg(
        F.count("*").alias("alert_count")
    )
