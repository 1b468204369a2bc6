"""Detect per-asset alert storms and emit notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.concurrency import run_concurrently
from watchfloor.functions.clock import time_slot
from watchfloor.operators.enrich import flag_high_severity
from watchfloor.operators.joins import prefilter
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, table
from watchfloor.sources.partitioned import BatchTable, collect_distinct_dates
from watchfloor.sources.scratch import staged
from watchfloor.streaming.job import StreamJob

SLOT_COUNT_SCHEMA = table(
    asset_id=STRING,
    slot_start=TIMESTAMP_NTZ,
    alert_count=LONG,
    high_severity_count=LONG,
    alert_date=DATE,
)
NOTIFICATION_SCHEMA = table(
    asset_id=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    alert_count=LONG,
    high_severity_count=LONG,
)


class AssetStormStream(StreamJob):
    """Emits a notification when an asset reaches ``threshold`` alerts in a sliding window, and whenever that count grows.

    State is stored in the ``slot_counts`` table as alert counts per asset and slide interval. Each micro-batch looks up
    only the slots near its own alerts and appends the windows it updated to the ``notices`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: Policy = DEFAULT_POLICY,
        threshold: int = 5,
        window_minutes: int = 60,
        slide_minutes: int = 15,
    ):
        if window_minutes % slide_minutes or timedelta(
            minutes=window_minutes
        ) > timedelta(days=1):
            raise ValueError(
                "The window must be a multiple of the slide and at most one day long"
            )
        super().__init__(spark, output_dir, policy)
        self.threshold = threshold
        self.window_minutes = window_minutes
        self.slide_minutes = slide_minutes
        self.slot_counts = BatchTable(
            spark, f"{output_dir}/slot_counts", SLOT_COUNT_SCHEMA
        )
        self.notices = BatchTable(spark, f"{output_dir}/notices", NOTIFICATION_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = flag_high_severity(
            filter_valid_alerts(stream, self.policy.quality_rules).filter(
                "asset_id IS NOT NULL"
            )
        )
        return super().writers(
            alerts.select("asset_id", "alert_timestamp", "is_high_severity")
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with staged(self._count_slots(batch)) as new_slots:
            prior_slots = self._earlier_slots_near(new_slots, batch_id)
            slots = new_slots.withColumn("batch_id", F.lit(batch_id)).unionByName(
                prior_slots
            )
            run_concurrently(
                self.spark,
                lambda: self.notices.write(
                    batch_id, self._storms_changed_by(batch_id, slots)
                ),
                lambda: self.slot_counts.write(batch_id, new_slots),
            )

    def result(self) -> DataFrame:
        """Return the latest notification per asset and window. Counts never decrease, so the maximum is the latest."""
        return (
            self.notices.read()
            .groupBy("asset_id", "window_start", "window_end")
            .agg(
                F.max("alert_count").alias("alert_count"),
                F.max("high_severity_count").alias("high_severity_count"),
            )
        )

    def _count_slots(self, alerts: DataFrame) -> DataFrame:
        counts = alerts.groupBy(
            "asset_id", F.window("alert_timestamp", f"{self.slide_minutes} minutes")
        ).agg(
            F.count("*").alias("alert_count"),
            F.count_if("is_high_severity").alias("high_severity_count"),
        )
        time_columns = {
            "slot_start": F.col("window.start"),
            "alert_date": F.to_date("window.start"),
        }
        return counts.withColumns(time_columns).drop("window")

    def _earlier_slots_near(self, new_slots: DataFrame, batch_id: int) -> DataFrame:
        """Read prior batches' slot counts for the same assets, on dates overlapping any window that contains a new slot."""
        max_offset = f"INTERVAL {self.window_minutes - self.slide_minutes} MINUTES"
        asset_dates = new_slots.selectExpr(
            "asset_id",
            f"stack(3, date(slot_start - {max_offset}), alert_date, date(slot_start + {max_offset})) AS alert_date",
        )
        prior_slots = self.slot_counts.read(collect_distinct_dates(asset_dates)).filter(
            F.col("batch_id") < batch_id
        )
        return prefilter(prior_slots, asset_dates.distinct())

    def _storms_changed_by(self, batch_id: int, slots: DataFrame) -> DataFrame:
        # Most slots have too few neighboring alerts to reach the threshold, so prune them before the window expansion.
        max_slot_offset = self.window_minutes // self.slide_minutes - 1
        asset_window = Window.partitionBy("asset_id").orderBy(
            time_slot(F.col("slot_start"), self.slide_minutes)
        )
        nearby_alert_count = F.sum("alert_count").over(
            asset_window.rangeBetween(-max_slot_offset, max_slot_offset)
        )
        candidate_slots = slots.withColumn("in_reach", nearby_alert_count).filter(
            F.col("in_reach") >= self.threshold
        )
        sliding_window = F.window(
            "slot_start",
            f"{self.window_minutes} minutes",
            f"{self.slide_minutes} minutes",
        )
        totals = candidate_slots.groupBy("asset_id", sliding_window).agg(
            F.sum("alert_count").alias("alert_count"),
            F.sum("high_severity_count").alias("high_severity_count"),
            F.max("batch_id").alias("last_batch"),
        )
        storms = totals.filter(
            (F.col("last_batch") == batch_id) & (F.col("alert_count") >= self.threshold)
        )
        return storms.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )
