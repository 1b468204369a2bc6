"""Streaming aggregations that maintain small tables: daily volumes, volume anomalies and live KPIs.

In complete output mode, Spark emits all running counts from the state store with every micro-batch, which
overwrites the output table. The state has one row per day and source system, or per analyst and severity.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from watchfloor.operators.anomalies import select_anomalies, source_volume_anomalies
from watchfloor.operators.enrich import add_derived_fields, select_roster_shifts
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.operators.summaries import count_daily_alerts
from watchfloor.operators.tally import (
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import DATE, DOUBLE, LONG, STRING, table
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=48)


class AggregateStream(StreamJob):
    """A running aggregate of valid alerts, published to ``table_name`` after every micro-batch."""

    table_name: str
    schema: StructType
    state_partitions = 8

    def aggregate(self, alerts: DataFrame) -> DataFrame:
        """Build the stateful aggregation. Defaults to alert counts per day and source system."""
        return count_daily_alerts(alerts, "source_system")

    def report(self, counts: DataFrame) -> DataFrame:
        """Build the output table from the running counts. Defaults to returning them unchanged."""
        return counts

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = self.aggregate(
            add_derived_fields(
                filter_valid_alerts(stream, self.policy.quality_rules), self.policy
            )
        )
        return {
            self.table_name: counts.writeStream.outputMode("complete").foreachBatch(
                self.store_batch
            )
        }

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.publication.publish() as store:
            store.write(self.table_name, self.report(batch))

    def result(self) -> DataFrame:
        return self.publication.read(self.table_name, self.schema)

    @property
    def publication(self) -> AtomicTableSet:
        """The output table set, published atomically so dashboards never see a missing or partially written table."""
        return AtomicTableSet(self.spark, f"{self.output_dir}/published")


class DailyVolumeStream(AggregateStream):
    """Counts alerts per day and source system. Late alerts are counted separately and appended to ``late_alerts``.

    Lateness is based on each alert's ``received_at``, so it does not depend on processing order.
    """

    table_name = "daily_volume"
    schema = table(
        alert_date=DATE,
        source_system=STRING,
        on_time_count=LONG,
        late_count=LONG,
        alert_count=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: Policy = DEFAULT_POLICY,
        lateness_threshold: timedelta = LATENESS_THRESHOLD,
    ):
        super().__init__(spark, output_dir, policy)
        self.is_late = (
            F.col("received_at") - F.col("alert_timestamp") > F.lit(lateness_threshold)
        ).eqNullSafe(True)

    def aggregate(self, alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("alert_date", "source_system").agg(
            F.count_if(~self.is_late).alias("on_time_count"),
            F.count_if(self.is_late).alias("late_count"),
            F.count("*").alias("alert_count"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        late_alerts = filter_valid_alerts(stream, self.policy.quality_rules).filter(
            self.is_late
        )
        late_alerts_writer = late_alerts.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/late_alerts"
        )
        return {**super().writers(stream), "late_alerts": late_alerts_writer}


class VolumeAnomalyStream(AggregateStream):
    """Flags daily volume spikes per source system. Every micro-batch rescores all days, which clears stale flags."""

    table_name = "detected_anomalies"
    schema = table(
        alert_date=DATE,
        source_system=STRING,
        alert_count=LONG,
        rolling_mean=DOUBLE,
        z_score=DOUBLE,
    )

    def report(self, counts: DataFrame) -> DataFrame:
        return select_anomalies(source_volume_anomalies(counts, self.policy.detector))


class ShiftKpiStream(AggregateStream):
    """Computes unrounded KPIs per shift and severity. Alerts are pre-aggregated per analyst before the roster join."""

    table_name = "shift_kpis"
    schema = table(
        analyst_shift=STRING,
        severity=STRING,
        alert_count=LONG,
        false_positive_rate_pct=DOUBLE,
        avg_triage_minutes=DOUBLE,
        sla_breach_rate_pct=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        roster: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, output_dir, policy)
        self.roster = roster

    def aggregate(self, alerts: DataFrame) -> DataFrame:
        return aggregate_alerts(alerts, "assigned_analyst", "severity")

    def report(self, counts: DataFrame) -> DataFrame:
        with_shift = counts.join(
            select_roster_shifts(self.roster), "assigned_analyst", "left"
        )
        return aggregate_alerts(with_shift, "analyst_shift", "severity").select(
            "analyst_shift",
            "severity",
            "alert_count",
            false_positive_rate().alias("false_positive_rate_pct"),
            mean_triage_minutes().alias("avg_triage_minutes"),
            breach_rate().alias("sla_breach_rate_pct"),
        )
