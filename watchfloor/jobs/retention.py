"""Expire alert detail after a retention period while preserving exact long-term KPIs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators.enrich import add_calendar_fields, add_derived_fields
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.operators.tally import (
    MEASURES,
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import DEFAULT_POLICY, PERIOD_DAYS, Policy
from watchfloor.schemas import DATE, LANDING_SCHEMAS, table
from watchfloor.sources.partitioned import (
    DatePartitionedTable,
    collect_distinct_dates,
    list_partition_dates,
)
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.stores import ParquetStore

_DETAIL = table(*LANDING_SCHEMAS["alerts"], alert_date=DATE)


class RetainedAlerts:
    """A date-partitioned ``alerts`` table with a ``daily_summary`` rollup of its expired partitions.

    KPIs for a date come from the summary as soon as it is published there, and its detail rows are
    dropped only afterwards. A failure between the two steps neither loses nor double-counts alerts.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        self.store = ParquetStore(spark, output_dir)
        self.detail = DatePartitionedTable(spark, self.store.path("alerts"), _DETAIL)
        self.publication = AtomicTableSet(spark, self.store.path("published"))

    def load(self, alerts: DataFrame) -> None:
        """Overwrite the ``alerts`` table with the valid rows and ``quarantine`` with the invalid rows."""
        self.detail.overwrite(
            add_calendar_fields(filter_valid_alerts(alerts, self.policy.quality_rules))
        )
        self.store.write(
            "quarantine", quarantined_alerts(alerts, self.policy.quality_rules)
        )

    def summary(self) -> DataFrame:
        """Return the aggregates of expired alerts by date, source system and severity."""
        return self.publication.read("daily_summary", self._tally(set()).schema)

    def expire(self, run_date: date, keep_days: int = PERIOD_DAYS) -> None:
        """Roll up and clear partitions more than ``keep_days`` before ``run_date``, without scanning the others."""
        cutoff_date = run_date - timedelta(days=keep_days)
        expired_dates = collect_distinct_dates(
            self.detail.read([day for day in self._stored_dates() if day < cutoff_date])
        )
        summary = self.summary()
        if unsummarized_dates := expired_dates - collect_distinct_dates(summary):
            with self.publication.publish() as store:
                store.write(
                    "daily_summary", summary.union(self._tally(unsummarized_dates))
                )
        self.detail.empty_dates(expired_dates)

    def monthly_kpis(self) -> DataFrame:
        """Compute unrounded KPIs by month and source system across both tables, with the alert count from each."""
        summary = self.summary()
        detail = self._tally(self._stored_dates() - collect_distinct_dates(summary))
        daily_totals = summary.selectExpr("*", "0L AS detail_count").union(
            detail.selectExpr("*", "alert_count")
        )
        monthly_totals = daily_totals.groupBy(
            F.trunc("alert_date", "month").alias("month_start"), "source_system"
        ).agg(*(F.sum(name).alias(name) for name in (*MEASURES, "detail_count")))
        return monthly_totals.select(
            "month_start",
            "source_system",
            F.expr("alert_count - detail_count AS summarised_count"),
            "detail_count",
            false_positive_rate().alias("false_positive_rate_pct"),
            mean_triage_minutes().alias("avg_triage_minutes"),
            breach_rate().alias("sla_breach_rate_pct"),
        )

    def _stored_dates(self) -> set[date]:
        return list_partition_dates(self.store.spark, self.detail.path)

    def _tally(self, dates: set[date]) -> DataFrame:
        alerts = add_derived_fields(self.detail.read(dates), self.policy)
        return aggregate_alerts(alerts, "alert_date", "source_system", "severity")
