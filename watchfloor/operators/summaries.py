"""The five curated summary tables that accompany the wide alert table.

Each function accepts enriched alerts, or pre-aggregated measures that include its grouping keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.metrics import round_metric
from watchfloor.operators.tally import (
    breach_rate,
    false_positive_rate,
    high_severity_rate,
    mean_triage_minutes,
    aggregate_alerts,
    aggregate_by_grains,
)


def count_daily_alerts(alerts: DataFrame, *keys: str) -> DataFrame:
    """Return ``alert_count`` per date and keys, unsorted. Days without alerts are omitted."""
    return aggregate_alerts(alerts, "alert_date", *keys).select(
        "alert_date", *keys, "alert_count"
    )


def daily_volume_by_source(alerts: DataFrame) -> DataFrame:
    """Count alerts per day and source system. This series is the input to the spike detector."""
    return count_daily_alerts(alerts, "source_system").orderBy(
        "alert_date", "source_system"
    )


def kpi_summary(alerts: DataFrame) -> DataFrame:
    """Return a single row of top-line KPIs. Empty input yields a count of 0 and three null metrics."""
    return aggregate_alerts(alerts).select(
        F.col("alert_count").alias("total_alerts"),
        round_metric(false_positive_rate()).alias("false_positive_rate_pct"),
        round_metric(mean_triage_minutes()).alias("avg_time_to_triage_minutes"),
        round_metric(breach_rate()).alias("sla_breach_rate_pct"),
    )


def severity_by_source(alerts: DataFrame) -> DataFrame:
    """Count alerts per source system and severity."""
    keys = ("source_system", "severity")
    return aggregate_alerts(alerts, *keys).select(*keys, "alert_count").orderBy(*keys)


def analyst_performance(alerts: DataFrame) -> DataFrame:
    """Return each analyst's alert count, mean triage time and breach rate, sorted by descending count."""
    keys = ("assigned_analyst", "analyst_shift")
    analyst_metrics = aggregate_alerts(alerts, *keys).select(
        *keys,
        F.col("alert_count").alias("alerts_triaged"),
        round_metric(mean_triage_minutes()).alias("avg_triage_minutes"),
        round_metric(breach_rate()).alias("sla_breach_rate_pct"),
    )
    return analyst_metrics.orderBy(F.desc("alerts_triaged"), *keys)


def compute_business_unit_risk(alerts: DataFrame) -> DataFrame:
    """Compute the alert count and high-severity rate per business unit and asset criticality, unsorted."""
    keys = ("business_unit", "asset_criticality")
    high_severity_pct = round_metric(high_severity_rate()).alias("pct_high_or_critical")
    return aggregate_alerts(alerts, *keys).select(
        *keys, "alert_count", high_severity_pct
    )


def risk_by_business_unit(alerts: DataFrame) -> DataFrame:
    """Return the result of ``compute_business_unit_risk`` sorted by business unit and asset criticality."""
    return compute_business_unit_risk(alerts).orderBy(
        "business_unit", "asset_criticality"
    )


def build_summary_aggregates(enriched: DataFrame) -> list[DataFrame]:
    """Build the by-source and by-owner aggregates that all summaries roll up from, in one pass over the wide table."""
    return aggregate_by_grains(
        enriched,
        ["alert_date", "source_system", "severity", "analyst_shift"],
        ["assigned_analyst", "analyst_shift", "business_unit", "asset_criticality"],
    )


def build_summary_tables(
    by_source: DataFrame, by_owner: DataFrame
) -> dict[str, DataFrame]:
    """Build all five summary tables, keyed by name, from the output of ``build_summary_aggregates``."""
    return {
        "daily_volume_by_source": daily_volume_by_source(by_source),
        "kpi_summary": kpi_summary(by_source),
        "severity_by_source": severity_by_source(by_source),
        "analyst_performance": analyst_performance(by_owner),
        "risk_by_business_unit": risk_by_business_unit(by_owner),
    }


def dataset_span(alerts: DataFrame) -> DataFrame:
    """Return a single row with the total alert count and the first and last alert dates."""
    return count_daily_alerts(alerts).selectExpr(
        "coalesce(sum(alert_count), 0) AS alert_count",
        "min(alert_date) AS first_date",
        "max(alert_date) AS last_date",
    )
