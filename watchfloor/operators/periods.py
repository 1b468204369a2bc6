"""KPIs over the scorecard's reporting period: a fixed-length, inclusive range of calendar dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.series import fill_missing_dates, trailing_window
from watchfloor.operators.summaries import kpi_summary
from watchfloor.operators.tally import (
    MEASURES,
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import PERIOD_DAYS


def period_start(end_date: date, days: int = PERIOD_DAYS) -> date:
    """Return the start date of the period of length ``days`` that ends on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def filter_reporting_period(
    alerts: DataFrame, end_date: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Filter alerts to the reporting period. Allows partition pruning on date-partitioned tables."""
    return alerts.filter(
        F.col("alert_date").between(period_start(end_date, days), end_date)
    )


def reporting_period_kpis(
    alerts: DataFrame, end_date: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Return a single row with the period's start date, end date and top-line KPIs."""
    return kpi_summary(filter_reporting_period(alerts, end_date, days)).select(
        F.lit(period_start(end_date, days)).alias("period_start"),
        F.lit(end_date).alias("period_end"),
        "*",
    )


def rolling_period_kpis(alerts: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Compute unrounded KPIs for the rolling period ending on each calendar date, using daily aggregates."""
    daily_totals = fill_missing_dates(
        aggregate_alerts(alerts, "alert_date"), [], list(MEASURES)
    )
    period_window = trailing_window([], days)
    return daily_totals.withColumns(
        {name: F.sum(name).over(period_window) for name in MEASURES}
    ).select(
        F.col("alert_date").alias("period_end"),
        F.col("alert_count").alias("total_alerts"),
        false_positive_rate().alias("false_positive_rate_pct"),
        mean_triage_minutes().alias("avg_time_to_triage_minutes"),
        breach_rate().alias("sla_breach_rate_pct"),
    )
