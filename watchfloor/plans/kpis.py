"""Queries for summary tables and KPI trends. All count valid alerts regardless of status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import periods, revisions, summaries
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.plans import inputs
from watchfloor.plans.inputs import PERIOD_END
from watchfloor.plans.sql import (
    BREACH_RATE,
    FP_RATE,
    IS_HIGH_SEVERITY,
    LATEST_REVISIONS,
    MEAN_TRIAGE,
    SLA_TARGET,
    WITH_ALERTS,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_landing

_KPIS = f"""count(*) AS total_alerts, round({FP_RATE}, 1) AS false_positive_rate_pct,
    round({MEAN_TRIAGE}, 1) AS avg_time_to_triage_minutes, round({BREACH_RATE}, 1) AS sla_breach_rate_pct"""


def daily_volume_by_source(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count alerts per event date and source system."""
    return summaries.daily_volume_by_source(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


DAILY_VOLUME_BY_SOURCE_SQL = f"{WITH_ALERTS} SELECT * FROM daily"


def kpi_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute alert count, false-positive rate among labeled alerts, mean triage time and SLA breach rate."""
    return summaries.kpi_summary(inputs.load_alerts_with_sla(spark, data_dir, policy))


KPI_SUMMARY_SQL = f"{WITH_ALERTS} SELECT {_KPIS} FROM valid"


def severity_by_source(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count alerts per source system and severity."""
    return summaries.severity_by_source(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


SEVERITY_BY_SOURCE_SQL = f"""{WITH_ALERTS}
SELECT source_system, severity, count(*) AS alert_count FROM valid GROUP BY ALL"""


def analyst_performance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute alert count, mean triage time and SLA breach rate per analyst.

    Includes analysts missing from the roster. Rows are sorted by descending alert count.
    """
    return summaries.analyst_performance(
        inputs.load_analyst_aggregates(spark, data_dir, policy)
    )


ANALYST_PERFORMANCE_SQL = f"""{WITH_ALERTS}
SELECT assigned_analyst, analyst_shift, count(*) AS alerts_triaged,
    round({MEAN_TRIAGE}, 1) AS avg_triage_minutes, round({BREACH_RATE}, 1) AS sla_breach_rate_pct
FROM enriched GROUP BY ALL"""


def risk_by_business_unit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute alert count and the share of Critical and High alerts per business unit and asset criticality."""
    return summaries.risk_by_business_unit(
        inputs.load_asset_aggregates(spark, data_dir, policy)
    )


RISK_BY_BUSINESS_UNIT_SQL = f"""{WITH_ALERTS}
SELECT business_unit, asset_criticality, count(*) AS alert_count,
    round(avg(({IS_HIGH_SEVERITY})::INT) * 100, 1) AS pct_high_or_critical
FROM enriched GROUP BY ALL"""


def dataset_span(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the dataset's alert count and date range."""
    return summaries.dataset_span(inputs.load_alerts_with_sla(spark, data_dir, policy))


DATASET_SPAN_SQL = f"""{WITH_ALERTS}
SELECT count(*) AS alert_count, min(alert_date) AS first_date, max(alert_date) AS last_date FROM valid"""


def reporting_period_kpis(
    spark: SparkSession,
    data_dir: str,
    end: date = PERIOD_END,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the summary KPIs for the 90-day period ending on ``end``, inclusive."""
    return periods.reporting_period_kpis(
        inputs.load_alerts_with_sla(spark, data_dir, policy), end, policy.period_days
    )


REPORTING_PERIOD_KPIS_SQL = f"""{WITH_ALERTS}
SELECT DATE '{PERIOD_END}' - 89 AS period_start, DATE '{PERIOD_END}' AS period_end, {_KPIS}
FROM valid WHERE DATE '{PERIOD_END}' - alert_date BETWEEN 0 AND 89"""


def rolling_period_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute unrounded scorecard KPIs over a rolling 90-day window for every calendar date."""
    return periods.rolling_period_kpis(
        inputs.load_alerts_with_sla(spark, data_dir, policy), policy.period_days
    )


ROLLING_PERIOD_KPIS_SQL = f"""{WITH_ALERTS}, calendar AS (
    SELECT unnest(generate_series(min(alert_date), max(alert_date), INTERVAL 1 DAY))::DATE AS period_end FROM valid
)
SELECT period_end, count(alert_id) AS total_alerts, {FP_RATE} AS false_positive_rate_pct,
    {MEAN_TRIAGE} AS avg_time_to_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM calendar LEFT JOIN valid ON alert_date BETWEEN period_end - 89 AND period_end GROUP BY ALL"""


def restate_daily_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare daily alert, false-positive and breach counts before and after applying the latest valid revisions."""
    valid_revisions = filter_valid_alerts(
        read_landing(spark, data_dir, "alert_revisions"), policy.quality_rules
    )
    return revisions.restate_daily_kpis(
        inputs.valid(spark, data_dir, policy), valid_revisions, policy
    )


RESTATE_DAILY_KPIS_SQL = f"""{WITH_ALERTS}, latest AS ({LATEST_REVISIONS}
), versions AS (
    SELECT *, false AS is_after FROM valid
    UNION ALL BY NAME SELECT *, true AS is_after FROM valid ANTI JOIN latest USING (alert_id)
    UNION ALL BY NAME SELECT *, true AS is_after FROM latest
)
SELECT alert_timestamp::DATE AS alert_date,
    count(*) FILTER (NOT is_after) AS alerts_before,
    count(*) FILTER (is_after) AS alerts_after,
    count(*) FILTER (NOT is_after AND false_positive) AS false_positives_before,
    count(*) FILTER (is_after AND false_positive) AS false_positives_after,
    count(*) FILTER (NOT is_after AND time_to_triage_minutes > {SLA_TARGET}) AS breached_before,
    count(*) FILTER (is_after AND time_to_triage_minutes > {SLA_TARGET}) AS breached_after
FROM versions GROUP BY 1"""
