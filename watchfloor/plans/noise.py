"""Queries for alert noise by source system, rule and asset, and for alert correlation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import assets, campaigns, findings, incidents, tuning
from watchfloor.plans import inputs
from watchfloor.plans.inputs import PERIOD_END
from watchfloor.plans.sql import FP_RATE, IS_HIGH_SEVERITY, MEAN_TRIAGE, WITH_ALERTS
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_landing


def false_positives_by_source(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank non-null source systems by false-positive rate to guide rule tuning."""
    return findings.rank_sources_by_false_positive_rate(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


FALSE_POSITIVES_BY_SOURCE_SQL = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY false_positive_rate_pct DESC NULLS LAST, source_system)::INT AS position, * FROM (
    SELECT source_system, count(*) AS total_alerts,
        round({FP_RATE}, 1) AS false_positive_rate_pct, round({MEAN_TRIAGE}, 1) AS avg_triage_minutes
    FROM valid WHERE source_system IS NOT NULL GROUP BY ALL
)"""


def rule_tuning_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each source system's rules by false-positive count among Medium and Low alerts.

    Rules are flagged as candidates if their false-positive rate exceeds the overall rate for those severities.
    """
    return tuning.rule_tuning_candidates(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


RULE_TUNING_CANDIDATES_SQL = f"""{WITH_ALERTS}, minor AS (
    SELECT * FROM valid WHERE severity IN ('Medium', 'Low')
), rules AS (
    SELECT source_system, alert_type, count(*) AS alert_count, count(false_positive) AS judged_count,
        count(*) FILTER (false_positive) AS false_positive_count, {FP_RATE} AS false_positive_rate_pct
    FROM minor GROUP BY ALL
)
SELECT *, coalesce(false_positive_rate_pct > (SELECT {FP_RATE} FROM minor), false) AS is_candidate,
    row_number() OVER (
        PARTITION BY source_system ORDER BY false_positive_count DESC, alert_type NULLS LAST
    )::INT AS position
FROM rules"""


def rule_drift(
    spark: SparkSession,
    data_dir: str,
    end: date = PERIOD_END,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each rule's false-positive rate in the last 28 days with its prior rate and flag significant drift."""
    return tuning.detect_rule_drift(
        inputs.load_alerts_with_sla(spark, data_dir, policy), end
    )


RULE_DRIFT_SQL = f"""{WITH_ALERTS}
SELECT source_system, alert_type,
    count(*) FILTER (age >= 28) AS earlier_judged, count(*) FILTER (age < 28) AS recent_judged,
    avg(verdict) FILTER (age >= 28) AS earlier_rate_pct, avg(verdict) FILTER (age < 28) AS recent_rate_pct,
    (recent_rate_pct - earlier_rate_pct) / nullif(stddev_pop(verdict), 0)
        * sqrt(earlier_judged * recent_judged / count(*)) AS z_score,
    coalesce(abs(z_score) > 3 + 1e-9, false) AS has_drifted
FROM (SELECT *, DATE '{PERIOD_END}' - alert_date AS age, false_positive::INT * 100 AS verdict FROM valid)
WHERE verdict IS NOT NULL AND age >= 0 GROUP BY 1, 2"""


def suppression_what_if(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate deduplicating alerts by rule and asset in 15-minute, hourly and daily windows.

    For each source system, report the volume reduction and the number of tickets mixing true and false positives.
    """
    return tuning.suppression_what_if(inputs.valid(spark, data_dir, policy))


SUPPRESSION_WHAT_IF_SQL = f"""{WITH_ALERTS}, tickets AS (
    SELECT source_system, window_minutes, count(*) AS alerts, count(DISTINCT false_positive) AS verdicts
    FROM (SELECT *, unnest([15, 60, 1440]) AS window_minutes FROM valid)
    WHERE alert_type IS NOT NULL AND asset_id IS NOT NULL
    GROUP BY 1, 2, alert_type, asset_id, time_bucket(to_minutes(window_minutes), alert_timestamp)
)
SELECT source_system, window_minutes, sum(alerts)::BIGINT AS alert_count, count(*) AS ticket_count,
    count(*) FILTER (verdicts = 2) AS mixed_tickets, 100 * (alert_count - ticket_count) / alert_count AS saved_pct
FROM tickets GROUP BY 1, 2"""


def approx_noisy_asset_rules(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find suppression candidates: (asset, rule) pairs that each account for at least 0.1% of alerts."""
    noisy_pairs = tuning.find_noisy_asset_rules(inputs.valid(spark, data_dir, policy))
    return noisy_pairs.withColumnRenamed("alert_count", "estimated_count")


APPROX_NOISY_ASSET_RULES_SQL = f"""{WITH_ALERTS}
SELECT asset_id, alert_type, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_alerts
FROM valid WHERE asset_id IS NOT NULL AND alert_type IS NOT NULL GROUP BY 1, 2
QUALIFY estimated_count * 1000 >= total_alerts"""


def noisiest_assets_by_unit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ten inventory assets by alert count in each business unit."""
    inventory = read_landing(spark, data_dir, "assets")
    return assets.noisiest_assets_by_unit(
        inputs.load_alerts_with_sla(spark, data_dir, policy), inventory
    )


NOISIEST_ASSETS_BY_UNIT_SQL = f"""{WITH_ALERTS}
SELECT business_unit, row_number() OVER (unit ORDER BY count(*) DESC, asset_id)::INT AS position,
    asset_id, asset_criticality, count(*) AS alert_count, count(*) FILTER ({IS_HIGH_SEVERITY}) AS high_severity_count,
    count(*) FILTER (false_positive) AS false_positive_count, 100 * count(*) / sum(count(*)) OVER unit AS unit_share_pct
FROM valid JOIN assets USING (asset_id) GROUP BY business_unit, asset_id, asset_criticality
WINDOW unit AS (PARTITION BY business_unit)
QUALIFY position <= 10"""


def approx_affected_assets(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct affected assets per source system, both daily and over a rolling 90-day window."""
    return assets.estimate_affected_assets(
        inputs.load_alerts_with_sla(spark, data_dir, policy), policy.period_days
    )


def asset_incidents(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sessionize each asset's alerts across source systems into incidents, using a 30-minute inactivity gap."""
    return incidents.asset_incidents(inputs.valid(spark, data_dir, policy))


ASSET_INCIDENTS_SQL = f"""{WITH_ALERTS}, gaps AS (
    SELECT *, alert_timestamp - lag(alert_timestamp) OVER (PARTITION BY asset_id ORDER BY alert_timestamp) AS gap
    FROM valid WHERE asset_id IS NOT NULL
), numbered AS (
    SELECT *,
        sum(if(gap > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY asset_id ORDER BY alert_timestamp) AS incident
    FROM gaps
)
SELECT asset_id, min(alert_timestamp) AS started_at, max(alert_timestamp) AS ended_at, count(*) AS alert_count,
    count(DISTINCT source_system) AS source_count, arg_min(severity, sla_target_minutes) AS top_severity
FROM numbered GROUP BY asset_id, incident"""


def cross_source_correlation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how often an alert is followed within 30 minutes by another source system's alert on the same asset."""
    return incidents.cross_source_correlation(inputs.valid(spark, data_dir, policy))


CROSS_SOURCE_CORRELATION_SQL = f"""{WITH_ALERTS}, counted AS MATERIALIZED (
    SELECT row_number() OVER () AS alert, asset_id, source_system, alert_timestamp AS fired,
        count(*) OVER (PARTITION BY source_system) AS source_alerts
    FROM valid WHERE asset_id IS NOT NULL AND source_system IS NOT NULL
)
SELECT earlier.source_system, later.source_system AS following_source, count(DISTINCT earlier.alert) AS followed_count,
    earlier.source_alerts, 100 * followed_count / earlier.source_alerts AS followed_pct
FROM counted AS earlier JOIN counted AS later
    ON later.asset_id = earlier.asset_id AND later.source_system != earlier.source_system
    AND later.fired BETWEEN earlier.fired AND earlier.fired + INTERVAL 30 MINUTE
GROUP BY 1, 2, 4"""


def alert_campaigns(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect multi-asset campaigns by linking high-severity alerts that are close in time and share an asset or rule."""
    return campaigns.detect_alert_campaigns(inputs.valid(spark, data_dir, policy))
