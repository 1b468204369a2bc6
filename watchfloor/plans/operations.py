"""Queries for shift operations: performance, triage times, backlog and workload."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.clock import week_start
from watchfloor.jobs.rebalance import plan_rebalance
from watchfloor.operators import attribution, findings, percentiles, sla, workload
from watchfloor.operators.enrich import join_roster
from watchfloor.plans import inputs, kpis
from watchfloor.plans.inputs import AS_OF, HISTORY_START
from watchfloor.plans.sql import BREACH_RATE, IS_HIGH_SEVERITY, MEAN_TRIAGE, WITH_ALERTS
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.scratch import new_scratch_path


def shift_performance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank shifts by SLA breach rate, including their alert count and mean triage time."""
    return findings.rank_shifts_by_breach_rate(
        inputs.load_analyst_aggregates(spark, data_dir, policy)
    )


SHIFT_PERFORMANCE_SQL = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY sla_breach_rate_pct DESC, analyst_shift)::INT AS position, * FROM (
    SELECT analyst_shift, count(*) AS alerts_triaged,
        round({MEAN_TRIAGE}, 1) AS avg_triage_minutes, round({BREACH_RATE}, 1) AS sla_breach_rate_pct
    FROM enriched WHERE analyst_shift IS NOT NULL GROUP BY ALL
)"""


def top_breach_analysts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the five analysts with the highest SLA breach rate, regardless of workload or shift."""
    return findings.get_top_breach_analysts(
        kpis.analyst_performance(spark, data_dir, policy), policy.top_analysts
    )


TOP_BREACH_ANALYSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY sla_breach_rate_pct DESC, assigned_analyst NULLS LAST)::INT AS position, *
FROM ({kpis.ANALYST_PERFORMANCE_SQL}) QUALIFY position <= 5"""


def analyst_case_mix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare actual and expected breaches per analyst, adjusting for source system, severity and business hours."""
    return attribution.compute_analyst_case_mix(
        inputs.load_analyst_aggregates(
            spark, data_dir, policy, *attribution.CASE_MIX_COLUMNS
        )
    )


ANALYST_CASE_MIX_SQL = f"""{WITH_ALERTS}
SELECT assigned_analyst, analyst_shift, count(*) AS alert_count, count(*) FILTER (sla_breached_calc) AS breached_count,
    sum(chance) AS expected_breaches, breached_count / nullif(expected_breaches, 0) AS breach_ratio,
    (breached_count - expected_breaches) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score
FROM (
    SELECT *, avg(sla_breached_calc::INT) OVER (PARTITION BY source_system, severity, is_business_hours) AS chance
    FROM enriched
) GROUP BY 1, 2"""


def breach_rate_attribution(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decompose the week-over-week change in breach rate into rate and volume mix effects per source system."""
    return attribution.decompose_breach_rate_change(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


BREACH_RATE_ATTRIBUTION_SQL = f"""{WITH_ALERTS}, dated AS (
    SELECT *, date_trunc('week', alert_date)::DATE AS week FROM valid
), weeks AS (
    SELECT week, count(*) AS total, {BREACH_RATE} AS rate FROM dated GROUP BY 1
), tools AS (
    SELECT this.week AS week_start, source_system, this.rate AS overall, prior.rate AS prior_overall,
        count(*) FILTER (dated.week = this.week) AS alert_count,
        count(*) FILTER (dated.week = prior.week) AS previous_alert_count,
        alert_count / this.total AS share, previous_alert_count / prior.total AS prior_share,
        coalesce(avg(sla_breached_calc::INT) FILTER (dated.week = this.week) * 100, {BREACH_RATE}) AS own,
        coalesce(avg(sla_breached_calc::INT) FILTER (dated.week = prior.week) * 100, {BREACH_RATE}) AS prior_own
    FROM weeks AS this JOIN weeks AS prior ON prior.week = this.week - 7
    JOIN dated ON dated.week BETWEEN prior.week AND this.week
    GROUP BY 1, 2, 3, 4, this.total, prior.total
)
SELECT week_start, source_system, alert_count, previous_alert_count,
    (share - prior_share) * (own + prior_own - overall - prior_overall) / 2 AS mix_effect_pts,
    (own - prior_own) * (share + prior_share) / 2 AS rate_effect_pts, overall - prior_overall AS overall_change_pts
FROM tools"""


def weekly_shift_review(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each shift's weekly alerts per analyst and breach rate, alongside the previous week's rate."""
    return workload.weekly_shift_review(
        inputs.load_analyst_aggregates(spark, data_dir, policy, "alert_date")
    )


WEEKLY_SHIFT_REVIEW_SQL = f"""{WITH_ALERTS}, weeks AS (
    SELECT date_trunc('week', alert_date)::DATE AS week_start, analyst_shift, count(*) AS alert_count,
        count(DISTINCT assigned_analyst) AS analyst_count, alert_count / analyst_count AS alerts_per_analyst,
        {BREACH_RATE} AS sla_breach_rate_pct
    FROM enriched WHERE analyst_shift IS NOT NULL GROUP BY 1, 2
)
SELECT weeks.*, previous.sla_breach_rate_pct AS previous_breach_rate_pct
FROM weeks LEFT JOIN weeks AS previous
    ON previous.analyst_shift = weeks.analyst_shift AND previous.week_start = weeks.week_start - 7"""


def shift_coverage_by_hour(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's alert volume and SLA breach rate by hour of day."""
    hourly_aggregates = inputs.load_analyst_aggregates(
        spark, data_dir, policy, "alert_hour", "is_business_hours"
    )
    return workload.shift_coverage_by_hour(hourly_aggregates)


SHIFT_COVERAGE_BY_HOUR_SQL = f"""{WITH_ALERTS}
SELECT alert_hour, analyst_shift, is_business_hours, count(*) AS alert_count,
    count(*) FILTER ({IS_HIGH_SEVERITY}) AS high_severity_count,
    {MEAN_TRIAGE} AS avg_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM enriched GROUP BY ALL"""


def triage_percentiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum triage time per severity and shift."""
    alerts = join_roster(
        inputs.valid(spark, data_dir, policy), read_landing(spark, data_dir, "analysts")
    )
    return percentiles.triage_percentiles(alerts, ["severity", "analyst_shift"])


TRIAGE_PERCENTILES_SQL = f"""{WITH_ALERTS}
SELECT severity, analyst_shift, count(*) AS alert_count,
    quantile_cont(time_to_triage_minutes, 0.5) AS p50_minutes,
    quantile_cont(time_to_triage_minutes, 0.9) AS p90_minutes,
    quantile_cont(time_to_triage_minutes, 0.99) AS p99_minutes,
    max(time_to_triage_minutes) AS max_minutes
FROM enriched GROUP BY ALL"""


def approx_triage_percentiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the median and tail triage time per week, source system and severity in a single pass."""
    group_cols = [
        week_start("alert_date").alias("week_start"),
        "source_system",
        "severity",
    ]
    return percentiles.approx_triage_percentiles(
        inputs.load_alerts_with_sla(spark, data_dir, policy), group_cols
    )


def triage_survival(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the cumulative share of alerts triaged by hours waited, per severity.

    Uses the Kaplan-Meier estimator, treating alerts still awaiting triage as right-censored.
    """
    return sla.estimate_triage_survival(
        read_landing(spark, data_dir, "alerts"), as_of, policy.quality_rules
    )


TRIAGE_SURVIVAL_SQL = f"""
WITH waits AS (
    SELECT severity, (epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(alert_timestamp)) // 60000000 AS age,
        coalesce(time_to_triage_minutes <= age, false) AS is_triaged,
        floor(if(is_triaged, time_to_triage_minutes, age))::BIGINT AS waited
    FROM alerts
    WHERE alert_id IS NOT NULL AND alert_timestamp <= TIMESTAMP '{AS_OF}'
        AND severity IN ('Critical', 'High', 'Medium', 'Low')
        AND coalesce(time_to_triage_minutes >= 0, status IN ('Open', 'In Progress'))
), minutes AS (
    SELECT severity, waited, count(*) FILTER (is_triaged) AS triaged, count(*) FILTER (NOT is_triaged) AS waiting,
        sum(count(*)) OVER (PARTITION BY severity ORDER BY waited DESC)::BIGINT AS reached
    FROM waits GROUP BY 1, 2
)
SELECT severity, (waited // 60)::INT AS hours_waited, sum(triaged)::BIGINT AS triaged_count,
    sum(waiting)::BIGINT AS still_waiting_count, arg_min(reached, waited) AS reached_count,
    100 - 100 * arg_max(untriaged, waited) AS triaged_pct
FROM (SELECT *, product(1 - triaged / reached) OVER (PARTITION BY severity ORDER BY waited) AS untriaged FROM minutes)
GROUP BY 1, 2"""


def sla_policy_what_if(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate the breach rate per severity with SLA targets at 50% to 200% of their current values."""
    return sla.sla_policy_what_if(inputs.load_alerts_with_sla(spark, data_dir, policy))


SLA_POLICY_WHAT_IF_SQL = f"""{WITH_ALERTS}, tried AS (
    SELECT *, sla_target_minutes * target_pct / 100 AS target
    FROM (SELECT *, unnest([50, 75, 100, 150, 200]) AS target_pct FROM valid)
)
SELECT severity, target_pct, target AS sla_target_minutes, count(*) AS alert_count,
    count(*) FILTER (time_to_triage_minutes > target) AS breached_count,
    100 * breached_count / alert_count AS sla_breach_rate_pct
FROM tried GROUP BY 1, 2, 3"""


def triage_backlog_by_hour(
    spark: SparkSession,
    data_dir: str,
    end: date = AS_OF,
    start: date = HISTORY_START,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute hourly snapshots of the triage backlog per severity, with waiting and overdue alert counts."""
    return sla.compute_hourly_triage_backlog(
        inputs.load_alerts_with_sla(spark, data_dir, policy), start, end
    )


TRIAGE_BACKLOG_BY_HOUR_SQL = f"""{WITH_ALERTS}, hours AS (
    SELECT unnest(generate_series(TIMESTAMP '{HISTORY_START}', TIMESTAMP '{AS_OF}', INTERVAL 1 HOUR)) AS as_of
), backlog AS (
    SELECT as_of, severity, count(*) AS waiting,
        count(*) FILTER (as_of > alert_timestamp + to_minutes(sla_target_minutes)) AS overdue
    FROM hours JOIN valid
        ON alert_timestamp <= as_of AND as_of < alert_timestamp + to_seconds(round(time_to_triage_minutes * 60))
    GROUP BY ALL
)
SELECT as_of, severity, coalesce(waiting, 0) AS waiting_count, coalesce(overdue, 0) AS overdue_count
FROM (SELECT as_of, unnest(['Critical', 'High', 'Medium', 'Low']) AS severity FROM hours)
LEFT JOIN backlog USING (as_of, severity)"""


def open_alert_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count each analyst's Open and In Progress alerts by severity and age bucket, including untriaged alerts."""
    alerts, _, roster = read_inputs(spark, data_dir)
    return workload.open_alert_aging(alerts, roster, as_of, policy.quality_rules)


OPEN_ALERT_AGING_SQL = f"""
SELECT assigned_analyst, severity, shift AS analyst_shift, count(*) AS open_count,
    count(*) FILTER (age < INTERVAL 1 DAY) AS under_1_day,
    count(*) FILTER (age >= INTERVAL 1 DAY AND age < INTERVAL 7 DAY) AS under_7_days,
    count(*) FILTER (age >= INTERVAL 7 DAY) AS older,
    count(*) FILTER (time_to_triage_minutes IS NULL) AS untriaged_count,
    max(epoch_us(age)) // 60000000 AS oldest_age_minutes
FROM (SELECT *, TIMESTAMP '{AS_OF}' - alert_timestamp AS age FROM alerts)
LEFT JOIN analysts ON assigned_analyst = analyst_id
WHERE alert_id IS NOT NULL AND alert_timestamp <= TIMESTAMP '{AS_OF}'
    AND severity IN ('Critical', 'High', 'Medium', 'Low') AND status IN ('Open', 'In Progress')
GROUP BY ALL"""


def workload_rebalance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return per-analyst targets that distribute each shift's unresolved alerts evenly.

    Also writes the reassignments needed to reach those targets.
    """
    alerts, _, roster = read_inputs(spark, data_dir)
    return plan_rebalance(alerts, roster, new_scratch_path(spark, "rebalance"), policy)[
        "workload_targets"
    ]


WORKLOAD_REBALANCE_SQL = f"""{WITH_ALERTS}, loads AS (
    SELECT analyst_id, shift AS analyst_shift, count(alert_id) AS current_count
    FROM analysts LEFT JOIN valid ON assigned_analyst = analyst_id AND status IN ('Open', 'In Progress')
    WHERE shift IS NOT NULL GROUP BY ALL
), shifts AS (
    SELECT *, sum(current_count) OVER team AS total, count(*) OVER team AS size,
        row_number() OVER (team ORDER BY current_count DESC, analyst_id) AS place
    FROM loads WINDOW team AS (PARTITION BY analyst_shift)
)
SELECT analyst_id, analyst_shift, current_count, ((total + size - place) // size)::BIGINT AS target_count,
    greatest(current_count - target_count, 0) AS give_away, greatest(target_count - current_count, 0) AS take_over
FROM shifts"""
