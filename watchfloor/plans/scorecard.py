"""Queries for the scorecard panels and JSON payload."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.jobs.analysis import publish_scorecard
from watchfloor.operators import anomalies, scorecard, summaries
from watchfloor.plans import inputs, kpis
from watchfloor.plans.anomalies import TOTAL_VOLUME_ANOMALIES_SQL
from watchfloor.plans.operations import TOP_BREACH_ANALYSTS_SQL
from watchfloor.plans.sql import BREACH_RATE, FP_RATE, MEAN_TRIAGE, WITH_ALERTS
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.scratch import checkpoint, new_scratch_path


def kpi_cards(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Format the four KPIs as labelled cards for the top of the scorecard."""
    return scorecard.build_kpi_cards(kpis.kpi_summary(spark, data_dir, policy))


KPI_CARDS_SQL = f"""
SELECT unnest([1, 2, 3, 4]) AS position,
    unnest(['Total Alerts', 'False Positive Rate', 'Avg Time to Triage', 'SLA Breach Rate']) AS label,
    replace(unnest([
        format('{{:,}}', total_alerts), false_positive_rate_pct || '%',
        round(avg_time_to_triage_minutes / 60, 1) || 'h', sla_breach_rate_pct || '%'
    ]), '.0', '') AS value
FROM ({kpis.KPI_SUMMARY_SQL})"""


def kpi_card_footers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the KPI card footers: the source system count and the mean triage time in minutes."""
    return scorecard.kpi_card_footers(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


KPI_CARD_FOOTERS_SQL = f"""{WITH_ALERTS}
SELECT count(DISTINCT source_system) AS source_count, round({MEAN_TRIAGE}, 1) AS avg_triage_minutes,
    'Across ' || source_count || ' source systems' AS total_alerts_footer,
    replace(format('{{:,.1f}}', avg_triage_minutes), '.0', '') || ' min average' AS triage_footer
FROM valid"""


def mark_anomaly_days(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily alert totals, flagging days with a volume anomaly in any source system."""
    daily_counts = checkpoint(inputs.load_daily_counts(spark, data_dir, policy))
    scored_df = anomalies.source_volume_anomalies(daily_counts, policy.detector)
    return scorecard.mark_anomaly_days(scorecard.daily_trend(daily_counts), scored_df)


MARK_ANOMALY_DAYS_SQL = f"""{WITH_ALERTS}
SELECT alert_date AS date, total_days.alert_count AS count,
    count(*) FILTER (is_anomaly) AS flagged_sources, flagged_sources > 0 AS is_anomaly_day
FROM total_days LEFT JOIN tool_scores USING (alert_date) GROUP BY 1, 2"""


def anomaly_digest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the ticker message listing each total volume spike with its alert count and baseline."""
    scored_df = anomalies.score_total_volume(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )
    return scorecard.build_anomaly_digest(scored_df)


ANOMALY_DIGEST_SQL = f"""{WITH_ALERTS}
SELECT count(*) AS spike_count, concat(
    string_agg(
        concat(alert_date, ' — ', alert_count, ' alerts (vs. ~', round(rolling_mean)::BIGINT, '/day baseline)'),
        ' | ' ORDER BY alert_date
    ),
    ' — ', count(*), if(count(*) > 1, ' volume spikes', ' volume spike'), ' flagged this period'
) AS message
FROM total_scores WHERE is_anomaly"""


def severity_mix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the alert count and share of the total for each severity, most severe first."""
    return scorecard.severity_mix(
        scorecard.compute_severity_totals(
            kpis.severity_by_source(spark, data_dir, policy)
        )
    )


SEVERITY_MIX_SQL = f"""{WITH_ALERTS}
SELECT list_position(['Critical', 'High', 'Medium', 'Low'], severity) AS position, severity, count(*) AS alert_count,
    (SELECT count(*) FROM valid) AS total_alerts, round(count(*) / (SELECT count(*) FROM valid) * 100, 1) AS share_pct
FROM valid GROUP BY severity"""


def source_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank source systems by alert volume, with their KPIs and volume relative to the largest source."""
    return scorecard.source_summary(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


SOURCE_SUMMARY_SQL = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY total DESC, source_system NULLS LAST)::INT AS position, *,
    round(total / max(total) OVER () * 100)::INT AS relative_volume_pct
FROM (
    SELECT source_system, count(*) AS total, round({FP_RATE}, 1) AS fp_rate,
        round({MEAN_TRIAGE}, 1) AS avg_triage, round({BREACH_RATE}, 1) AS sla_breach
    FROM valid GROUP BY ALL
)"""


def shift_sla_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each shift's alert count, SLA breach rate and status: 'warn' above 44% by default, otherwise 'ok'."""
    shift_summary = scorecard.summarize_shifts(
        inputs.load_analyst_aggregates(spark, data_dir, policy)
    )
    return scorecard.shift_sla_status(shift_summary, policy.warn_above_pct)


SHIFT_SLA_STATUS_SQL = f"""{WITH_ALERTS}
SELECT analyst_shift, count(*) AS alerts, round({BREACH_RATE}, 1) AS sla_breach,
    if(sla_breach > 44, 'warn', 'ok') AS sla_status
FROM enriched WHERE analyst_shift IS NOT NULL GROUP BY 1"""


def business_unit_volume(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank business units by alert volume. Alerts with a null business unit form one group."""
    return scorecard.business_unit_volume(
        inputs.load_asset_aggregates(spark, data_dir, policy)
    )


BUSINESS_UNIT_VOLUME_SQL = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY count(*) DESC, business_unit NULLS LAST)::INT AS position,
    business_unit, count(*) AS alert_count
FROM enriched GROUP BY business_unit"""


def critical_asset_risk(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank business units by the share of Critical and High alerts on their top-tier assets."""
    return scorecard.critical_asset_risk(
        summaries.compute_business_unit_risk(
            inputs.load_asset_aggregates(spark, data_dir, policy)
        )
    )


CRITICAL_ASSET_RISK_SQL = f"""
SELECT row_number() OVER (ORDER BY pct_high_or_critical DESC, business_unit NULLS LAST)::INT AS position,
    business_unit, pct_high_or_critical,
    round(pct_high_or_critical / nullif(max(pct_high_or_critical) OVER (), 0) * 100)::INT AS relative_risk_pct
FROM ({kpis.RISK_BY_BUSINESS_UNIT_SQL}) WHERE asset_criticality = 'Tier 1 - Critical'"""


def scorecard_matrix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a KPI cube over source system, severity, business unit and shift, including all subtotals."""
    return scorecard.scorecard_matrix(inputs.enriched(spark, data_dir, policy))


SCORECARD_MATRIX_SQL = f"""{WITH_ALERTS}
SELECT grouping(source_system, severity, business_unit, analyst_shift)::INT AS rolled_up,
    source_system, severity, business_unit, analyst_shift, count(*) AS alert_count,
    {FP_RATE} AS false_positive_rate_pct, {MEAN_TRIAGE} AS avg_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM enriched GROUP BY CUBE (source_system, severity, business_unit, analyst_shift) HAVING count(*) > 0"""


def scorecard_payload(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the nine-section JSON payload for the scorecard page and read it back."""
    source_aggregates, owner_aggregates = summaries.build_summary_aggregates(
        inputs.enriched(spark, data_dir, policy)
    )
    # The scorecard only aggregates the enriched table, so pass pre-aggregated rows to scan the alerts only once.
    curated_tables = {
        "alerts_enriched": source_aggregates,
        **summaries.build_summary_tables(source_aggregates, owner_aggregates),
    }
    return publish_scorecard(
        curated_tables, new_scratch_path(spark, "scorecard"), policy
    )


def _section_sql(panel_sql: str, fields: str, order_by: str = "position") -> str:
    return f"(SELECT coalesce(list(struct_pack({fields}) ORDER BY {order_by}), []) FROM ({panel_sql}))"


SCORECARD_PAYLOAD_SQL = f"""{WITH_ALERTS}
SELECT
    struct_pack(
        total_alerts := count(*), fp_rate := round({FP_RATE}, 1),
        avg_triage_min := round({MEAN_TRIAGE}, 1), sla_breach_rate := round({BREACH_RATE}, 1)
    ) AS kpi,
    {_section_sql(MARK_ANOMALY_DAYS_SQL, "date, count", "date")} AS daily_trend,
    {_section_sql(TOTAL_VOLUME_ANOMALIES_SQL, "alert_date, count", "alert_date")} AS anomalies,
    struct_pack(
        "Critical" := count(*) FILTER (severity = 'Critical'), "High" := count(*) FILTER (severity = 'High'),
        "Medium" := count(*) FILTER (severity = 'Medium'), "Low" := count(*) FILTER (severity = 'Low')
    ) AS severity_totals,
    {_section_sql(SOURCE_SUMMARY_SQL, "source_system, total, fp_rate, avg_triage, sla_breach")} AS source_summary,
    {_section_sql(SHIFT_SLA_STATUS_SQL, "analyst_shift, alerts, sla_breach", "analyst_shift")} AS shift_perf,
    {_section_sql(BUSINESS_UNIT_VOLUME_SQL, "business_unit, alert_count")} AS bu_risk,
    {_section_sql(CRITICAL_ASSET_RISK_SQL, "business_unit, pct_high_or_critical")} AS crit_asset_risk,
    {_section_sql(TOP_BREACH_ANALYSTS_SQL, "assigned_analyst, analyst_shift, alerts_triaged, sla_breach_rate_pct")}
        AS top_breach_analysts
FROM valid"""
