"""Build the scorecard panels and the payload used to render them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.metrics import (
    minutes_to_hours,
    percent,
    round_metric,
    format_decimal,
)
from watchfloor.operators.anomalies import (
    get_anomaly_dates,
    detect_total_volume_anomalies,
)
from watchfloor.operators.findings import get_top_breach_analysts
from watchfloor.operators.ordering import sort_by_metric
from watchfloor.operators.tally import (
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
    aggregate_cube,
)
from watchfloor.policy import (
    DEFAULT_POLICY,
    SEVERITIES,
    TOP_ASSET_TIER,
    BREACH_WARN_THRESHOLD_PCT,
    Policy,
)
from watchfloor.sources.scratch import checkpoint

MATRIX_DIMENSIONS = ("source_system", "severity", "business_unit", "analyst_shift")


def build_kpi_cards(kpi: DataFrame) -> DataFrame:
    """Format the ``kpi_summary`` row as four cards, each with a label and a display value."""
    hours = minutes_to_hours(F.col("avg_time_to_triage_minutes"))
    cards = {
        "Total Alerts": F.format_number("total_alerts", 0),
        "False Positive Rate": F.concat(
            format_decimal("false_positive_rate_pct"), F.lit("%")
        ),
        "Avg Time to Triage": F.concat(format_decimal(hours), F.lit("h")),
        "SLA Breach Rate": F.concat(format_decimal("sla_breach_rate_pct"), F.lit("%")),
    }
    card_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            value.alias("value"),
        )
        for position, (label, value) in enumerate(cards.items(), start=1)
    ]
    return kpi.select(F.inline(F.array(*card_structs)))


def kpi_card_footers(alerts: DataFrame) -> DataFrame:
    """Return a single row with the non-null source system count, mean triage minutes and their footer text."""
    summary = aggregate_alerts(alerts, "source_system").agg(
        F.count("source_system").alias("source_count"),
        round_metric(F.try_divide(F.sum("triage_minutes"), F.sum("alert_count"))).alias(
            "avg_triage_minutes"
        ),
    )
    return summary.selectExpr(
        "*",
        "concat('Across ', source_count, ' source systems') AS total_alerts_footer",
        "concat(format_number(avg_triage_minutes, '#,##0.#'), ' min average') AS triage_footer",
    )


def daily_trend(daily_volume: DataFrame) -> DataFrame:
    """Sum daily volumes across source systems, returning ``date, count`` in date order."""
    totals = daily_volume.groupBy(F.col("alert_date").alias("date")).agg(
        F.sum("alert_count").alias("count")
    )
    return totals.orderBy("date")


def mark_anomaly_days(trend: DataFrame, scored_volume: DataFrame) -> DataFrame:
    """Add an anomaly flag and the number of anomalous source systems to each day of the trend."""
    joined = trend.join(
        get_anomaly_dates(scored_volume).withColumnRenamed("alert_date", "date"),
        "date",
        "left",
    )
    return joined.selectExpr(
        "date",
        "count",
        "coalesce(flagged_sources, 0) AS flagged_sources",
        "flagged_sources IS NOT NULL AS is_anomaly_day",
    ).orderBy("date")


def build_anomaly_digest(scored_totals: DataFrame) -> DataFrame:
    """Summarize the scored daily totals as one row with the spike count and a message listing each spike."""
    spike_text = F.format_string(
        "%s — %d alerts (vs. ~%d/day baseline)",
        F.col("alert_date").cast("string"),
        "alert_count",
        F.round("rolling_mean").cast("long"),
    )
    # Each item starts with its ISO date, so sorting the text sorts by date.
    spikes = scored_totals.filter("is_anomaly").agg(
        F.count("*").alias("spike_count"),
        F.array_join(F.sort_array(F.collect_list(spike_text)), " | ").alias("items"),
    )
    noun = F.when(F.col("spike_count") > 1, "spikes").otherwise("spike")
    message = F.format_string(
        "%s — %d volume %s flagged this period", "items", "spike_count", noun
    )
    return spikes.select("spike_count", message.alias("message"))


def compute_severity_totals(severity_by_source: DataFrame) -> DataFrame:
    """Sum the ``severity_by_source`` alert counts per severity. ``position`` is 1 for the most severe level."""
    position = (
        F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
        .cast("int")
        .alias("position")
    )
    totals = severity_by_source.groupBy("severity").agg(
        F.sum("alert_count").alias("alert_count")
    )
    return totals.select(position, "severity", "alert_count")


def severity_mix(totals: DataFrame) -> DataFrame:
    """Add the grand total and each severity's share of it to the output of ``compute_severity_totals``."""
    with_total = totals.withColumn(
        "total_alerts", F.sum("alert_count").over(Window.partitionBy())
    )
    return with_total.withColumn(
        "share_pct", round_metric(percent("alert_count", "total_alerts"))
    ).orderBy("position")


def source_summary(alerts: DataFrame) -> DataFrame:
    """Rank source systems by alert volume, with their KPIs and their volume relative to the largest source."""
    source_kpis = aggregate_alerts(alerts, "source_system").select(
        "source_system",
        F.col("alert_count").alias("total"),
        round_metric(false_positive_rate()).alias("fp_rate"),
        round_metric(mean_triage_minutes()).alias("avg_triage"),
        round_metric(breach_rate()).alias("sla_breach"),
        percent_of_max("alert_count").alias("relative_volume_pct"),
    )
    return sort_by_metric(source_kpis, "total", "source_system")


def summarize_shifts(alerts: DataFrame) -> DataFrame:
    """Return the alert count and SLA breach rate for each non-null shift, ordered by shift name."""
    shifts = aggregate_alerts(
        alerts.filter("analyst_shift IS NOT NULL"), "analyst_shift"
    )
    metric_cols = [
        F.col("alert_count").alias("alerts"),
        round_metric(breach_rate()).alias("sla_breach"),
    ]
    return shifts.select("analyst_shift", *metric_cols).orderBy("analyst_shift")


def shift_sla_status(
    shifts: DataFrame, threshold_pct: float = BREACH_WARN_THRESHOLD_PCT
) -> DataFrame:
    """Add ``sla_status`` to a shift summary: 'warn' if the rounded breach rate exceeds ``threshold_pct``, else 'ok'."""
    return shifts.withColumn(
        "sla_status",
        F.when(F.col("sla_breach") > threshold_pct, "warn").otherwise("ok"),
    )


def business_unit_volume(unit_risk: DataFrame) -> DataFrame:
    """Rank the business units in ``risk_by_business_unit`` by alert volume across all asset tiers."""
    unit_totals = unit_risk.groupBy("business_unit").agg(
        F.sum("alert_count").alias("alert_count")
    )
    return sort_by_metric(unit_totals, "alert_count", "business_unit")


def critical_asset_risk(unit_risk: DataFrame, tier: str = TOP_ASSET_TIER) -> DataFrame:
    """Rank business units by their share of high or critical alerts in ``tier``, with risk relative to the top unit."""
    tier_risk = unit_risk.filter(F.col("asset_criticality") == tier).select(
        "business_unit",
        "pct_high_or_critical",
        percent_of_max("pct_high_or_critical").alias("relative_risk_pct"),
    )
    return sort_by_metric(tier_risk, "pct_high_or_critical", "business_unit")


def percent_of_max(metric: str) -> Column:
    """Return ``metric`` as an integer percentage of its maximum, for sizing chart bars. Null if the maximum is 0."""
    return F.round(percent(metric, F.max(metric).over(Window.partitionBy()))).cast(
        "int"
    )


def scorecard_matrix(
    alerts: DataFrame, dimensions: Sequence[str] = MATRIX_DIMENSIONS
) -> DataFrame:
    """Compute unrounded KPIs for every grouping set of the dimensions; see ``aggregate_cube`` for ``rolled_up``."""
    return aggregate_cube(alerts, *dimensions).select(
        "rolled_up",
        *dimensions,
        "alert_count",
        false_positive_rate().alias("false_positive_rate_pct"),
        mean_triage_minutes().alias("avg_triage_minutes"),
        breach_rate().alias("sla_breach_rate_pct"),
    )


def build_scorecard_payload(
    curated: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the scorecard payload from the six curated tables, as a single row with nine sections.

    Its arrays have one entry per day, source system, shift or business unit, so it does not grow with alert volume.
    """
    daily_volume = curated["daily_volume_by_source"]
    unit_risk = curated["risk_by_business_unit"]
    # Summary rates are rounded and cannot be re-aggregated, so recompute source and shift totals from the alerts.
    source_shift_totals = checkpoint(
        aggregate_alerts(curated["alerts_enriched"], "source_system", "analyst_shift")
    )
    kpi = curated["kpi_summary"].selectExpr(
        "total_alerts",
        "false_positive_rate_pct AS fp_rate",
        "avg_time_to_triage_minutes AS avg_triage_min",
        "sla_breach_rate_pct AS sla_breach_rate",
    )
    severity_totals = curated["severity_by_source"].selectExpr(
        *(
            f"coalesce(sum(alert_count) FILTER (WHERE severity = '{level}'), 0) AS {level}"
            for level in SEVERITIES
        )
    )
    analysts = get_top_breach_analysts(
        curated["analyst_performance"], policy.top_analysts
    )
    sections = {
        "daily_trend": _collect_sorted_rows(daily_trend(daily_volume), "date"),
        "anomalies": _collect_sorted_rows(
            detect_total_volume_anomalies(daily_volume, policy.detector), "alert_date"
        ),
        "severity_totals": severity_totals.select(F.struct("*")).scalar(),
        "source_summary": _collect_sorted_rows(
            source_summary(source_shift_totals).drop("relative_volume_pct")
        ),
        "shift_perf": _collect_sorted_rows(
            summarize_shifts(source_shift_totals), "analyst_shift"
        ),
        "bu_risk": _collect_sorted_rows(business_unit_volume(unit_risk)),
        "crit_asset_risk": _collect_sorted_rows(
            critical_asset_risk(unit_risk).drop("relative_risk_pct")
        ),
        "top_breach_analysts": _collect_sorted_rows(
            analysts.drop("avg_triage_minutes")
        ),
    }
    return kpi.agg(F.first(F.struct(*kpi.columns)).alias("kpi")).withColumns(sections)


def _collect_sorted_rows(panel: DataFrame, sort_col: str = "position") -> Column:
    """Collect a panel's rows into an array sorted by ``sort_col``, omitting ``position`` as the index implies it."""
    entry = F.struct(*(name for name in panel.columns if name != "position")).alias(
        "entry"
    )
    return panel.agg(
        F.sort_array(F.collect_list(F.struct(sort_col, entry))).entry
    ).scalar()
