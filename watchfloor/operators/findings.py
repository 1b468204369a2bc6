"""Rank shifts, source systems and analysts, and summarize the key findings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.metrics import Rounding, round_metric
from watchfloor.operators.anomalies import count_anomalies
from watchfloor.operators.ordering import sort_by_metric
from watchfloor.operators.tally import (
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import TOP_ANALYSTS


def rank_shifts_by_breach_rate(
    alerts: DataFrame, rounding: Rounding = "half_up"
) -> DataFrame:
    """Rank shifts by SLA breach rate, with alert count and mean triage time. Alerts with a null shift are excluded."""
    shift_metrics = aggregate_alerts(
        alerts.filter("analyst_shift IS NOT NULL"), "analyst_shift"
    ).select(
        "analyst_shift",
        F.col("alert_count").alias("alerts_triaged"),
        round_metric(mean_triage_minutes(), rounding).alias("avg_triage_minutes"),
        round_metric(breach_rate(), rounding).alias("sla_breach_rate_pct"),
    )
    return sort_by_metric(shift_metrics, "sla_breach_rate_pct", "analyst_shift")


def rank_sources_by_false_positive_rate(
    alerts: DataFrame, rounding: Rounding = "half_up"
) -> DataFrame:
    """Rank non-null source systems by false-positive rate to guide rule tuning."""
    source_metrics = aggregate_alerts(
        alerts.filter("source_system IS NOT NULL"), "source_system"
    ).select(
        "source_system",
        F.col("alert_count").alias("total_alerts"),
        round_metric(false_positive_rate(), rounding).alias("false_positive_rate_pct"),
        round_metric(mean_triage_minutes(), rounding).alias("avg_triage_minutes"),
    )
    return sort_by_metric(source_metrics, "false_positive_rate_pct", "source_system")


def get_top_breach_analysts(
    analyst_metrics: DataFrame, top_n: int = TOP_ANALYSTS
) -> DataFrame:
    """Return the ``top_n`` rows of ``analyst_performance`` by breach rate across all shifts."""
    return sort_by_metric(
        analyst_metrics, "sla_breach_rate_pct", "assigned_analyst", limit=top_n
    )


def get_top_false_positive_source(ranked_sources: DataFrame) -> DataFrame:
    """Return the top row of ``rank_sources_by_false_positive_rate``; empty if no alert has a false-positive verdict."""
    return ranked_sources.filter(
        "position = 1 AND false_positive_rate_pct IS NOT NULL"
    ).selectExpr(
        "source_system AS noisiest_source",
        "false_positive_rate_pct AS noisiest_source_fp_rate_pct",
    )


def get_top_breach_shift(ranked_shifts: DataFrame) -> DataFrame:
    """Return the top row of ``rank_shifts_by_breach_rate``; empty if no alert has a shift."""
    return ranked_shifts.filter("position = 1").selectExpr(
        "analyst_shift AS riskiest_shift",
        "sla_breach_rate_pct AS riskiest_shift_breach_rate_pct",
    )


def summarize_findings(
    kpis: DataFrame,
    scored: DataFrame,
    ranked_sources: DataFrame,
    ranked_shifts: DataFrame,
) -> DataFrame:
    """Return one row with the KPIs, anomaly count, top false-positive source and top breach shift (null if absent)."""
    findings = {
        "spikes": count_anomalies(scored),
        "tool": get_top_false_positive_source(ranked_sources),
        "shift": get_top_breach_shift(ranked_shifts),
    }
    scalar_subqueries = [
        finding.select(F.struct("*")).scalar().alias(name)
        for name, finding in findings.items()
    ]
    return kpis.select("*", *scalar_subqueries).select(
        *kpis.columns, *(f"{name}.*" for name in findings)
    )
