"""Attribute differences in SLA breach rates to alert mix versus triage performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import week_start
from watchfloor.functions.metrics import percent
from watchfloor.operators.tally import aggregate_alerts

CASE_MIX_COLUMNS = ("source_system", "severity", "is_business_hours")


def compute_analyst_case_mix(
    alerts: DataFrame, case_mix_columns: Sequence[str] = CASE_MIX_COLUMNS
) -> DataFrame:
    """Compare each analyst's observed breaches with those expected at team-wide rates for the same case mix.

    ``breach_ratio`` is observed over expected. ``z_score`` measures the significance of the difference,
    so that analysts are not singled out because of a difficult case mix or a small sample.
    """
    analyst_keys = ("assigned_analyst", "analyst_shift")
    case_mix_window = Window.partitionBy(*case_mix_columns)
    team_rate = F.sum("breached_count").over(case_mix_window) / F.sum(
        "alert_count"
    ).over(case_mix_window)
    analyst_stats = (
        aggregate_alerts(alerts, *analyst_keys, *case_mix_columns)
        .withColumn("team_rate", team_rate)
        .groupBy(*analyst_keys)
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.sum("breached_count").alias("breached_count"),
            F.expr("sum(alert_count * team_rate) AS expected_breaches"),
            F.expr("sum(alert_count * team_rate * (1 - team_rate)) AS variance"),
        )
    )
    return analyst_stats.selectExpr(
        "* EXCEPT (variance)",
        "try_divide(breached_count, expected_breaches) AS breach_ratio",
        "try_divide(breached_count - expected_breaches, sqrt(variance)) AS z_score",
    )


def decompose_breach_rate_change(
    alerts: DataFrame, key: str = "source_system"
) -> DataFrame:
    """Decompose the week-over-week change in the overall breach rate by ``key``, in percentage points.

    ``rate_effect_pts`` comes from a change in a group's own rate, and ``mix_effect_pts`` from an above- or
    below-average group gaining or losing share (Kitagawa, 1955). A week's effects sum to its
    ``overall_change_pts``. A week is included only if both it and the previous week have alerts.
    """
    weekly_counts = aggregate_alerts(
        alerts, week_start("alert_date").alias("week"), key
    )
    stack_weeks_expr = """stack(2,
        week, alert_count, breached_count, 0L, 0L,
        week + 7, 0L, 0L, alert_count, breached_count
    ) AS (week_start, alerts_now, breaches_now, alerts_then, breaches_then)"""
    count_columns = ("alerts_now", "breaches_now", "alerts_then", "breaches_then")
    week_pairs = (
        weekly_counts.selectExpr(key, stack_weeks_expr)
        .groupBy("week_start", key)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    week_window = Window.partitionBy("week_start")
    metrics = {}
    for period in ("now", "then"):
        total_alerts = F.sum(f"alerts_{period}").over(week_window)
        metrics[f"share_{period}"] = F.try_divide(f"alerts_{period}", total_alerts)
        metrics[f"rate_{period}"] = percent(f"breaches_{period}", f"alerts_{period}")
        metrics[f"overall_{period}"] = percent(
            F.sum(f"breaches_{period}").over(week_window), total_alerts
        )
    mean_group_rate = "coalesce((rate_now + rate_then) / 2, rate_now, rate_then)"
    effects = week_pairs.withColumns(metrics).selectExpr(
        "week_start",
        key,
        "alerts_now AS alert_count",
        "alerts_then AS previous_alert_count",
        f"(share_now - share_then) * ({mean_group_rate} - (overall_now + overall_then) / 2) AS mix_effect_pts",
        "coalesce(rate_now - rate_then, 0) * (share_now + share_then) / 2 AS rate_effect_pts",
        "overall_now - overall_then AS overall_change_pts",
    )
    return effects.filter("overall_change_pts IS NOT NULL")
