"""Workload reporting and rebalancing for shifts and analysts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchfloor.functions.clock import timestamp_literal, week_start
from watchfloor.operators.enrich import add_alert_age, select_roster_shifts
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ordering import number_rows
from watchfloor.operators.quality import filter_valid_pre_triage
from watchfloor.operators.tally import (
    breach_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import QUALITY_RULES, UNRESOLVED_STATUSES

_DAY_MINUTES = 24 * 60
_WEEK_MINUTES = 7 * _DAY_MINUTES


def weekly_shift_review(alerts: DataFrame) -> DataFrame:
    """Compute alerts per analyst and the current and previous week's breach rates, by week and shift."""
    week = week_start("alert_date").alias("week_start")
    analyst_stats = aggregate_alerts(
        alerts.filter("analyst_shift IS NOT NULL"),
        week,
        "analyst_shift",
        "assigned_analyst",
    )
    shift_stats = analyst_stats.groupBy("week_start", "analyst_shift").agg(
        F.sum("alert_count").alias("alert_count"),
        F.count("*").alias("analyst_count"),
        F.avg("alert_count").alias("alerts_per_analyst"),
        F.sum("breached_count").alias("breached_count"),
    )
    previous_week = (
        Window.partitionBy("analyst_shift")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rate_cols = {
        "sla_breach_rate_pct": breach_rate(),
        "previous_breach_rate_pct": F.max(breach_rate()).over(previous_week),
    }
    return shift_stats.withColumns(rate_cols).drop("breached_count")


def shift_coverage_by_hour(alerts: DataFrame) -> DataFrame:
    """Compute alert counts, mean triage time and SLA breach rate by hour of day and shift."""
    keys = ("alert_hour", "analyst_shift", "is_business_hours")
    return aggregate_alerts(alerts, *keys).select(
        *keys,
        "alert_count",
        "high_severity_count",
        mean_triage_minutes().alias("avg_triage_minutes"),
        breach_rate().alias("sla_breach_rate_pct"),
    )


def open_alert_aging(
    alerts: DataFrame,
    roster: DataFrame,
    as_of: date,
    rules: Mapping[str, str] = QUALITY_RULES,
) -> DataFrame:
    """Count each analyst's unresolved alerts by severity and age bucket at ``as_of``.

    Takes unvalidated alerts and applies every quality rule except the triage-time rule, because
    untriaged alerts are the main focus of this report.
    """
    unresolved = _filter_unresolved(filter_valid_pre_triage(alerts, rules)).filter(
        F.col("alert_timestamp") <= timestamp_literal(as_of)
    )
    age = F.col("alert_age_minutes")
    agg_exprs = {
        "open_count": F.count("*"),
        "under_1_day": F.count_if(age < _DAY_MINUTES),
        "under_7_days": F.count_if((age >= _DAY_MINUTES) & (age < _WEEK_MINUTES)),
        "older": F.count_if(age >= _WEEK_MINUTES),
        "untriaged_count": F.count_if(F.isnull("time_to_triage_minutes")),
        "oldest_age_minutes": F.max(age),
    }
    return (
        add_alert_age(unresolved, as_of)
        .groupBy("assigned_analyst", "severity")
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .join(select_roster_shifts(roster), "assigned_analyst", "left")
        .select("assigned_analyst", "severity", "analyst_shift", *agg_exprs)
    )


def workload_targets(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each rostered analyst's unresolved alert count, target count, and surplus or deficit.

    Targets split each shift's alerts evenly. The remainder stays with the busiest analysts to minimize reassignments.
    """
    unresolved_counts = _filter_unresolved(alerts).groupBy("assigned_analyst").count()
    analysts = (
        select_roster_shifts(roster)
        .filter("analyst_shift IS NOT NULL")
        .join(unresolved_counts, "assigned_analyst", "left")
    )
    workloads = analysts.selectExpr(
        "assigned_analyst AS analyst_id",
        "analyst_shift",
        "coalesce(count, 0) AS current_count",
    )
    shift_window = Window.partitionBy("analyst_shift")
    shift_cols = {
        "shift_total": F.sum("current_count").over(shift_window),
        "shift_size": F.count("*").over(shift_window),
        "load_rank": F.row_number().over(
            shift_window.orderBy(F.desc("current_count"), "analyst_id")
        ),
    }
    targets = workloads.withColumns(shift_cols).selectExpr(
        *workloads.columns,
        "shift_total div shift_size + int(load_rank <= shift_total % shift_size) AS target_count",
    )
    return targets.selectExpr(
        "*",
        "greatest(current_count - target_count, 0) AS give_away",
        "greatest(target_count - current_count, 0) AS take_over",
    )


def workload_moves(alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the alerts to reassign to meet the workload targets, with their old and new analysts.

    ``targets`` must come from ``workload_targets`` on the same alerts. Open alerts are reassigned
    before those in progress, newest first. Each shift's reassigned alerts form a single queue, and each
    analyst below target receives the next contiguous range.
    """
    shift_window = Window.partitionBy("analyst_shift").orderBy("analyst_id")
    overloaded_analysts = targets.filter("give_away > 0").select(
        F.col("analyst_id").alias("old_analyst"),
        "analyst_shift",
        "give_away",
        _exclusive_running_sum("current_count", Window.orderBy("analyst_id")).alias(
            "held_by_earlier"
        ),
        _exclusive_running_sum("give_away", shift_window).alias("given_by_earlier"),
    )
    underloaded_analysts = targets.filter("take_over > 0").select(
        F.col("analyst_id").alias("new_analyst"),
        "analyst_shift",
        "take_over",
        _exclusive_running_sum("take_over", shift_window).alias("taken_by_earlier"),
    )
    alert_cols = ("alert_id", "alert_timestamp", "severity", "status")
    unresolved = _filter_unresolved(alerts).selectExpr(
        *alert_cols, "assigned_analyst AS old_analyst"
    )
    candidates = lookup_join(unresolved, overloaded_analysts, ["old_analyst"], "inner")
    queue = (
        number_rows(
            candidates,
            "old_analyst",
            F.col("status") != "Open",
            F.desc("alert_timestamp"),
            "alert_id",
            "severity",
        )
        .filter("position - held_by_earlier <= give_away")
        .withColumn("place", F.expr("given_by_earlier + position - held_by_earlier"))
    )
    # Join fan-out is bounded by the roster size, and the range filter keeps exactly one analyst per alert.
    return (
        lookup_join(queue, underloaded_analysts, ["analyst_shift"], "inner")
        .filter("place > taken_by_earlier AND place <= taken_by_earlier + take_over")
        .select(*alert_cols, "analyst_shift", "old_analyst", "new_analyst")
    )


def _filter_unresolved(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("status").isin(*UNRESOLVED_STATUSES))


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(window) - F.col(value_col)
