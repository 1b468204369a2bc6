"""Identify the detection rules where tuning or suppression would save the most triage effort."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import time_slot
from watchfloor.functions.metrics import percent
from watchfloor.operators.joins import find_hot_buckets, key_bucket
from watchfloor.operators.ordering import rank_within
from watchfloor.operators.periods import period_start
from watchfloor.operators.series import exceeds_threshold
from watchfloor.operators.tally import false_positive_rate, aggregate_alerts
from watchfloor.policy import HIGH_SEVERITIES
from watchfloor.sources.scratch import checkpoint


def rule_tuning_candidates(alerts: DataFrame) -> DataFrame:
    """Rank each source system's rules by false-positive count among Medium and Low severity alerts.

    A rule is a candidate if its false-positive rate exceeds the overall rate for those alerts.
    """
    rule_stats = checkpoint(
        aggregate_alerts(
            alerts.filter(~F.col("severity").isin(*HIGH_SEVERITIES)),
            "source_system",
            "alert_type",
        )
    )
    overall_rate = aggregate_alerts(rule_stats).select(false_positive_rate()).scalar()
    scored_rules = rule_stats.select(
        "source_system",
        "alert_type",
        "alert_count",
        "judged_count",
        "false_positive_count",
        false_positive_rate().alias("false_positive_rate_pct"),
        F.coalesce(false_positive_rate() > overall_rate, F.lit(False)).alias(
            "is_candidate"
        ),
    )
    return rank_within(
        scored_rules, ["source_system"], "false_positive_count", "alert_type"
    )


def find_noisy_asset_rules(alerts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find (asset, rule) pairs that account for at least ``min_share`` of alerts where both keys are non-null.

    Pairs are nearly unique per alert, so counting all of them would shuffle the whole table. The first
    pass counts hash buckets of pairs instead. The second counts pairs only in the few buckets that
    reach the threshold, so the result is still exact.
    """
    keys = ["asset_id", "alert_type"]
    pairs = alerts.select(*keys).dropna()
    # Small enough to broadcast: at most 1 / min_share rows.
    hot_buckets = F.broadcast(find_hot_buckets(pairs, keys, min_share))
    return (
        pairs.withColumn("bucket", key_bucket(keys))
        .join(hot_buckets, "bucket")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("alert_count"), F.max("total_rows").alias("total_alerts")
        )
        .filter(F.col("alert_count") / F.col("total_alerts") >= min_share)
    )


def detect_rule_drift(
    alerts: DataFrame, end: date, recent_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each rule's false-positive rate in the ``recent_days`` days through ``end`` with its earlier rate.

    ``z_score`` comes from a pooled two-proportion z-test and is positive if the rate increased. It is null
    if either period has no verdicts or all verdicts are identical. Drift is flagged in both directions.
    """
    is_recent = F.col("alert_date") >= period_start(end, recent_days)
    false_positive = F.col("false_positive").cast("int")
    rule_stats = (
        alerts.filter(false_positive.isNotNull() & (F.col("alert_date") <= end))
        .groupBy("source_system", "alert_type")
        .agg(
            F.count_if(~is_recent).alias("earlier_judged"),
            F.count_if(is_recent).alias("recent_judged"),
            (F.avg(F.when(~is_recent, false_positive)) * 100).alias("earlier_rate_pct"),
            (F.avg(F.when(is_recent, false_positive)) * 100).alias("recent_rate_pct"),
            F.avg(false_positive).alias("pooled"),
        )
    )
    standard_error = "sqrt(pooled * (1 - pooled) * (try_divide(1, earlier_judged) + try_divide(1, recent_judged)))"
    z_score = F.expr(
        f"try_divide(recent_rate_pct - earlier_rate_pct, 100 * {standard_error})"
    )
    return rule_stats.withColumns(
        {
            "z_score": z_score,
            "has_drifted": exceeds_threshold(F.abs(z_score), z_threshold),
        }
    ).drop("pooled")


def suppression_what_if(
    alerts: DataFrame, window_minutes: Sequence[int] = (15, 60, 1440)
) -> DataFrame:
    """Compute triage savings per source system from merging alerts into one ticket per rule, asset and window.

    Uses clock-aligned tumbling windows. ``mixed_tickets`` measures the risk: tickets containing both true
    and false positives. Alerts are aggregated once, into time slots that evenly divide every window size.
    Tickets are nearly as numerous as alerts, so they are never held in memory: a single time-ordered pass
    counts, for all window sizes, the slots that open a ticket and those that first make one mixed.
    """
    suppression_keys = ("asset_id", "source_system", "alert_type")
    slot_minutes = math.gcd(*window_minutes)
    slot = F.col("slot")
    false_positive = F.col("false_positive")
    slot_stats = (
        alerts.dropna(subset=["alert_type", "asset_id"])
        .groupBy(
            *suppression_keys,
            time_slot(F.col("alert_timestamp"), slot_minutes).alias("slot"),
        )
        .agg(
            F.count("*").alias("alerts"),
            F.min(false_positive).eqNullSafe(False).alias("has_real"),
            F.max(false_positive).eqNullSafe(True).alias("has_false"),
        )
    )
    # Each window partition has at most one row per time slot.
    preceding_window = (
        Window.partitionBy(*suppression_keys)
        .orderBy(slot)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_slots = slot_stats.withColumns(
        {
            "last_slot": F.max(slot).over(preceding_window),
            "last_real": F.max(F.when(F.col("has_real"), slot)).over(preceding_window),
            "last_false": F.max(F.when(F.col("has_false"), slot)).over(
                preceding_window
            ),
        }
    )
    agg_exprs = [
        _ticket_totals(window_size, slot_minutes)
        for window_size in dict.fromkeys(window_minutes)
    ]
    source_totals = with_previous_slots.groupBy("source_system").agg(
        F.array(*agg_exprs).alias("windows")
    )
    scenarios = source_totals.select("source_system", F.inline("windows"))
    return scenarios.withColumn(
        "saved_pct", 100 - percent("ticket_count", "alert_count")
    )


def _ticket_totals(window_minutes: int, slot_minutes: int) -> Column:
    slots_per_ticket = window_minutes // slot_minutes

    def is_same_ticket(previous_slot_col: str) -> Column:
        return F.expr(
            f"{previous_slot_col} div {slots_per_ticket} = slot div {slots_per_ticket}"
        ).eqNullSafe(True)

    had_true_positive = is_same_ticket("last_real")
    had_false_positive = is_same_ticket("last_false")
    is_mixed = (had_true_positive | F.col("has_real")) & (
        had_false_positive | F.col("has_false")
    )
    return F.struct(
        F.lit(window_minutes).alias("window_minutes"),
        F.sum("alerts").alias("alert_count"),
        F.count_if(~is_same_ticket("last_slot")).alias("ticket_count"),
        F.count_if(is_mixed & ~(had_true_positive & had_false_positive)).alias(
            "mixed_tickets"
        ),
    )
