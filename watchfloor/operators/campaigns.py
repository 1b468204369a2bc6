"""Detect campaigns: groups of high-severity alerts connected by shared assets and rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import minutes_interval, time_slot
from watchfloor.operators.components import connected_components
from watchfloor.operators.joins import lookup_join
from watchfloor.policy import HIGH_SEVERITIES
from watchfloor.sources.scratch import materialize, materialize_narrow

_RULE_KEYS = ["source_system", "alert_type"]


def detect_alert_campaigns(
    alerts: DataFrame, asset_gap_minutes: int = 30, rule_gap_minutes: int = 5
) -> DataFrame:
    """Return one row per campaign that affects at least two assets.

    Uses Critical and High alerts that have an asset and are not marked as false positives. Two alerts are linked
    if they share an asset, or a source and rule, within the respective gap. To avoid a pairwise self-join, each
    alert is assigned to one asset session and one rule session, and connected components are computed over sessions.
    """
    alert_timestamp = F.col("alert_timestamp")
    high_severity_alerts = alerts.filter(
        f"severity IN {HIGH_SEVERITIES} AND asset_id IS NOT NULL AND false_positive IS NOT TRUE"
    )
    slot_minutes = {"asset_slot": asset_gap_minutes, "rule_slot": rule_gap_minutes}
    slot_columns = [
        time_slot(alert_timestamp, minutes).alias(name)
        for name, minutes in slot_minutes.items()
    ]
    slot_aggregates = materialize(
        high_severity_alerts.groupBy("asset_id", *_RULE_KEYS, *slot_columns).agg(
            F.min(alert_timestamp).alias("started_at"),
            F.max(alert_timestamp).alias("ended_at"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("severity") == "Critical").alias("critical_count"),
        )
    )
    asset_sessions = _sessionize_slots(
        slot_aggregates, ["asset_id"], "asset_slot", asset_gap_minutes
    ).withColumn("node", F.col("run") * 2)
    rule_sessions = _sessionize_slots(
        slot_aggregates, _RULE_KEYS, "rule_slot", rule_gap_minutes
    ).withColumn("other", F.col("run") * 2 + 1)
    with_asset_session = lookup_join(
        slot_aggregates, asset_sessions.drop("run"), ["asset_id", "asset_slot"]
    )
    edges = materialize(
        lookup_join(
            with_asset_session, rule_sessions.drop("run"), [*_RULE_KEYS, "rule_slot"]
        )
    )
    campaigns = (
        lookup_join(
            edges, connected_components(edges.select("node", "other")), ["node"]
        )
        .groupBy(F.coalesce("component", "node").alias("campaign"))
        .agg(
            F.min(
                F.struct("started_at", F.col("asset_id").alias("first_asset_id"))
            ).alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            F.sum("critical_count").alias("critical_count"),
            F.count_distinct("asset_id").alias("asset_count"),
            F.count_distinct("source_system").alias("source_count"),
        )
    )
    return campaigns.filter("asset_count > 1").select("first.*", *campaigns.columns[2:])


def _sessionize_slots(
    slot_aggregates: DataFrame, keys: Sequence[str], slot_column: str, gap_minutes: int
) -> DataFrame:
    """Assign a session ID (``run``) to each key and slot. Slot length equals the gap, so no slot contains two sessions."""
    slot_bounds = slot_aggregates.groupBy(*keys, slot_column).agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy(slot_column)
    continues_session = F.col("first") <= F.lag("last").over(
        key_window
    ) + minutes_interval(gap_minutes)
    flagged = slot_bounds.withColumn("goes_on", continues_session)
    with_start_id = flagged.selectExpr(
        "*", "if(goes_on, NULL, monotonically_increasing_id()) AS id"
    )
    return materialize_narrow(
        with_start_id.select(
            *keys,
            slot_column,
            F.last("id", ignorenulls=True).over(key_window).alias("run"),
        )
    )
