"""Group and correlate alerts that occur close together on the same asset.

Alerts can be heavily skewed by asset, so these operators avoid sorting or self-joining an asset's alerts.
Instead, they pre-aggregate alerts into fixed time slots whose length equals the gap threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import minutes_interval, time_slot
from watchfloor.functions.metrics import percent
from watchfloor.operators.joins import (
    find_hot_buckets,
    key_bucket,
    salted_join,
    union_sources,
)
from watchfloor.policy import SEVERITIES
from watchfloor.sources.scratch import materialize

GAP_MINUTES = 30
HOT_SLOT_ROWS = 1_000_000

# Limits the number of hot key buckets to 1 / _HOT_KEY_SHARE.
_HOT_KEY_SHARE = 0.0001


def asset_incidents(alerts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessionize each asset's alerts into one row per incident, splitting on gaps longer than ``gap_minutes``.

    Alerts in the same slot always belong to the same incident, so an asset's window needs only one row
    per slot and source system. Its size is bounded by the time range rather than the alert count. There are
    nearly as many incidents as alerts, so totals use window functions instead of a hash aggregation.
    """
    severity_levels = F.lit(list(SEVERITIES))
    slot_summaries = (
        alerts.filter("asset_id IS NOT NULL")
        .groupBy(
            "asset_id",
            time_slot(F.col("alert_timestamp"), gap_minutes).alias("slot"),
            "source_system",
        )
        .agg(
            F.min("alert_timestamp").alias("started_at"),
            F.max("alert_timestamp").alias("ended_at"),
            F.count("*").alias("alert_count"),
            F.min(
                F.array_position(severity_levels, F.col("severity")).cast("int")
            ).alias("top_level"),
        )
    )
    asset_window = Window.partitionBy("asset_id").orderBy("started_at", "source_system")
    previous_end = F.max("ended_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("started_at") > previous_end + minutes_interval(gap_minutes)
    with_start_flag = slot_summaries.withColumn(
        "opens", exceeds_gap | (F.row_number().over(asset_window) == 1)
    )
    cumulative_window = asset_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    incident_window = Window.partitionBy("asset_id", "incident")
    return (
        with_start_flag.withColumn(
            "incident", F.count_if("opens").over(cumulative_window)
        )
        .select(
            "asset_id",
            "opens",
            F.min("started_at").over(incident_window).alias("started_at"),
            F.max("ended_at").over(incident_window).alias("ended_at"),
            F.sum("alert_count").over(incident_window).alias("alert_count"),
            F.size(F.collect_set("source_system").over(incident_window))
            .cast("long")
            .alias("source_count"),
            F.element_at(
                severity_levels, F.min("top_level").over(incident_window)
            ).alias("top_severity"),
        )
        .filter("opens")
        .drop("opens")
    )


def cross_source_correlation(
    alerts: DataFrame, gap_minutes: int = GAP_MINUTES, heavy_rows: int = HOT_SLOT_ROWS
) -> DataFrame:
    """Compute how often an alert from one source system is followed by one from another on the same asset.

    A source follows an alert within ``gap_minutes`` if and only if its last alert in the same slot is not
    earlier, or its first alert in the next slot is within the gap. Each alert is therefore compared with one
    summary per source, avoiding a self-join. Alerts are scanned once and shuffled once, by asset and slot.
    Only slots that may exceed ``heavy_rows`` are aggregated separately and use a salted join.
    """
    alert_time = F.col("alert_timestamp")
    slot_keys = ["asset_id", "slot"]
    non_null_alerts = alerts.filter(
        "asset_id IS NOT NULL AND source_system IS NOT NULL"
    )
    events = materialize(
        non_null_alerts.select("asset_id", "source_system", alert_time)
    )
    # Emit each alert twice: once for its own slot and once for the previous slot.
    slot_events = events.withColumn(
        "own", time_slot(alert_time, gap_minutes)
    ).selectExpr(
        "asset_id",
        "source_system",
        "stack(2, own, alert_timestamp, null, own - 1, null, alert_timestamp) AS (slot, here, next)",
    )
    hot_buckets = (
        find_hot_buckets(slot_events, slot_keys, _HOT_KEY_SHARE)
        .filter(F.col("bucket_rows") > heavy_rows)
        .collect()
    )
    is_hot = key_bucket(slot_keys).isin([row.bucket for row in hot_buckets])
    candidates = _find_subsequent_sources_by_window(
        slot_events.filter(~is_hot), slot_keys
    )
    if hot_buckets:
        candidates = union_sources(
            candidates,
            _find_subsequent_sources_by_join(slot_events.filter(is_hot), slot_keys),
        )
    event_time = F.col("here")
    pair_counts = (
        candidates.filter(
            (F.col("last_here") >= event_time)
            | (F.col("first_next") <= event_time + minutes_interval(gap_minutes))
        )
        .groupBy("source_system", "following_source")
        .agg(F.count("*").alias("followed_count"))
    )
    # Every alert matches itself, so a source's self-pair count equals its total alert count.
    self_pair_count = F.expr("if(source_system = following_source, followed_count, 0)")
    return (
        pair_counts.withColumn(
            "source_alerts",
            F.sum(self_pair_count).over(Window.partitionBy("source_system")),
        )
        .filter("source_system != following_source")
        .withColumn("followed_pct", percent("followed_count", "source_alerts"))
    )


def _find_subsequent_sources_by_window(
    slot_events: DataFrame, slot_keys: list[str]
) -> DataFrame:
    source_window = Window.partitionBy(*slot_keys, "source_system")
    summary = F.struct(
        F.col("source_system").alias("following_source"),
        F.max("here").over(source_window).alias("last_here"),
        F.min("next").over(source_window).alias("first_next"),
    )
    with_summary = slot_events.repartition(*slot_keys).withColumn("summary", summary)
    with_sources = with_summary.withColumn(
        "tools", F.collect_set("summary").over(Window.partitionBy(*slot_keys))
    )
    return with_sources.filter("here IS NOT NULL").select(
        "source_system", "here", F.inline("tools")
    )


def _find_subsequent_sources_by_join(
    slot_events: DataFrame, slot_keys: list[str]
) -> DataFrame:
    summaries = slot_events.groupBy(
        *slot_keys, F.col("source_system").alias("following_source")
    ).agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
    return salted_join(
        slot_events.filter("here IS NOT NULL"), summaries, slot_keys, "inner"
    )
