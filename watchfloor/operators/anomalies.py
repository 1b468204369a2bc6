"""Detect and analyze anomalies in daily alert volume.

``daily_counts`` always has the columns ``alert_date, source_system, alert_count``. Alerts with a null
source system count toward the daily total but are not scored as a separate series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.metrics import percent
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.operators.ordering import rank_within
from watchfloor.operators.series import (
    exceeds_threshold,
    fill_missing_dates,
    flag_anomalies,
    add_preceding_baseline,
)
from watchfloor.operators.summaries import count_daily_alerts
from watchfloor.policy import DEFAULT_DETECTOR, DetectorConfig
from watchfloor.sources.scratch import checkpoint


def filter_known_sources(daily_counts: DataFrame) -> DataFrame:
    """Return the daily counts that have a non-null source system."""
    return daily_counts.filter("source_system IS NOT NULL").select(
        "alert_date", "source_system", "alert_count"
    )


def source_volume_anomalies(
    daily_counts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Score each source's daily volume against its own rolling baseline."""
    return flag_anomalies(
        filter_known_sources(daily_counts), ["source_system"], detector=detector
    )


def score_total_volume(
    daily_counts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Score the daily total across all sources against its rolling baseline."""
    totals = daily_counts.groupBy("alert_date").agg(
        F.sum("alert_count").alias("alert_count")
    )
    return flag_anomalies(totals, detector=detector)


def detect_total_volume_anomalies(
    daily_counts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return ``alert_date, count`` for the days with a spike in total volume."""
    return (
        score_total_volume(daily_counts, detector)
        .filter("is_anomaly")
        .selectExpr("alert_date", "alert_count AS count")
    )


def select_anomalies(scored: DataFrame, key: str = "source_system") -> DataFrame:
    """Return the anomalous rows of a scored series with their rolling mean and z-score."""
    return scored.filter("is_anomaly").select(
        "alert_date", key, "alert_count", "rolling_mean", "z_score"
    )


def asset_volume_anomalies(
    alerts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the days on which an asset's alert volume spiked relative to its own history."""
    asset_counts = count_daily_alerts(alerts.filter("asset_id IS NOT NULL"), "asset_id")
    anomalies = select_anomalies(
        flag_anomalies(asset_counts, ["asset_id"], detector=detector), "asset_id"
    )
    return anomalies.select(
        "asset_id", "alert_date", "alert_count", "rolling_mean", "z_score"
    )


def count_anomalies(scored: DataFrame) -> DataFrame:
    """Return the anomaly count as a single row. Two sources that spike on the same day count twice."""
    return scored.agg(F.count_if("is_anomaly").alias("anomaly_count"))


def get_anomaly_dates(scored: DataFrame) -> DataFrame:
    """Return one row per date with an anomaly, including the number of ``flagged_sources``."""
    return (
        scored.filter("is_anomaly")
        .groupBy("alert_date")
        .agg(F.count("*").alias("flagged_sources"))
    )


def anomaly_drilldown(
    alerts: DataFrame, anomalies: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` alert types per source anomaly, with their share of that day's alerts and asset count."""
    join_keys = ["alert_date", "source_system"]
    anomaly_days = checkpoint(
        anomalies.selectExpr(*join_keys, "alert_count AS day_count")
    )
    anomaly_alerts = lookup_join(
        alerts.select(*join_keys, "alert_type", "asset_id"),
        anomaly_days,
        join_keys,
        "inner",
    )
    type_counts = anomaly_alerts.groupBy(*join_keys, "day_count", "alert_type").agg(
        F.count("*").alias("alert_count"),
        F.count_distinct("asset_id").alias("asset_count"),
    )
    share_pct = percent("alert_count", "day_count").alias("share_pct")
    top_types = rank_within(
        type_counts, join_keys, "alert_count", "alert_type", limit=top_n
    )
    return top_types.select(
        *join_keys, "position", "alert_type", "alert_count", share_pct, "asset_count"
    )


def detect_source_volume_drops(
    daily_counts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Flag the calendar days on which a source's volume is zero or far below its baseline.

    Unlike spike detection, this zero-fills missing dates, extends each source's series to the latest
    alert date overall, and excludes the current day from its own baseline.
    """
    with_last_date = daily_counts.withColumn(
        "last_date", F.max("alert_date").over(Window.partitionBy())
    )
    filled = fill_missing_dates(
        with_last_date.filter("source_system IS NOT NULL"),
        ["source_system"],
        ["alert_count"],
        "last_date",
    )
    with_baseline = add_preceding_baseline(filled, ["source_system"], detector)
    lower_limit = F.col("baseline_mean") - F.col("baseline_std") * detector.z_threshold
    count = F.col("alert_count")
    return with_baseline.withColumns(
        {"is_drop": exceeds_threshold(lower_limit, count), "is_silent": count == 0}
    )


def detect_anomalies_iteratively(
    daily_counts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Repeatedly remove detected anomalies and rerun the detector until no new ones are found.

    A spike inflates the standard deviation of later windows and can mask the next spike. Only a series
    that just had a row removed can produce new results, so the others are dropped from later iterations.
    """
    remaining, anomalies_by_round = daily_counts, []
    while True:
        scored = source_volume_anomalies(remaining, detector)
        has_spike = F.bool_or("is_anomaly").over(Window.partitionBy("source_system"))
        active_series = checkpoint(
            scored.withColumn("has_spike", has_spike).filter("has_spike")
        )
        anomalies_by_round.append(
            active_series.filter("is_anomaly").withColumn(
                "found_in_round", F.lit(len(anomalies_by_round) + 1)
            )
        )
        if active_series.isEmpty():
            break
        remaining = active_series.filter("NOT is_anomaly")
    return union_sources(*anomalies_by_round).select(
        "source_system", "alert_date", "alert_count", "found_in_round", "z_score"
    )
