"""Asset rankings and distinct counts of affected assets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.metrics import percent
from watchfloor.operators.enrich import aggregate_by_asset
from watchfloor.operators.ordering import rank_within
from watchfloor.policy import PERIOD_DAYS

_SALT_BUCKETS_PER_UNIT = 1024

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def noisiest_assets_by_unit(
    alerts: DataFrame, assets: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each business unit's ``top_n`` inventory assets by alert count, with their share of its alerts.

    A unit may own much of the inventory, so assets are first ranked and summed in salt buckets to avoid skew.
    Only each bucket's top assets, which carry the bucket total, are shuffled to one task for the final ranking.
    """
    asset_counts = aggregate_by_asset(alerts, assets, "inner")
    salted = asset_counts.withColumn(
        "slice", F.pmod(F.xxhash64("asset_id"), F.lit(_SALT_BUCKETS_PER_UNIT))
    )
    with_bucket_total = salted.withColumn(
        "slice_total",
        F.sum("alert_count").over(Window.partitionBy("business_unit", "slice")),
    )
    candidates = rank_within(
        with_bucket_total,
        ["business_unit", "slice"],
        "alert_count",
        "asset_id",
        limit=top_n,
    )
    unit_total = F.sum(F.expr("if(position = 1, slice_total, 0)")).over(
        Window.partitionBy("business_unit")
    )
    with_share = candidates.withColumn(
        "unit_share_pct", percent("alert_count", unit_total)
    )
    return rank_within(
        with_share, ["business_unit"], "alert_count", "asset_id", limit=top_n
    ).select(
        "business_unit",
        "position",
        "asset_id",
        "asset_criticality",
        "alert_count",
        "high_severity_count",
        "false_positive_count",
        "unit_share_pct",
    )


def estimate_affected_assets(alerts: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Estimate distinct assets per source for each date and for the ``days``-day window ending on that date.

    Builds one fixed-size HyperLogLog sketch per source and day, then unions the sketches over the window.
    """
    # Sketches ignore empty strings, which are valid IDs here, so hash the ID first.
    asset_hash = F.when(F.isnotnull("asset_id"), F.xxhash64("asset_id"))
    daily_sketches = alerts.groupBy("alert_date", "source_system").agg(
        F.count("*").alias("alert_count"),
        F.hll_sketch_agg(asset_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    rolling_window = (
        Window.partitionBy("source_system")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(1 - days, 0)
    )
    estimates = {
        "assets_that_day": F.hll_sketch_estimate("sketch"),
        f"assets_{days}_days": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(rolling_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")
