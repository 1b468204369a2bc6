"""Exact and approximate percentiles of triage time."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import checkpoint

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# The initial histogram uses log-scale bins about 3% wide, which bounds the bin count for any input.
_FIRST_BIN = "floor(signum(value) * log1p(abs(value)) * 32)"
_FINER_BIN = "floor((value - low) / (high - low) * 8192)"


def triage_percentiles(
    alerts: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles and the maximum of the triage minutes per group."""
    minutes = F.nanvl("time_to_triage_minutes", F.lit(math.inf))
    values = alerts.select(F.struct(*group_cols).alias("group"), minutes.alias("value"))
    quantiles = {**percentiles, "max_minutes": 1.0}

    def interpolate(quantile: float) -> Column:
        rank = _percentile_rank(quantile)
        lower, upper = (
            F.max(F.when(F.col("rank") == round_fn(rank), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (rank % 1)
        )

    agg_exprs = [
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    summary = (
        _find_bounding_values(values, quantiles.values())
        .groupBy("group", "group_size")
        .agg(*agg_exprs)
    )
    return summary.selectExpr("group.*", "group_size AS alert_count", *quantiles)


def approx_triage_percentiles(
    alerts: DataFrame,
    group_cols: Sequence[Column | str],
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate triage time percentiles with single-pass sketches, each within ``rank_error`` of its true rank."""
    estimates = F.percentile_approx(
        "time_to_triage_minutes", list(percentiles.values()), round(1 / rank_error)
    )
    summary = alerts.groupBy(*group_cols).agg(
        F.count("*").alias("alert_count"), estimates.alias("estimates")
    )
    percentile_cols = {
        name: F.get("estimates", index) for index, name in enumerate(percentiles)
    }
    return summary.withColumns(percentile_cols).drop("estimates")


def _percentile_rank(quantile: float) -> Column:
    return (F.col("group_size") - 1) * quantile


def _find_bounding_values(values: DataFrame, quantiles: Iterable[float]) -> DataFrame:
    """Return ``group, group_size, rank, value`` for the floor and ceiling of each quantile's 0-based rank.

    Spark's ``percentile`` would collect a group's values in one task, and sorting would shuffle them all.
    Instead, a histogram locates the bin containing each rank, and later passes subdivide only that bin until
    all its values are equal. Times with one decimal place converge in two passes, and only histograms are shuffled.
    """
    ranks = F.array_distinct(
        F.array(
            *(
                round_fn(_percentile_rank(q))
                for q in quantiles
                for round_fn in (F.floor, F.ceil)
            )
        )
    )
    initial_bins = (
        _build_histogram(values, ["group"], _FIRST_BIN)
        .withColumn("group_size", F.sum("size").over(Window.partitionBy("group")))
        .withColumn("rank", F.explode(ranks))
    )
    rank_bins = checkpoint(
        _find_bins_containing_rank(
            initial_bins.withColumn("rank_in_range", F.col("rank"))
        )
    )
    while not (unconverged_bins := rank_bins.filter("low < high")).isEmpty():
        candidates = lookup_join(values, unconverged_bins, ["group"], "inner").filter(
            "value BETWEEN low AND high"
        )
        refined_bins = _build_histogram(
            candidates, ["group", "group_size", "rank", "rank_in_range"], _FINER_BIN
        )
        rank_bins = checkpoint(
            rank_bins.filter("low = high").unionByName(
                _find_bins_containing_rank(refined_bins)
            )
        )
    return rank_bins.selectExpr("group", "group_size", "rank", "low AS value")


def _build_histogram(values: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    bins = values.groupBy(*keys, F.expr(bin_sql).alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return bins.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy(*keys).orderBy("bin")) - F.col("size"),
    )


def _find_bins_containing_rank(bins: DataFrame) -> DataFrame:
    return bins.filter("rank_in_range BETWEEN before AND before + size - 1").selectExpr(
        "group",
        "group_size",
        "rank",
        "rank_in_range - before AS rank_in_range",
        "low",
        "high",
    )
