"""Anomaly scoring per asset and day, based on alert volume, severity, source systems and off-hours alerts."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.models import isolation_trees
from watchfloor.models.isolation_trees import (
    Forest,
    compute_anomaly_scores,
    grow_level,
    init_forest,
    compute_node_stats,
)
from watchfloor.operators.enrich import flag_high_severity
from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import checkpoint, materialize

# Pickle the tree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

FEATURES = ("alert_count", "high_severity_count", "off_hours_count", "source_count")

# Scores lie between 0 and 1, so rounding leaves at most a million distinct values to rank.
_SCORE_DECIMALS = 6


def build_asset_day_features(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts into ``FEATURES`` for each asset and date."""
    return (
        flag_high_severity(alerts.filter("asset_id IS NOT NULL"))
        .groupBy("asset_id", "alert_date")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if("is_high_severity").alias("high_severity_count"),
            F.count_if(~F.col("is_business_hours")).alias("off_hours_count"),
            F.count_distinct("source_system").alias("source_count"),
        )
    )


def score_asset_days(
    alerts: DataFrame,
    trees: int = 100,
    depth: int = 10,
    anomaly_pct: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each asset-day with its features, ``anomaly_score`` and ``is_anomaly``.

    An asset-day is an anomaly if at most ``anomaly_pct`` percent of all asset-days score at least as high.
    Feature vectors are heavily duplicated, so each distinct vector becomes one weighted training row
    and is scored once.
    """
    asset_days = materialize(build_asset_day_features(alerts))
    profiles = materialize(asset_days.groupBy(*FEATURES).count())
    score = F.round(
        anomaly_score(fit_forest(profiles, FEATURES, trees, depth, seed), FEATURES),
        _SCORE_DECIMALS,
    )
    profiles = checkpoint(profiles.withColumn("anomaly_score", score))
    threshold = _anomaly_score_threshold(profiles, anomaly_pct)
    scored = lookup_join(asset_days, profiles.drop("count"), FEATURES)
    return scored.select(
        *asset_days.columns,
        "anomaly_score",
        (F.col("anomaly_score") >= threshold).alias("is_anomaly"),
    )


def fit_forest(
    profiles: DataFrame, features: Sequence[str], trees: int, depth: int, seed: int
) -> Forest:
    """Fit every tree on all rows, weighted by ``count``, with one pass over the data per level.

    Leaves that still hold several points at ``depth`` have their expected remaining path length added
    during scoring. The result is independent of row order and partitioning.
    """
    columns = list(features)
    rng = np.random.default_rng(seed)
    aggregations = {
        f"{bound}_{i}": agg_func
        for bound, agg_func in (("low", F.min), ("high", F.max))
        for i in range(len(columns))
    }
    aggregations["size"] = F.sum
    schema = ", ".join(
        ["tree long", "node long", *(f"{name} double" for name in aggregations)]
    )

    def collect_level_stats(forest: Forest) -> pd.DataFrame:
        def compute_partial_stats(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            return (
                compute_node_stats(
                    forest,
                    batch[columns].to_numpy(float),
                    batch["count"].to_numpy(float),
                )
                for batch in batches
            )

        by_node = profiles.mapInPandas(compute_partial_stats, schema).groupBy(
            "tree", "node"
        )
        # Collects at most one row per node in the deepest level.
        return (
            by_node.agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
            .toArrow()
            .to_pandas()
        )

    forest = init_forest(trees)
    for level in range(depth + 1):
        forest = grow_level(
            forest, collect_level_stats(forest), rng if level < depth else None
        )
    return forest


def anomaly_score(forest: Forest, features: Sequence[str]) -> Column:
    """Return a column of anomaly scores between 0 and 1. Inliers score about 0.5 or less."""

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(compute_anomaly_scores(forest, batch.to_numpy(float)))

    return score(F.struct(*features))


def _anomaly_score_threshold(profiles: DataFrame, top_pct: float) -> Column:
    score_counts = profiles.groupBy("anomaly_score").agg(F.sum("count").alias("days"))
    ranked = score_counts.withColumns(
        {
            "at_least_as_high": F.sum("days").over(
                Window.orderBy(F.desc("anomaly_score"))
            ),
            "all_days": F.sum("days").over(Window.partitionBy()),
        }
    )
    top_scores = ranked.filter(
        F.col("at_least_as_high") * 100 <= F.col("all_days") * top_pct
    )
    return top_scores.agg(F.coalesce(F.min("anomaly_score"), F.lit(math.inf))).scalar()
