"""Sorting, ranking and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.concurrency import get_shuffle_partitions
from watchfloor.sources.scratch import materialize


def sort_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Globally sort a DataFrame, allowing rows with equal keys to span partitions to avoid skew.

    The partition count is fixed because Spark would coalesce by compressed size, which is small for duplicate rows.
    """
    sort_cols = [*keys, "_origin"]
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(df), *sort_cols
    )
    return partitioned.sortWithinPartitions(*sort_cols).drop("_origin")


def sort_by_metric(
    summary: DataFrame,
    metric: str,
    key: str,
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Sort a summary by ``metric`` and then ``key``, nulls last, and add each row's ``position``.

    Without a ``limit``, a single task numbers all rows. This suits small summaries, such as one row per shift.
    """
    sort_cols = [
        F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric),
        F.asc_nulls_last(key),
    ]
    top_rows = summary if limit is None else summary.orderBy(*sort_cols).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    ).orderBy("position")


def rank_within(
    summary: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    key: str,
    limit: int | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its group, ordered by ``metric`` descending and then ``key``, nulls last.

    With a ``limit``, Spark keeps only that many rows per group in each task before the shuffle.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc_nulls_last(metric), F.asc_nulls_last(key)
    )
    ranked = summary.withColumn("position", F.row_number().over(rank_window))
    return ranked if limit is None else ranked.filter(F.col("position") <= limit)


def number_rows(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a consecutive, 1-based ``position`` to a DataFrame of any size.

    The sorted rows are materialized because Spark resamples range boundaries each time a sort is evaluated.
    A row's position is its row number within its partition plus the row counts of all preceding partitions.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_by_keys(df, *sort_cols).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    last_position = F.sum("size").over(Window.orderBy("_range"))
    # Safe to broadcast: one row per shuffle partition, regardless of the input size.
    offsets = F.broadcast(
        partition_stats.select(
            "_range", (last_position - F.col("last_place")).alias("_shift")
        )
    )
    return sorted_df.join(offsets, "_range").select(
        F.expr("_place + _shift AS position"), *df.columns
    )
