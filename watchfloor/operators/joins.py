"""Skew-aware joins and union helpers for tables of any size."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.concurrency import get_shuffle_partitions
from watchfloor.functions.literals import array_literal

BROADCAST_BYTES = 64 * 1024 * 1024
TASK_ROWS = 1_000_000

_FIELD_OVERHEAD_BYTES = 16
_KEY_BUCKETS = 65_536
_HOT_SHARE = 0.0001
_FILE_SPLIT = "_file_split"
_LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")

# Salted keys are hash-partitioned, so each must cover few rows to keep the partitions balanced.
_PIECES_PER_PARTITION = 16

# Longer date spans reduce lookup replication, but spread each date over more tasks and files.
_SPAN_FACTS_PER_LOOKUP_ROW = 2


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform ``facts.join(lookup, keys, how)`` without sending all rows of a hot key to one task.

    The lookup size is estimated first. If it is small enough to broadcast, the facts are not shuffled;
    otherwise this falls back to ``salted_join``.
    """
    return make_lookup_joiner(lookup, keys, how, broadcast_bytes)(facts)


def make_lookup_joiner(
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` for batches of facts. The lookup is sized once, so it must not grow."""
    return make_broadcast_joiner(lookup, keys, how, broadcast_bytes) or (
        lambda facts: salted_join(facts, lookup, keys, how)
    )


def make_broadcast_joiner(
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that joins facts to the broadcast lookup, or ``None`` if it cannot be broadcast."""
    _check_join_type(how)
    if fits_broadcast(lookup, broadcast_bytes):
        return lambda facts: facts.join(F.broadcast(lookup), list(keys), how)
    return None


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key (including null) in proportion to its share of the facts.

    The salt is derived from a row's input partition rather than its values, so it also distributes
    duplicate rows and is stable across task retries. Only lookup rows in hot buckets are replicated.
    Join keys must have the same types on both sides. Downstream filters are pushed down to the fact
    table scan only if the facts come from ``with_file_split``.
    """
    _check_join_type(how)
    salted_facts, salted_lookup = _salt_join_inputs(facts, lookup, keys)
    # Force a sort-merge join, as Spark might otherwise broadcast a side based on its compressed size.
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_piece"], how).drop(
        "_piece"
    )


def salted_join_by_date(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    day: Column,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Perform a left ``salted_join`` clustered by ``day``, so a date-partitioned write needs no second shuffle.

    Consecutive dates are grouped into spans. Each span gets its own replica of the lookup and is distributed
    by join key over its own partitions of about ``task_rows`` rows. Every span except the last has more rows
    than the lookup, so replication grows at most linearly with the input. If there are too few facts for one
    span, they are joined first and repartitioned afterwards.
    """
    epoch_day = F.coalesce(F.unix_date(day), F.lit(0))
    # Safe to collect: one row per calendar day.
    counts_by_day = dict(
        facts.groupBy(epoch_day.alias("day")).count().orderBy("day").collect()
    )
    days = list(counts_by_day)
    daily_counts = list(counts_by_day.values())
    lookup_count = lookup.count()
    if sum(daily_counts) <= _SPAN_FACTS_PER_LOOKUP_ROW * lookup_count:
        tasks_per_day = math.ceil(max(daily_counts, default=1) / task_rows)
        joined = salted_join(facts, lookup, keys).withColumn(
            "_task", F.spark_partition_id() % tasks_per_day
        )
        return joined.repartition(day, "_task").drop("_task")
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    task_rows = min(
        task_rows, math.ceil((sum(daily_counts) + lookup_count) / parallelism)
    )
    spans = _split_into_spans(
        daily_counts, max(_SPAN_FACTS_PER_LOOKUP_ROW * lookup_count, task_rows // 2)
    )
    tasks_per_span = [
        math.ceil((sum(span) + lookup_count) / task_rows) for span in spans
    ]
    *task_offsets, total_tasks = accumulate(tasks_per_span, initial=0)

    def repartition_by_span(df: DataFrame) -> DataFrame:
        offset, num_tasks = (
            array_literal(values, "int")[F.col("_span")]
            for values in (task_offsets, tasks_per_span)
        )
        task_id = offset + F.pmod(key_bucket(keys) + F.col("_piece"), num_tasks)
        return (
            df.withColumn("_task", task_id.cast("int"))
            .drop("_span")
            .repartitionById(total_tasks, "_task")
        )

    span_ids = [span_id for span_id, span in enumerate(spans) for _ in span]
    day_span_pairs = F.arrays_zip(
        array_literal(days, "int"), array_literal(span_ids, "int")
    )
    day_to_span = F.broadcast(
        facts.sparkSession.tvf.inline(day_span_pairs).toDF("_day", "_span")
    )
    salted_facts, salted_lookup = _salt_join_inputs(facts, lookup, keys)
    span_facts = (
        salted_facts.join(day_to_span, epoch_day == F.col("_day"), "left")
        .drop("_day")
        .fillna({"_span": 0})
    )
    # A highly compressed lookup is read by very few tasks, so repartition it before replicating it.
    exploded_span_ids = F.expr(f"explode(sequence(0, {len(spans) - 1}))")
    span_lookup = salted_lookup.repartition(parallelism, *keys).withColumn(
        "_span", exploded_span_ids
    )
    joined = repartition_by_span(span_facts).join(
        repartition_by_span(span_lookup).hint("merge"),
        [*keys, "_piece", "_task"],
        "left",
    )
    return joined.drop("_piece", "_task")


def with_file_split(df: DataFrame) -> DataFrame:
    """Add a file split ID for ``salted_join`` to a DataFrame read directly from files.

    ``spark_partition_id()`` blocks predicate pushdown. This ID also distributes hot keys, but is a regular column.
    """
    return df.withColumn(
        _FILE_SPLIT, F.hash("_metadata.file_path", "_metadata.file_block_start")
    )


def prefilter(facts: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join the facts to ``filter_keys`` if the keys can be broadcast; otherwise return all facts.

    This is a best-effort way to reduce shuffle size. Callers must not rely on it for correctness.
    """
    if fits_broadcast(filter_keys):
        return facts.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")
    return facts


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the DataFrame fits within ``limit_bytes`` and the session allows broadcast joins.

    Runs a small job to estimate the uncompressed size. Size on disk is unreliable, as lookups compress very well.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    size_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0) + {_FIELD_OVERHEAD_BYTES}"
        for name in rows.columns
    ]
    return (
        rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= limit_bytes


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))


def find_hot_buckets(
    rows: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``bucket, bucket_rows, total_rows`` for key buckets containing at least ``min_share`` of the rows.

    These buckets cover every key with that share. There are at most ``1 / min_share`` of them, so the result
    is always safe to broadcast. Counting buckets instead of keys bounds the shuffle size per input task.
    """
    counts = rows.groupBy(key_bucket(keys).alias("bucket")).agg(
        F.count("*").alias("bucket_rows")
    )
    with_total = counts.withColumn(
        "total_rows", F.sum("bucket_rows").over(Window.partitionBy())
    )
    return with_total.filter(F.col("bucket_rows") / F.col("total_rows") >= min_share)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_join_inputs(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    max_salts = _PIECES_PER_PARTITION * get_shuffle_partitions(facts)
    hot_buckets = find_hot_buckets(facts, keys, _HOT_SHARE).selectExpr(
        "bucket AS _bucket",
        f"int(ceil(bucket_rows / total_rows * {max_salts})) AS _pieces",
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        bucketed = df.withColumn("_bucket", key_bucket(keys)).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return bucketed.select(*df.columns, F.expr(salt_sql).alias("_piece"))

    salt_source = (
        _FILE_SPLIT if _FILE_SPLIT in facts.columns else "spark_partition_id()"
    )
    salted_facts = add_salt(facts, f"pmod({salt_source}, coalesce(_pieces, 1))")
    return salted_facts, add_salt(
        lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )


def _split_into_spans(daily_counts: Sequence[int], min_rows: int) -> list[list[int]]:
    """Group consecutive daily counts into spans of at least ``min_rows`` rows. The last span may be smaller."""
    spans, span_rows = [], min_rows
    for row_count in daily_counts:
        if span_rows >= min_rows:
            spans.append([])
            span_rows = 0
        spans[-1].append(row_count)
        span_rows += row_count
    return spans


def _check_join_type(how: str) -> None:
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, got {how!r}")
