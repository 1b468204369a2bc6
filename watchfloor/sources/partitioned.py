"""Partitioned Parquet tables with idempotent incremental writes that are safe to retry after a failure.

Tables use plain Hive-style partitioning, so any Parquet reader can read them. Each supports one writer at a time.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.concurrency import run_concurrently, repartition_by_keys
from watchfloor.functions.literals import array_literal
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.schemas import INT, table
from watchfloor.sources.files import exists, resolve_hadoop_path, list_folder, touch

_MERGED = -1


def rebalance_by_date(rows: DataFrame, *inner_keys: str) -> DataFrame:
    """Cluster rows by date, preserving input order, to produce fewer, larger files. Skewed dates are split.

    Spark splits partitions by compressed size, and identical rows compress to almost nothing. Shuffling
    a unique row ID adds bytes that do not compress away, so a task's size also bounds its row count.
    """
    rebalanced = rows.withColumn("_place", F.monotonically_increasing_id()).hint(
        "rebalance", "alert_date"
    )
    return rebalanced.sortWithinPartitions("alert_date", *inner_keys, "_place").drop(
        "_place"
    )


def filter_by_dates(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter rows to the given dates. Partition pruning applies on date-partitioned tables."""
    return rows.filter(
        F.array_contains(array_literal(dates, "date"), F.col("alert_date"))
    )


def writer_by_date(
    rows: DataFrame, replace: Literal["static", "dynamic"], *inner_keys: str
) -> DataFrameWriter:
    """Return a writer that overwrites all ``alert_date`` partitions (static) or only those written (dynamic)."""
    return (
        rows.write.partitionBy("alert_date", *inner_keys)
        .mode("overwrite")
        .option("partitionOverwriteMode", replace)
    )


def collect_distinct_dates(rows: DataFrame) -> set[date]:
    """Collect the distinct ``alert_date`` values. There is at most one per calendar day, so they fit on the driver."""
    return {row.alert_date for row in rows.select("alert_date").distinct().collect()}


@dataclass(frozen=True)
class BatchTable:
    """A table appended to in numbered batches. Writes are idempotent: rewriting a batch replaces it.

    It is partitioned by ``alert_date``, if the schema has that column, and by ``batch_id``. Each date's
    ``batch_id=-1`` partition holds the batches merged by ``compact``, with their original IDs in ``merged_batch``.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, rows: DataFrame, gathered: bool = False) -> None:
        """Write one batch, leaving others unchanged. ``gathered`` skips the shuffle for rows already clustered by date."""
        batch_df = rows.selectExpr(*self.schema.names)
        if self._is_dated:
            uncompacted = self._not_merged(
                batch_df.withColumn("batch_id", F.lit(batch_id))
            )
            clustered = (
                uncompacted if gathered else rebalance_by_date(uncompacted, "batch_id")
            )
            writer_by_date(clustered, "dynamic", "batch_id").parquet(self.path)
        else:
            batch_df.write.mode("overwrite").parquet(
                f"{self.path}/batch_id={batch_id:d}"
            )

    def write_many(self, rows: DataFrame) -> None:
        """Write several complete batches, identified by ``batch_id``, in one pass."""
        partition_keys = ["alert_date", "batch_id"] if self._is_dated else ["batch_id"]
        batches = self._not_merged(rows.selectExpr(*self.schema.names, "batch_id"))
        # Directory creation dominates the cost. Salting caps a task's share of each directory at a few input partitions.
        salted = repartition_by_keys(
            batches.selectExpr("*", "spark_partition_id() div 32 AS _origin"),
            *partition_keys,
            "_origin",
        )
        writer = (
            salted.drop("_origin")
            .write.partitionBy(*partition_keys)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path, mode="overwrite")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all batches with their ``batch_id``, optionally restricted to ``dates``."""
        return self.read_with_folders(dates).drop("folder")

    def read_with_folders(self, dates: Collection[date] | None = None) -> DataFrame:
        """Like ``read``, but add a ``folder`` column with each row's physical ``batch_id`` partition value."""
        storage_schema = table(*self.schema, merged_batch=INT, batch_id=INT)
        journal_dfs = []
        for journal_path in self._unfinished_journals():
            journal_dates = list_partition_dates(self.spark, journal_path)
            requested_dates = set(
                list_partition_dates(self.spark, self.path) | journal_dates
                if dates is None
                else dates
            )
            journal_dfs.append(
                read_if_exists(
                    self.spark,
                    journal_path,
                    storage_schema,
                    requested_dates & journal_dates,
                )
            )
            dates = requested_dates - journal_dates
        rows = union_sources(
            read_if_exists(self.spark, self.path, storage_schema, dates), *journal_dfs
        )
        return rows.selectExpr(
            *self.schema.names,
            "coalesce(merged_batch, batch_id) AS batch_id",
            "batch_id AS folder",
        )

    def compact(self, first_open: date) -> None:
        """Compact the batch partitions of each date before ``first_open`` into one, without changing query results.

        Compacted rows are first written to a journal. ``read`` serves them from there until all affected
        dates have been overwritten. After a failure, the next writer completes the compaction.
        """
        self._recover()
        closed_dates = [
            day
            for day in list_partition_dates(self.spark, self.path)
            if day < first_open
        ]
        dates_to_compact = [
            day for day in closed_dates if len(self._batch_folders(day)) > 1
        ]
        if not dates_to_compact:
            return
        journal_path = f"{self.path}/_journal/{uuid.uuid4().hex}"
        compacted = self.read(dates_to_compact).withColumnRenamed(
            "batch_id", "merged_batch"
        )
        writer_by_date(
            rebalance_by_date(compacted.withColumn("batch_id", F.lit(_MERGED))),
            "static",
        ).parquet(journal_path)
        touch(self.spark, f"{self.path}/_compacted")
        touch(self.spark, f"{journal_path}/_ready")
        self._replace_from(journal_path)
        # Delete the marker first so that a partially deleted journal is never treated as complete.
        for cleanup_path in (f"{journal_path}/_ready", journal_path):
            fs, hadoop_path = resolve_hadoop_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    @property
    def _is_dated(self) -> bool:
        return "alert_date" in self.schema.names

    def _batch_folders(self, day: date) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, f"{self.path}/alert_date={day}")
            if "=" in name
        ]

    def _not_merged(self, batches: DataFrame) -> DataFrame:
        """Exclude rows of replayed batches whose date and batch ID have already been compacted."""
        if not exists(self.spark, f"{self.path}/_compacted"):
            return batches
        self._recover()
        join_keys = ["alert_date", "batch_id"]
        compacted = self.read_with_folders(collect_distinct_dates(batches)).filter(
            F.col("folder") == _MERGED
        )
        return lookup_join(
            batches, compacted.select(*join_keys).distinct(), join_keys, "left_anti"
        )

    def _unfinished_journals(self) -> list[str]:
        journal_paths = [
            f"{self.path}/_journal/{name}"
            for name in list_folder(self.spark, f"{self.path}/_journal")
        ]
        return [
            path
            for path in journal_paths
            if {"_ready", "_done"} & set(list_folder(self.spark, path)) == {"_ready"}
        ]

    def _recover(self) -> None:
        for journal_path in self._unfinished_journals():
            self._replace_from(journal_path)
            touch(self.spark, f"{journal_path}/_done")

    def _replace_from(self, journal_path: str) -> None:
        journal_schema = table(
            *(field for field in self.schema if field.name != "alert_date"),
            merged_batch=INT,
            batch_id=INT,
        )

        def overwrite_partition(day: date) -> None:
            rows = self.spark.read.schema(journal_schema).parquet(
                f"{journal_path}/alert_date={day}"
            )
            writer = rows.write.partitionBy("batch_id").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(f"{self.path}/alert_date={day}", mode="overwrite")

        run_concurrently(
            self.spark,
            *(
                partial(overwrite_partition, day)
                for day in list_partition_dates(self.spark, journal_path)
            ),
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``alert_date`` that supports overwriting individual partitions."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``dates``. The result is empty before the first write."""
        return read_if_exists(self.spark, self.path, self.schema, dates)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        writer_by_date(
            rebalance_by_date(rows.selectExpr(*self.schema.names)), "static"
        ).parquet(self.path)

    def overwrite_dates(self, rows: DataFrame) -> None:
        """Overwrite the date partitions in ``rows``, which must be clustered by date and not read from those partitions."""
        writer_by_date(rows.selectExpr(*self.schema.names), "dynamic").parquet(
            self.path
        )

    def empty_dates(self, dates: Collection[date]) -> None:
        """Truncate the partitions for ``dates``."""
        empty_df = self.read([]).drop("alert_date")
        paths = [f"{self.path}/alert_date={day}" for day in dates]
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.parquet, path, mode="overwrite")
                for path in paths
            ),
        )


def list_partition_dates(spark: SparkSession, path: str) -> set[date]:
    """Return the dates that have a partition directory under ``path``."""
    partition_specs = (name.partition("=") for name in list_folder(spark, path))
    return {
        date.fromisoformat(value)
        for key, _, value in partition_specs
        if key == "alert_date"
    }


def read_if_exists(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. ``dates`` limits file listing to those partitions."""
    entries = set(list_folder(spark, path))
    if dates is None:
        input_paths = [path] if entries else []
    else:
        input_paths = [
            f"{path}/{name}"
            for name in sorted(entries & {f"alert_date={day}" for day in dates})
        ]
    options = {"basePath": path} if input_paths else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*input_paths)
        .selectExpr(*schema.names)
    )
