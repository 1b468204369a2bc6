"""Input sources for the streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.schemas import LANDING_SCHEMAS
from watchfloor.sources.landing import landing_path, read_landing
from watchfloor.sources.scratch import new_scratch_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def watch_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the landing schema of ``table_name``."""
    return (
        spark.readStream.schema(LANDING_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def watch_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file that arrives anywhere under ``input_dir``, without reading its contents."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(
        input_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).select("path")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a landing table as a stream of micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first copied, range-partitioned by arrival time.
    """
    history = read_landing(spark, data_dir, table_name)
    input_dir = landing_path(data_dir, table_name)
    if _count_files(spark, input_dir) < num_batches:
        input_dir = new_scratch_path(spark, f"{table_name}_replay")
        num_files = num_batches * math.ceil(
            max(history.rdd.getNumPartitions(), 1) / num_batches
        )
        history.repartitionByRange(
            num_files, "received_at", F.spark_partition_id()
        ).write.parquet(input_dir)
    return watch_table(
        spark,
        input_dir,
        table_name,
        _compute_files_per_batch(spark, input_dir, num_batches),
    )


def replay_files(
    spark: SparkSession, input_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the paths of the existing files under ``input_dir`` as a stream of micro-batches."""
    return watch_files(
        spark,
        input_dir,
        min(_compute_files_per_batch(spark, input_dir, num_batches), FILES_PER_BATCH),
    )


def _compute_files_per_batch(
    spark: SparkSession, input_dir: str, num_batches: int
) -> int:
    return max(round(_count_files(spark, input_dir) / num_batches), 1)


def _count_files(spark: SparkSession, input_dir: str) -> int:
    return spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True).count()
