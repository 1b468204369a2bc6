"""Materialize intermediate results in a shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from watchfloor.concurrency import get_shuffle_partitions
from watchfloor.sources.files import resolve_hadoop_path

_NARROW_PARTITIONS_PER_FILE = 16


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchfloor-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/watchfloor/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute an aggregated result once and truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet so that downstream reads get column pruning and predicate pushdown.

    The output directory is deleted when the application exits.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "intermediate")
    materialized = _materialize_to_parquet(rows, scratch_path)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return materialized


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table of keys and counts, coalescing to fewer files while still using all cores.

    Shuffle partitions are sized for full-width rows, so one file per partition would produce tiny files.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(
        rows.coalesce(
            max(
                parallelism, get_shuffle_partitions(rows) // _NARROW_PARTITIONS_PER_FILE
            )
        )
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits so that long-running jobs do not leak them."""
    scratch_path = new_scratch_path(rows.sparkSession, "intermediate")
    try:
        yield _materialize_to_parquet(rows, scratch_path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_path)
        fs.delete(hadoop_path, True)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
