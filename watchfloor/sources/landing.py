"""Readers for the landing zone, a directory with one typed but unvalidated Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.schemas import LANDING_SCHEMAS


def landing_path(data_dir: str, table_name: str) -> str:
    """Return the path of a landing table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table_name]).parquet(
        landing_path(data_dir, table_name)
    )


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the three job inputs: raw alerts, the asset inventory and the analyst roster."""
    return tuple(
        read_landing(spark, data_dir, table_name)
        for table_name in ("alerts", "assets", "analysts")
    )
