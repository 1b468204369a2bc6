"""Corpus table schemas and helpers for reading tables and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm.columns import text_digest
from watchfloor.operators.joins import lookup_join
from watchfloor.sources.landing import landing_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(landing_path(data_dir, name))


def to_keyed_rows(docs: DataFrame, join_key: Column) -> DataFrame:
    """Return ``key, row``, nesting the document columns in a struct to avoid name collisions in joins."""
    return docs.select(join_key.alias("key"), F.struct("*").alias("row"))


def exclude_by_digest(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop documents whose ``text_digest`` appears in the ``digest`` column of ``digests``, regardless of id."""
    excluded_keys = digests.select(F.col("digest").alias("key"))
    return lookup_join(
        to_keyed_rows(docs, text_digest()), excluded_keys, ["key"], "left_anti"
    ).select("row.*")
