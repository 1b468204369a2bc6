"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the corpus tables. All stages except the last preserve the ``documents`` schema.

Usage: ``python corpus_pipeline.py CORPUS OUTPUT``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    secret_scan,
)
from watchfloor.llm.stages import run_stages
from watchfloor.llm.tables import read_table
from watchfloor.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or atypical for its language."""
    return quality.filter_by_quality(docs, quality.learn_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` (nulls last) in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped; null texts stay null."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.learn_identifiers(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into 1,024-token sequences. Return one row per piece, with its token IDs."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the cluster's shared directory, so losing an executor
    only requires recomputing its partitions of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print its row count and path. Rerun with the same arguments to resume."""
    parser = ArgumentParser(
        description="Clean, deduplicate and pack a corpus. Finished stages are not run again."
    )
    parser.add_argument("corpus", help="folder of the corpus tables")
    parser.add_argument("output", help="folder for the results of this corpus")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("watchfloor corpus pipeline").getOrCreate()
    for name, path in run_stages(spark, STAGES, args.corpus, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count():,} rows in {path}")


if __name__ == "__main__":
    main()
