"""Store a tokenized corpus in Parquet list columns, laid out for selective reads.

A store is a directory with two tables. ``documents`` has one row per document, sorted by ascending
``doc_id`` within and across files. ``parts`` has one row per file, with its global token offset.
``parts`` is written last, so a store without it is incomplete and cannot be read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchfloor.concurrency import get_shuffle_partitions
from watchfloor.llm.batches import split_batches_by_size
from watchfloor.llm.columns import select_id_and_text
from watchfloor.llm.tokens import ENCODE_BATCH_BYTES, distribute_encoder

_DOCUMENT_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
)
_PART_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, part_start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings that control encoding and data-skipping granularity.

    ``dictionary`` encoding uses only as many bits per token id as the row group's vocabulary needs.
    ``delta`` encoding needs no dictionary page, which suits single-document lookups. Other columns
    always use delta encoding. Row groups have statistics, and pages have column and offset indexes.
    """

    encoding: str = "dictionary"
    compression: str = "zstd"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', got {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Each row holds a whole document, so check page sizes more often than the default.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize ``doc_id, text`` rows into a new store at ``path``, appending ``end_id`` to each document.

    Writes one file per shuffle partition. Null or empty text encodes to just ``end_id``, and long
    documents are not split. Every row is stored: null ids sort first, and duplicate ids are ordered by
    text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = distribute_encoder(spark, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches_by_size(batches, ENCODE_BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        batch.num_rows, TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), token_ids
                    ),
                }
            )
            tokens_written += len(token_ids)

    # Use the input partition id as the final sort key so that heavily duplicated rows can span several files.
    sort_keys = ["doc_id", "content", "origin"]
    keyed_docs = select_id_and_text(docs).withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encoded_docs = sorted_docs.select("doc_id", "text").mapInArrow(
        encode_partition, _DOCUMENT_SCHEMA
    )
    encoded_docs.write.options(**layout.writer_options()).parquet(f"{path}/documents")
    _build_part_index(
        spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    ).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id, start, n_tokens, token_ids``, where ``start`` is the global token offset.

    Filters on ``doc_id`` skip row groups and pages, and ``token_ids`` is read only when selected.
    """
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    # Safe to broadcast: the index has one row per writer shuffle partition, regardless of corpus size.
    parts = F.broadcast(
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{path}/parts")
        .select("part", "part_start")
    )
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return documents.join(parts, "part").select(
        "doc_id", start, "n_tokens", "token_ids"
    )


def _build_part_index(documents: DataFrame) -> DataFrame:
    parts = documents.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return parts.withColumn(
        "part_start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )
