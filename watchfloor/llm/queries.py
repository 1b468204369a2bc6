"""Named corpus queries. Each runs one operator with its production settings on the tables in a data directory."""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm import (
    chat,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    token_store,
    toxicity,
)
from watchfloor.llm.tables import read_table
from watchfloor.sources.scratch import new_scratch_path

_SHARDS = 256
_STORE_END_ID = 2
_TOXIC_FROM = 0.3


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 evenly sized shards."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), _SHARDS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the email addresses, IP addresses, card numbers and phone numbers in each document."""
    kinds = personal_data.BASE_KINDS
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    ranked = F.transform(
        F.concat("base_spans", "learned_spans"),
        lambda span: F.struct(
            F.array_position(F.lit(list(kinds)), span["kind"]).alias("rank"),
            span.alias("span"),
        ),
    )
    return detections.select(
        "doc_id",
        *_span_summary_columns(
            kinds, F.col("base_spans"), F.sort_array(ranked)["span"]
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with a checksum of its token ids."""
    segments = packing.pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store, then read it back to get each one's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, _STORE_END_ID
    )
    stored_docs = token_store.read_token_store(spark, path)
    return stored_docs.mapInArrow(
        _checksum_ids, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity classifier trained without the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= _TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in each document."""
    docs = read_table(spark, data_dir, "documents")
    detections = secret_scan.find_secrets(docs, secret_scan.learn_identifiers(docs))
    base_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.NOVEL)
    return detections.select(
        "doc_id",
        *_span_summary_columns(secret_scan.BASE_KINDS, base_spans, F.col("spans")),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items contained in each document."""
    return decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


BENCHMARK_LEAKS_SQL = r"""
WITH words AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT side, id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE side = 'doc'
GROUP BY id, item_id, item_shingles HAVING containment >= 0.6"""


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conversations, dropping prefixes of longer ones, and render the rest as ChatML."""
    return chat.render_conversations(
        chat.deduplicate_conversations(read_table(spark, data_dir, "conversations"))
    )


# Assumes each conversation has a non-null id, fits in one output row and contains no literal ChatML markers.
RENDERED_CHATS_SQL = """
WITH turns AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
        (sum(length(rendered)) OVER (PARTITION BY conv_id ORDER BY turn, role, md5(text)) - 1)::BIGINT AS stop
    FROM (SELECT DISTINCT conv_id, turn, ifnull(role, 'unknown') AS role, ifnull(text, '') AS text FROM conversations)
), chats AS (
    SELECT conv_id, 0::BIGINT AS part, count(*) AS n_turns, string_agg(rendered, '' ORDER BY stop) AS text, coalesce(
        list({'start': stop - length(text || '<|im_end|>'), 'end': stop} ORDER BY stop) FILTER (role = 'assistant'), []
    ) AS trained_spans
    FROM turns GROUP BY conv_id
)
SELECT * FROM chats WHERE NOT EXISTS (
    FROM chats AS other
    WHERE starts_with(other.text, chats.text) AND (other.n_turns > chats.n_turns OR other.conv_id < chats.conv_id)
)"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality against language references learned from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess_quality(docs, quality.learn_references(docs))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a class id shared with its exact and near duplicates."""
    return near_duplicates.find_near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def _span_summary_columns(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Build columns for the per-kind counts and SHA-256 of ``base_spans``, and for ``all_spans`` as a string."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *map(count_kind, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, offsets = (
            batch["token_ids"].values.to_numpy(),
            batch["token_ids"].offsets.to_numpy(),
        )
        checksums = [
            zlib.crc32(token_ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(np.array(checksums, np.int64))
        )
