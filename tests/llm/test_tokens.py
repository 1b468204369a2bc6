"""Tests for encoding, packing and storing token IDs, checked against the reference tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import values
from tests.llm.corpus import make_documents, generate_text, read_corpus_rows
from watchfloor.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from watchfloor.llm.queries import packed_sequences, stored_tokens
from watchfloor.llm.token_store import (
    StorageLayout,
    read_token_store,
    write_token_store,
)
from watchfloor.llm.tokens import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.1aZé漢😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, generate_text(4, 30_000)),
    (5, "y" * 20_000),
]


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = load_reference_tokenizer()
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_reference_tokenizer().to_str())


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        plain_ids(text, 7) for text in texts
    ]


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["Two  Words."]), 7)
    assert ids.tolist() == [
        *tokenizer.encode("Two  Words.", add_special_tokens=False).ids,
        7,
    ]


@pytest.mark.parametrize("window", [1, 10, 64])
def test_best_fit_decreasing_matches_linear_scan(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=400)
    placements, bin_loads = best_fit_decreasing(lengths, window), []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index, offset = placements[item]
        assert offset == max(
            (load for load in bin_loads if load + lengths[item] <= window), default=0
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += lengths[item]


def test_packing_covers_every_token_once_with_little_padding(
    spark, sample_dir, plain_ids
):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in packed_sequences(spark, sample_dir).collect():
        by_document[chunk.doc_id].append(
            (chunk.start, chunk.length, chunk.ids_crc32, chunk.doc_tokens)
        )
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for row in read_corpus_rows(sample_dir, "documents"):
        ids = plain_ids(row["text"], 0)
        doc_chunks = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected = [
            (start, len(chunk_ids), checksum(chunk_ids), len(ids))
            for start, chunk_ids in doc_chunks
        ]
        assert sorted(by_document[row["doc_id"]]) == expected
    token_counts = []
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in by_sequence.values()):
        *starts, token_count = accumulate(lengths, initial=0)
        assert starts == list(offsets)
        token_counts.append(token_count)
    assert max(token_counts) == 1024 and np.mean(token_counts) > 0.99 * 1024


def test_packs_edge_case_rows_regardless_of_partitioning(spark, plain_ids):
    docs_df = make_documents(spark, EDGE_CASE_ROWS + [(6, "again and again")] * 3000)
    chunks = pack_documents(docs_df, window=64, pool_bytes=40_000).collect()
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts[1] == token_counts[2] == 1 and token_counts[6] == 3000 * 4
    assert [token_counts[doc_id] for doc_id in (None, 3, 5)] == [
        3,
        2 * 3,
        len(plain_ids("y" * 20_000, 0)),
    ]
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    assert Counter(
        pack_documents(docs_df.repartition(5), window=64, pool_bytes=40_000).collect()
    ) == Counter(chunks)
    assert pack_documents(make_documents(spark)).isEmpty()


@pytest.mark.parametrize("others", [0, 300])
def test_packing_distributes_heavily_duplicated_rows_across_tasks(spark, others):
    docs_df = make_documents(
        spark,
        [(None, "again and again")] * 20_001 + [(i, "once") for i in range(others)],
    )
    chunks_df = pack_documents(docs_df, window=64, pool_bytes=20_000).selectExpr(
        "doc_id", "spark_partition_id() AS task"
    )
    rows_per_task = Counter(
        task for doc_id, task in values(chunks_df, "doc_id", "task") if doc_id is None
    )
    assert (
        rows_per_task.total() == 20_001
        and max(rows_per_task.values()) < rows_per_task.total() / 3
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunks_df = pack_documents(
        make_documents(spark, [(1, "a a"), (2, "a"), (3, "a a a a"), (4, "a a a")]),
        window=6,
    )
    sequences_df = assemble_sequences(chunks_df, window=6, pad_id=9).orderBy(
        "sequence_id"
    )
    ids = [
        np.frombuffer(token_bytes, "<u4").tolist()
        for token_bytes in values(sequences_df, "token_bytes")
    ]
    assert ids == [
        [64, 257, 257, 257, 0, 9],
        [64, 257, 257, 0, 64, 0],
        [64, 257, 0, 9, 9, 9],
    ]
    assert values(sequences_df, "doc_ids") == [[3], [4, 2], [1]]
    assert (
        len(
            assemble_sequences(chunks_df.filter("doc_id = 4"), window=6)
            .first()
            .token_bytes
        )
        == 4 * 4
    )


def test_token_store_contains_all_documents_in_id_order(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for row in sorted(
        read_corpus_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = plain_ids(row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, sample_dir).collect())) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_store_round_trips_edge_case_rows(spark, tmp_path, plain_ids, rows):
    write_token_store(make_documents(spark, rows[::-1]), str(tmp_path), end_id=2)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == [
        (doc_id, plain_ids(text, 2)) for doc_id, text in rows
    ]
    assert all(
        previous.start + previous.n_tokens == current.start
        for previous, current in pairwise(stored_rows)
    )


@pytest.mark.parametrize(
    ("encoding", "in_file"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, configure, capsys, encoding, in_file
):
    configure("spark.sql.shuffle.partitions", "1")
    docs_df = make_documents(spark, [(i, generate_text(i)) for i in range(600)])
    write_token_store(
        docs_df,
        str(tmp_path),
        end_id=2,
        layout=StorageLayout(encoding, row_group_bytes=64 * 1024, page_rows=16),
    )
    (parquet_file,) = Path(tmp_path, "documents").glob("*.parquet")
    metadata = pq.read_metadata(parquet_file)
    row_groups = [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    assert len(row_groups) > 1 and in_file in row_groups[0].column(4).encodings
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(
        a.column(0).statistics.max < b.column(0).statistics.min
        for a, b in pairwise(row_groups)
    )

    configure("spark.sql.maxMetadataStringLength", "2000")
    read_token_store(spark, str(tmp_path)).filter("doc_id = 7").select(
        "n_tokens"
    ).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan
