"""Tests for the containment search, checked against a brute-force comparison of documents and benchmark items."""

import random

import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from tests.builders import collect_rows, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_text,
    query_corpus,
    table,
    word_shingles,
)
from watchfloor.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from watchfloor.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks


def test_benchmark_leaks_match_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, BENCHMARK_LEAKS_SQL)
    assert expected
    assert_same_rows(collect_rows(benchmark_leaks(spark, sample_dir)), expected)


@pytest.mark.parametrize("block_bytes", [8_000, 10**6])
def test_partial_leaks_match_brute_force_across_item_sizes(spark, block_bytes):
    rng = random.Random(1)
    items = [
        generate_text(1000 + size, size)
        for size in (5, 6, 9, 14, 20, 37, 70, 300, 2000)
    ]
    texts = []
    for seed in range(300):
        words = rng.choice(items).split()
        leaked = " ".join(words[: round(len(words) * rng.uniform(0.4, 1.1))])
        texts.append(
            f"{generate_text(seed, 30)}\n{leaked.upper()}, {generate_text(seed + 300, 30)}"
        )
    expected = []
    for item_id, item_shingles in enumerate(set(word_shingles(item)) for item in items):
        overlaps = [
            len(item_shingles.intersection(word_shingles(text))) for text in texts
        ]
        expected += [
            (doc_id, item_id, count)
            for doc_id, count in enumerate(overlaps)
            if count / len(item_shingles) >= 0.6
        ]
    tables = make_documents(spark, enumerate(texts)), table(
        spark, "benchmark", enumerate(items)
    )
    leaks = find_leaks(*tables, ContainmentConfig(block_bytes=block_bytes))
    assert sorted(values(leaks, "doc_id", "item_id", "shared_shingles")) == sorted(
        expected
    )


def test_sketch_length_is_bounded_as_item_size_grows():
    lengths = [ContainmentConfig().tune(partition)[0] for partition in range(20)]
    assert lengths == sorted(lengths) and lengths[-1] < 32


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(7, 20)
    benchmark = table(
        spark,
        "benchmark",
        [(None, item), (None, item), (1, None), (2, "?!"), (3, "of the")],
    )
    long_text = f"{generate_text(1, 200_000)} {item}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One of the two"),
        (5, "Of the."),
        (6, long_text),
        (6, long_text),
        (None, item),
    ]
    docs = make_documents(spark, rows)
    leaks = find_leaks(docs, benchmark).orderBy(F.asc_nulls_last("doc_id"))
    assert values(leaks, "doc_id", "item_id") == [
        (5, 3),
        (6, None),
        (6, None),
        (None, None),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        sorted(values(clean_docs, "doc_id")) == [1, 2, 3, 4]
        and clean_docs.columns == docs.columns
    )
    assert (
        find_leaks(docs, table(spark, "benchmark")).isEmpty()
        and find_leaks(make_documents(spark), benchmark).isEmpty()
    )


def test_keeps_clean_row_that_shares_id_with_contaminated_row(spark):
    item = generate_text(7, 20)
    docs = make_documents(
        spark,
        [
            (1, item),
            (1, "clean"),
            (None, f"{item} and more"),
            (None, "also clean"),
            (None, None),
        ],
    )
    clean_docs = drop_contaminated(docs, table(spark, "benchmark", [(0, item)]))
    assert values(clean_docs.orderBy("text"), "doc_id", "text") == [
        (None, None),
        (None, "also clean"),
        (1, "clean"),
    ]


def test_single_block_benchmark_does_not_shuffle_corpus(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    item = generate_text(7, 20)
    clean_docs = drop_contaminated(
        make_documents(spark, [(1, item), (2, "clean")]),
        table(spark, "benchmark", [(0, item)]),
    )
    clean_docs.explain()
    assert "Exchange" not in capsys.readouterr().out and values(
        clean_docs, "doc_id"
    ) == [2]


def test_drops_leaks_from_all_benchmark_blocks(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(10)]
    docs = make_documents(spark, [*items, (0, "clean"), (None, None)])
    clean_docs = drop_contaminated(
        docs, table(spark, "benchmark", items), ContainmentConfig(block_bytes=700)
    )
    assert values(clean_docs.orderBy("text"), "doc_id", "text") == [
        (None, None),
        (0, "clean"),
    ]
    assert (
        clean_docs.columns == docs.columns
        and drop_contaminated(docs, table(spark, "benchmark")).count() == 12
    )


def test_sketches_items_on_executors_without_collecting_text(spark, monkeypatch):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(10)]
    docs = make_documents(spark, items)
    benchmark = table(spark, "benchmark", items)
    collected_dtypes = []
    to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_dtypes.extend(df.dtypes) or to_arrow(df),
    )
    assert (
        find_leaks(docs, benchmark).count() == len(items)
        and drop_contaminated(docs, benchmark).isEmpty()
    )
    assert {dtype for _, dtype in collected_dtypes} == {"bigint", "array<bigint>"}


def test_destroys_each_block_broadcast_before_creating_the_next(spark, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: events.append("released") or destroy(self)
    )
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(10)]
    leaks = find_leaks(
        make_documents(spark, items),
        table(spark, "benchmark", items),
        ContainmentConfig(block_bytes=1000),
    )
    assert leaks.count() == len(items) and events == ["sent", "released"] * 2
