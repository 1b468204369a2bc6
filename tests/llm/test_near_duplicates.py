"""Tests for weighted MinHash against exact Jaccard similarity, and for duplicate classes against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    read_corpus_rows,
    word_shingles,
)
from watchfloor.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from watchfloor.llm.queries import duplicate_classes
from watchfloor.llm.shingles import distinct_shingles, shingles
from watchfloor.llm.weighted_minhash import WeightedMinHashSampler, fit_tfidf


def reference_classes(
    texts: list[str], config: NearDuplicateConfig = NearDuplicateConfig()
) -> list[int]:
    counts = [Counter(word_shingles(text)) for text in texts]
    doc_freqs = Counter(shingle for term_freqs in counts for shingle in term_freqs)
    idf = {
        shingle: config.idf_offset + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_freqs.items()
    }
    weights = [
        {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in term_freqs.items()}
        for term_freqs in counts
    ]
    totals = [sum(doc_weights.values()) for doc_weights in weights]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in counts[a].keys() & counts[b].keys()
        )
        if (
            texts[a] == texts[b]
            or overlap
            and overlap / (totals[a] + totals[b] - overlap) >= config.threshold
        ):
            low, high = sorted([classes[a], classes[b]])
            classes = [low if label == high else label for label in classes]
    return classes


def make_repeated_passage_pair(seed: int, passage_words: int, times: int) -> list[str]:
    """Return a synthetic 200,000-word text and a copy in which the final passage occurs ``times`` times."""
    words = [
        f"w{word_id}"
        for word_id in np.random.default_rng(seed).integers(0, 10_000, 200_000).tolist()
    ]
    return [" ".join(words), " ".join(words + words[-passage_words:] * (times - 1))]


def test_shingle_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aBéÉ —.\n", k=rng.randint(0, 30))) for _ in range(300)
    ]
    hashes = shingles(pa.array(texts), 5)
    pairs = {
        pair
        for i, text in enumerate(texts)
        for pair in zip(word_shingles(text), hashes.of(i), strict=True)
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({value for _, value in pairs})
    )


@pytest.mark.parametrize("spread", [1.2, 3.0, 20.0])
def test_minhash_estimates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    sampler = WeightedMinHashSampler(20, 5, seed=0)
    errors = []
    for _ in range(50):
        features = np.sort(rng.integers(0, 2**64, 700, np.uint64))
        weights = rng.uniform(1, 10, 700)
        other_weights = weights * spread ** rng.uniform(-1, 1, 700)
        match_rate = np.mean(
            sampler.sample(features, weights) == sampler.sample(features, other_weights)
        )
        errors.append(
            match_rate
            - np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum()
        )
    assert abs(np.mean(errors)) < 0.02


@pytest.mark.parametrize(
    "passage_words, times", [(16_000, 5), (24_000, 3), (40_000, 2)]
)
def test_minhash_estimates_similarity_of_long_texts_with_repeated_passage(
    passage_words, times
):
    sampler = WeightedMinHashSampler(20, 5, seed=0)
    errors = []
    for seed in range(5):
        hashes, counts = distinct_shingles(
            pa.array(make_repeated_passage_pair(seed, passage_words, times)), 5
        )
        weights, other_weights = np.split(16 * (1 + np.log(counts)), hashes.bounds[1:2])
        match_rate = np.mean(
            sampler.sample(hashes.of(0), weights)
            == sampler.sample(hashes.of(1), other_weights)
        )
        errors.append(match_rate - weights.sum() / other_weights.sum())
    assert abs(np.mean(errors)) < 0.05


def test_detects_long_near_duplicates_with_repeated_passage(spark):
    texts = [
        text
        for seed in range(8)
        for text in make_repeated_passage_pair(seed, 16_000, 5)
    ]
    classes = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert values(classes.orderBy("doc_id"), "class_id") == [
        doc_id // 2 * 2 for doc_id in range(len(texts))
    ]


def test_tfidf_downweights_common_shingles_and_upweights_repeated_ones(spark):
    docs = make_documents(
        spark, [(doc_id, f"common own{doc_id}") for doc_id in range(9)]
    )
    rare_idf = 1 + math.log(5)
    vectors = fit_tfidf(docs, 1, idf_offset=1.0).vectors(
        pa.array(["common", "own1", "own1 own1"])
    )
    assert [vector.weights.item() for vector in vectors] == pytest.approx(
        [1, rare_idf, (1 + math.log(2)) * rare_idf]
    )


def test_sample_corpus_classes_match_brute_force(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_corpus_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert values(
        duplicate_classes(spark, small_dir).orderBy("doc_id"), "class_id"
    ) == reference_classes(texts)


def test_finds_all_duplicates_in_buckets_spanning_multiple_blocks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    passage = generate_text(1, 200)
    chain = [
        replace_words(generate_text(2), *range(6, 12 * step, 12)) for step in range(10)
    ]
    cluster = [
        replace_words(generate_text(3), rng.randrange(120), mark=f"m{i}")
        for i in range(60)
    ]
    unrelated = [f"{passage} {generate_text(100 + i, 45)}" for i in range(50)]
    texts = [
        *chain,
        *cluster,
        *cluster[:20],
        *unrelated,
        *(replace_words(text, 220) for text in unrelated[:15]),
    ]
    rng.shuffle(texts)
    classes = find_near_duplicate_classes(
        make_documents(spark, enumerate(texts)), NearDuplicateConfig(block_bytes=12_000)
    )
    expected = reference_classes(texts)
    assert (
        values(classes.orderBy("doc_id"), "class_id") == expected
        and len(set(expected)) == 52
    )


def test_keeps_one_document_per_class_for_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS!"),
        (6, long_text),
        (7, replace_words(long_text, 5)),
    ]
    docs = make_documents(
        spark,
        rows
        + [
            (8, generate_text(8)),
            (8, generate_text(8)),
            (9, generate_text(8)),
            (None, "no id"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert (
        values(deduplicated.orderBy("doc_id"), "doc_id") == [None, 1, 3, 4, 6, 8]
        and deduplicated.columns == docs.columns
    )


def test_deduplicates_by_text_when_ids_are_shared_or_null(spark):
    first = generate_text(1)
    second = generate_text(2)
    null_id_text = generate_text(3)
    rows = [
        (1, first),
        (5, replace_words(first, 9)),
        (5, second),
        (9, replace_words(second, 9)),
        (None, replace_words(second, 50)),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (None, replace_words(null_id_text, 9)),
        (7, None),
        (7, ""),
    ]
    actual = values(
        drop_near_duplicates(make_documents(spark, rows)).orderBy("doc_id"),
        "doc_id",
        "text",
    )
    assert [doc_id for doc_id, _ in actual] == [None, 1, 5, 7]
    assert actual[0][1] in (null_id_text, replace_words(null_id_text, 9)) and actual[
        1:3
    ] == [(1, first), (5, second)]


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(make_documents(spark)).isEmpty()
