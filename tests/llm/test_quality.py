"""Tests for quality metrics against a Python reference, and for filtering against labels. Junk texts are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.llm.corpus import (
    FUNCTION_WORDS,
    make_documents,
    generate_text,
    read_corpus_rows,
)
from watchfloor.llm.quality import (
    WORD_PATTERN,
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
    learn_references,
)
from watchfloor.llm.queries import document_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for lang in FUNCTION_WORDS
        for seed in range(30)
    ]
    return learn_references(
        make_documents(
            spark, rows + [(1, None, "en"), (2, "", "en"), (3, "solo", "fr")]
        )
    )


def test_sample_documents_match_reference_metrics_and_labels(spark, sample_dir):
    assessed = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    for row in read_corpus_rows(sample_dir, "documents"):
        assert tuple(
            assessed[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == reference_metrics(row["text"])
    for label in read_corpus_rows(sample_dir, "labels"):
        row = assessed[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_edge_case_texts_match_reference_metrics(spark, references):
    prefix = " ".join(f"w{i}" for i in range(26))
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a a",
        "a b c\na b c\n\n \n \na b c\r",
        "é\xa0😀 \x0b<#>",
        "x" * 10**6,
    ]
    texts += [
        f"{prefix} {'a ' * 26}",
        f"{prefix} {'a ' * 27}",
        "spam " * 100_000,
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    assessed = assess_quality(
        make_documents(spark, [(None, text) for text in texts]), references
    )
    assert values(assessed, *METRIC_COLUMNS) == [
        reference_metrics(text) for text in texts
    ]


def test_references_contain_function_words_for_languages_with_enough_documents(
    references,
):
    assert [ref.lang for ref in references] == ["de", "en"]
    assert all(
        set(ref.words[:8]) == set(FUNCTION_WORDS[ref.lang]) for ref in references
    )
    assert all(
        sum(ref.char_shares) == pytest.approx(1) == sum(ref.word_shares)
        for ref in references
    )


def test_drops_junk_but_keeps_documents_with_mislabeled_or_unknown_language(
    spark, references
):
    text = generate_text(99, 400)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    clean_rows = [
        (1, text, "en"),
        (1, text, "en"),
        (2, text, "de"),
        (3, text, None),
        (4, keywords, "fi"),
    ]
    junk_rows = [
        (5, text.upper(), "en"),
        (6, keywords, "en"),
        (7, text.replace(" ", " ### "), "fi"),
        (8, None, None),
    ]
    docs = make_documents(spark, clean_rows + junk_rows)
    filtered = filter_by_quality(docs, references)
    assert (
        values(filtered, "doc_id") == [1, 1, 2, 3, 4]
        and filtered.columns == docs.columns
    )


def test_applies_only_base_rules_without_references(spark):
    assert learn_references(make_documents(spark)) == []
    assessed = assess_quality(
        make_documents(spark, [(1, generate_text(1).upper()), (2, "short")]), []
    )
    assert values(assessed, "kept", "char_distance") == [(True, None), (False, None)]
    assert assess_quality(make_documents(spark), []).isEmpty()


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs])
        .first()
    )
    assert list(distances) == pytest.approx([0, 0.557923, 1], abs=1e-6)
