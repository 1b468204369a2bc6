"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.builders import values
from tests.llm.corpus import make_documents, read_corpus_rows, write_corpus
from watchfloor.llm.personal_data import find_personal_data
from watchfloor.llm.queries import personal_data_spans


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_learned_values(spark, texts, seeds=None):
    result = find_personal_data(make_documents(spark, enumerate(texts)), seeds)
    rows = values(result, "doc_id", "learned_spans")
    return {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in rows
        for span in spans
    }


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@.-_+ ()\n😀a1",
        "255",
        "256",
        "007",
        "a@b.c",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "10.0.0.1 " * 5000,
        *(row["text"] for row in read_corpus_rows(sample_dir, "documents")),
    ]
    report = personal_data_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), texts[row.doc_id]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            ",".join(spans).count(kind) for kind in REFERENCE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_bootstrapping_iteratively_learns_identifiers_and_contexts(spark):
    seed_texts = [f"Please call me on +44 20 7946 00{i:02} today." for i in range(30)]
    phones = [f"020 7946 01{i:02}" for i in range(12)]
    texts = [
        *seed_texts,
        *(f"Do call me on {phone}." for phone in phones),
        *(f"Fax: {phone}" for phone in phones),
    ]
    texts += ["Fax: 0113 496 0000", "Order number 123456789 has shipped in 2024."]
    assert find_learned_values(spark, texts) == {
        ("phone", phone) for phone in [*phones, "0113 496 0000"]
    }


def test_learns_kind_from_custom_seeds_and_ignores_duplicates_and_ambiguous_contexts(
    spark,
):
    badges = [f"EMP-{i}00X" for i in range(5)]
    texts = [f"staff badge {badge}" for badge in badges]
    texts += ["Hotline +44 20 7946 0000"] * 20 + ["Hotline 55512345"]
    texts += [f"see 10.0.0.{i}" for i in range(3)] + [
        f"see 9000{i:02}" for i in range(40)
    ]
    seeds = spark.createDataFrame(
        [(badge, "badge") for badge in [*badges[:4], None]], "value string, kind string"
    )
    assert find_learned_values(spark, texts, seeds) == {
        ("badge", badge) for badge in badges
    }


def test_returns_one_result_per_edge_case_row(spark):
    long_strings = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "1-" * 50_000,
        "+1" + " " * 50_000,
    ]
    rows = [
        (None, "a@b.co"),
        (1, "a@b.co"),
        (1, "a@b.co"),
        (2, None),
        (3, ""),
        (4, " ".join(long_strings)),
    ]
    result = find_personal_data(make_documents(spark, rows)).orderBy("doc_id")
    assert [
        [span.kind for span in spans] for spans in values(result, "base_spans")
    ] == [
        *[["email"]] * 3,
        [],
        [],
        ["email"],
    ]
    assert find_personal_data(make_documents(spark)).isEmpty()
