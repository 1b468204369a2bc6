"""Tests for pattern-based and novelty-based secret detection. All keys and passwords are synthetic."""

import base64
import hashlib
import random
import re
import string
import textwrap

import pytest

from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_corpus_rows,
    write_corpus,
)
from watchfloor.llm.queries import secret_spans
from watchfloor.llm.secret_scan import (
    BASE_KINDS,
    NoveltyConfig,
    SecretScanner,
    find_secrets,
    learn_identifiers,
    redact_secrets,
)

KEY = "q7ZpK2xW9vLm4TnB8rYc1HdF"

# One rule per secret kind: (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{BASE_KINDS[rule_index]}:{start}:{end}"
        for start, rule_index, end in sorted(matches)
    ]


def find_novel_secrets(text: str, identifiers=()) -> list[str]:
    return [
        text[start:end]
        for kind, start, end in SecretScanner(identifiers, NoveltyConfig()).scan(text)
        if kind == "novel"
    ]


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        *":= \"'\n😀x",
        "Token",
        "ſecret",
        "API_KEY",
        "passwd",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "abcde",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [
        None,
        "token=token: abcdefg",
        *(row["text"] for row in read_corpus_rows(sample_dir, "documents")),
    ]
    report = secret_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), texts[row.doc_id]
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            ",".join(spans).count(kind) for kind in BASE_KINDS
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans


@pytest.mark.parametrize("length", [16, 40, 500])
def test_detects_random_keys_of_unknown_format(length):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(100)
    ]
    assert [
        find_novel_secrets(f"{generate_text(1)}\nAuthorization: Bearer {key}\n")
        for key in keys
    ] == [[key] for key in keys]


@pytest.mark.parametrize("n_bytes", [480, 481, 483, 489, 491, 510])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
def test_detects_every_line_of_wrapped_key(line_break, n_bytes):
    # Random bytes generated for the test, not a real key.
    lines = textwrap.wrap(
        base64.b64encode(random.Random(n_bytes).randbytes(n_bytes)).decode(), 64
    )
    detected = find_novel_secrets(
        line_break.join(
            ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
        )
    )
    assert len(detected) == len(lines) and all(
        part in (line, f"n{line}") for part, line in zip(detected, lines)
    )


@pytest.mark.parametrize("payload_length", [0, 3, 120])
def test_detects_every_part_of_dot_separated_token(payload_length):
    # Synthetic token, not a real credential.
    rng = random.Random(1)
    parts = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=k))
        for k in (60, payload_length, 43)
    ]
    assert find_novel_secrets(f"Authorization: Bearer {'.'.join(parts)}") == [
        part for part in parts if len(part) > 3
    ]


@pytest.mark.parametrize(
    "sequel",
    [" {}", ". {}", "\n\n{}", "\nBuild {}", "\nThanks\n", ".decode()", '\nNAME="x"'],
)
def test_ignores_unrelated_text_after_secret(sequel):
    # Synthetic key, not a real credential.
    key = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=64))
    assert find_novel_secrets(f"Bearer {key}{sequel.format(KEY)}") == [key]


def test_detects_both_occurrences_of_repeated_key():
    assert find_novel_secrets(f"signing key {KEY}, and the same key again: {KEY}") == [
        KEY,
        KEY,
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"The build id is {KEY}",
        "auth = HttpClientConnectionManagerFactory()",
        "Set the key to YOUR_API_KEY_HERE_123",
        "key 0000000000000000AAAA",
        "Shows a thumbnail gallery widget. session.add(ThumbnailGalleryWidget1)",
    ],
)
def test_ignores_identifiers_placeholders_and_strings_without_secret_context(text):
    assert find_novel_secrets(text) == []


def test_learned_identifiers_suppress_false_positives_but_not_duplicated_keys(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, f"session thumbnail gallery widget, key {KEY}")
            for doc_id in range(5)
        ],
    )
    identifiers = learn_identifiers(docs)
    snippet = "session.add(WidgetGalleryThumbnail1)"
    assert (
        find_novel_secrets(snippet)
        and not find_novel_secrets(snippet, identifiers)
        and find_novel_secrets(f"key {KEY}", identifiers) == [KEY]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    long_text = generate_text(1, 100_000)
    text_with_secrets = f"😀 token = \"{'ab12' * 10}\" and bearer {KEY}."
    texts = [
        None,
        "",
        "plain",
        "plain",
        text_with_secrets,
        f"{long_text} password: hunter22",
    ]
    docs = make_documents(spark, [(None, text) for text in texts])
    redacted = redact_secrets(docs)
    assert values(redacted, "text") == [
        *texts[:4],
        '😀 [SECRET]" and bearer [SECRET].',
        f"{long_text} [SECRET]",
    ]
    assert redacted.columns == docs.columns
    assert values(find_secrets(redacted), "spans") == [[]] * len(texts)


def test_empty_input_returns_no_secrets(spark):
    assert (
        learn_identifiers(make_documents(spark)) == []
        and find_secrets(make_documents(spark)).isEmpty()
    )
