"""Credential detection using regexes for known formats and compressibility for unknown ones.

Identifiers, paths and phrases share substrings with the surrounding text or an identifier dictionary,
so a compressor primed with both encodes them in a few bytes. Random keys do not compress.
Incompressible strings are reported when they follow a credential-related keyword.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.columns import text_or_empty

BASE_KINDS = ("assign", "access", "hex")
NOVEL = "novel"
PLACEHOLDER = "[SECRET]"

Span = tuple[str, int, int]

# Words commonly used in identifiers and placeholder values in source code, config files and documentation.
CODE_WORDS = """
    access account admin api application argument array auth authentication authorization base bearer bucket
    buffer build cache callback certificate change class client cloud cluster code config configuration
    connection constant content context controller cookie create credential current data database decode default
    delete development directory dummy element enable encode encrypt endpoint environment error event example
    exception expire factory fetch field file filter format from function generate get global handler hash header
    here host http identifier index input insert instance interface internal item json key length list load local
    login manager message method model module name number object option output parameter parse password path
    placeholder prefix private process production project property provider public query read redacted refresh
    register remote replace repository request required resource response result return sample secret security
    server service session settings signature source storage store string system test token type update user
    util validate value variable version with your
""".split()

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_VALUE_LENGTH = 6

_SENSITIVE_KEYWORDS = "pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie"
_SENSITIVE_PATTERN = re.compile(_SENSITIVE_KEYWORDS, re.ASCII | re.IGNORECASE)
_PREFILTER_PATTERN = f"(?i:{_SENSITIVE_KEYWORDS})|AKIA|[0-9a-f]{{24}}"
_WORD_PART_PATTERN = re.compile(r"[A-Z]?[a-z]{3,24}|[A-Z]{4,24}")
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
_PIECE_BYTES = 48
_KIND_ORDER = {kind: rank for rank, kind in enumerate([*BASE_KINDS, NOVEL])}

# Parts of a secret are separated by a line break (possibly indented or escaped) or by dots around any short segments.
_SECRET_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_LINE_BREAK_PATTERN = r"[ \t]*(?:\r\n?|\n|(?:\\r)?\\n)[ \t]*"
_SEPARATOR_PATTERN = re.compile(
    rf"{_LINE_BREAK_PATTERN}|\.(?:{_SECRET_CHAR_CLASS}*={{0,2}}\.)*"
)
_LAST_LINE_PATTERN = re.compile(
    rf"""{_LINE_BREAK_PATTERN}({_SECRET_CHAR_CLASS}+={{0,2}})(?=({_LINE_BREAK_PATTERN}-----END)|{_LINE_BREAK_PATTERN}|["']\B|\Z)"""
)

# Compressible padding offsets the block header overhead; without it, short strings would be stored uncompressed.
_PADDING = bytes(64)


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for selecting candidate strings and classifying them as secrets.

    A candidate has at least ``min_length`` characters, mixes letters with digits or upper with lower
    case, and starts within ``reach`` characters after a sensitive keyword. It is a secret if it compresses
    to at least ``min_bytes_per_char`` bytes per character, given ``context`` characters on either side.

    Keyword proximity propagates across line breaks and dots, so every line of a wrapped key and every
    segment of a token is scored. If a secret's last line is too short to score, it is included when it
    mixes character classes, ends in ``=`` padding or precedes an ``END`` marker.
    """

    min_length: int = 16
    reach: int = 48
    context: int = 1024
    min_bytes_per_char: float = 0.85


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(self, identifiers: Sequence[str], settings: NoveltyConfig) -> None:
        self._settings = settings
        self._candidate = re.compile(
            rf"[A-Za-z0-9+/_-]{{{settings.min_length},}}={{0,2}}"
        )
        self._dictionary = "_".join([*identifiers, *CODE_WORDS, ""]).encode()
        # Accept short matches and omit input-dependent frame header fields.
        self._parameters = zstandard.ZstdCompressionParameters(
            window_log=17,
            hash_log=14,
            chain_log=16,
            search_log=5,
            min_match=4,
            strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False,
            write_dict_id=False,
        )

    def scan(self, text: str) -> list[Span]:
        """Return all secret spans in ``text``, sorted by start offset and then by kind."""
        spans = [
            ("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        spans += [
            ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        spans += [("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for start, end in self._candidates(text):
            if (
                not all(covered[start:end])
                and self.novelty(text, start, end) >= self._settings.min_bytes_per_char
            ):
                spans.append((NOVEL, start, end))
                spans += self._short_last_line(text, end)
        return sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]]))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character of ``text[start:end]``, given its context.

        Other occurrences of the string are removed from the context so that repeated keys are still
        detected. Text is lowercased because identifier casing varies. Long strings are compressed in
        chunks too short for entropy coding, which makes the score independent of alphabet size.
        """
        value = text[start:end]
        context_chars = self._settings.context
        context = f"{text[max(0, start - context_chars) : start]}\n{text[end : end + context_chars]}".replace(
            value, ""
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            self._dictionary + _normalise_text(context), zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=self._parameters
        )
        normalised = _normalise_text(value)
        overhead = len(compressor.compress(_PADDING + b"\1" + _PADDING)) - 1
        chunks = [
            normalised[offset : offset + _PIECE_BYTES]
            for offset in range(0, len(normalised), _PIECE_BYTES)
        ]
        return sum(
            len(compressor.compress(_PADDING + chunk + _PADDING)) - overhead
            for chunk in chunks
        ) / len(normalised)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        lookback, prev_end = self._settings.reach, None
        for match in self._candidate.finditer(text):
            start, end = match.span()
            # The "n" of an escaped line break is matched as the first character of the next line.
            separator_end = start + text.startswith("\\n", start - 1)
            is_continuation = prev_end is not None and _SEPARATOR_PATTERN.fullmatch(
                text, prev_end, separator_end
            )
            near_keyword = is_continuation or _SENSITIVE_PATTERN.search(
                text, max(0, start - lookback), start
            )
            prev_end = end if near_keyword else None
            if near_keyword and _has_mixed_char_classes(match[0]):
                yield start, end

    def _short_last_line(self, text: str, secret_end: int) -> list[Span]:
        match = _LAST_LINE_PATTERN.match(text, secret_end)
        if not match or len(match[1].rstrip("=")) >= self._settings.min_length:
            return []
        # The "n" of an escaped line break can make the line just long enough to be scored as its own candidate.
        if self._candidate.match(text, match.start(1) - 1):
            return []
        return (
            [(NOVEL, *match.span(1))]
            if _has_mixed_char_classes(match[1]) or match[1].endswith("=") or match[2]
            else []
        )


def learn_identifiers(
    docs: DataFrame, vocab_size: int = 2048, context_chars: int = 256
) -> list[str]:
    """Return the top ``vocab_size`` subwords within ``context_chars`` of a sensitive keyword, by document frequency.

    Only single-case or capitalised letter runs count, which keeps widely duplicated keys out of the dictionary.
    The most frequent subwords come last, where back-references are cheapest for the compressor.
    """

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            has_keyword = pc.match_substring_regex(
                batch["text"], _SENSITIVE_KEYWORDS, ignore_case=True
            )
            for text in batch["text"].filter(has_keyword).to_pylist():
                windows = [
                    (max(0, match.start() - context_chars), match.end() + context_chars)
                    for match in _SENSITIVE_PATTERN.finditer(text)
                ]
                counts.update(
                    {
                        subword.lower()
                        for window in windows
                        for subword in _WORD_PART_PATTERN.findall(text, *window)
                    }
                )
            if counts:
                yield pa.record_batch(
                    {"part": list(counts), "n_docs": list(counts.values())}
                )

    batch_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_subwords, "part string, n_docs long"
    )
    top_subwords = (
        batch_counts.groupBy("part")
        .agg(F.sum("n_docs").alias("n_docs"))
        .orderBy(F.desc("n_docs"), "part")
        .take(vocab_size)
    )
    return [row.part for row in reversed(top_subwords)]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    settings: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Scan each ``doc_id, text`` row for secrets and return ``doc_id, spans``, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. The kinds
    are ``assign`` (a password, secret, token or API key assignment), ``access`` (a cloud access key id),
    ``hex`` (24 or more hexadecimal digits) and ``novel`` (see ``NoveltyConfig``). Spans of different kinds
    may overlap. They are sorted by start offset, with ties broken by kind in the order above.

    Null or empty text has no spans. Text is never truncated, and rows are scanned independently
    regardless of id. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _secret_spans(identifiers, settings).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    settings: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Replace secrets with ``PLACEHOLDER``, merging overlapping spans. Preserves all rows, columns and null texts."""

    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(identifiers, settings)
        for texts in batches:
            yield pd.Series(
                [
                    _redact_spans(*pair)
                    for pair in zip(texts, _scan_batch(scanner, texts))
                ],
                dtype=object,
            )

    return docs.withColumn("text", F.pandas_udf(redact, "string")("text"))


def _secret_spans(identifiers: Sequence[str], settings: NoveltyConfig) -> Column:
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(identifiers, settings)
        for texts in batches:
            yield pd.Series(_scan_batch(scanner, texts), dtype=object)

    return F.pandas_udf(scan, _SPANS_TYPE)("text")


def _scan_batch(scanner: SecretScanner, texts: pd.Series) -> list[list[Span]]:
    """Scan a batch of texts, using a vectorised regex prefilter to skip the majority that cannot match."""
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        scanner.scan(text) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], PLACEHOLDER]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _has_mixed_char_classes(value: str) -> bool:
    return (
        sum(
            any(map(predicate, value[1:]))
            for predicate in (str.islower, str.isupper, str.isdigit)
        )
        > 1
    )


def _normalise_text(text: str) -> bytes:
    return text.lower().replace("-", "_").replace("/", "_").encode()
