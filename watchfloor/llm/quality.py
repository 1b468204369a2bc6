"""Document quality filters based on length, repetition and distance from per-language reference distributions."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from watchfloor.llm.columns import array_sum, bind, text_or_empty
from watchfloor.operators.ordering import rank_within
from watchfloor.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARACTER_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "symbol")
UNKNOWN_LANGUAGE = "und"

_SYMBOLS = "#*$%&|<>"
_CLASS_PATTERNS = (
    r"\s",
    r"[\p{Ll}\p{Lo}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
_REFERENCES_TYPE = "array<struct<lang:string,char_shares:array<double>,words:array<string>,word_shares:array<double>>>"
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Distances are base-2 Jensen-Shannon distances in [0, 1]. Short documents have noisy histograms,
    so each squared threshold is increased by its ``noise`` term divided by the word count. The two
    thresholds are the semi-axes of an ellipse, so a document just under both is also rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    char_noise: float = 2.0
    max_word_distance: float = 0.25
    word_noise: float = 6.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common ``words`` plus a final "other" bin."""

    lang: str
    char_shares: list[float]
    words: list[str]
    word_shares: list[float]


def learn_references(
    docs: DataFrame,
    n_common_words: int = 16,
    max_word_length: int = 5,
    min_docs: int = 5,
    max_languages: int = 1000,
) -> list[LanguageReference]:
    """Build a reference for each ``lang`` with at least ``min_docs`` non-blank documents, without sampling.

    Each reference uses the most frequent words of at most ``max_word_length`` characters, which are
    topic-independent function words. Character shares are medians across documents, so they are robust
    to a minority of junk and can be learned from an unfiltered corpus. A null language maps to ``und``.
    Raises ``ValueError`` above ``max_languages`` languages, since ``lang`` is then unlikely to hold language codes.
    """
    text = F.col("text")
    non_blank_docs = docs.select(_language_or_unknown().alias("lang"), text).filter(
        text.rlike(WORD_PATTERN)
    )
    # Round to limit the number of distinct values the exact median holds in memory.
    medians = F.array(
        *[
            F.median(F.round(F.col("shares")[i], 3))
            for i in range(len(CHARACTER_CLASSES))
        ]
    )
    char_shares = non_blank_docs.select("lang", _char_shares(text).alias("shares"))
    language_stats = char_shares.groupBy("lang").agg(
        F.count("*").alias("n_docs"), medians.alias("medians")
    )
    languages = (
        language_stats.filter(F.col("n_docs") >= min_docs)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    words = non_blank_docs.filter(
        F.col("lang").isin([row.lang for row in languages])
    ).select("lang", F.explode(_words(text)))
    short_word = F.when(F.length("col") <= max_word_length, F.col("col")).alias("word")
    word_counts = materialize(
        words.groupBy("lang", short_word).agg(F.count("*").alias("uses"))
    )
    totals = dict(word_counts.groupBy("lang").sum("uses").collect())
    top_words = rank_within(
        word_counts.dropna(), ["lang"], "uses", "word", n_common_words
    ).collect()

    def build_reference(language: Row) -> LanguageReference:
        ranked = sorted(
            (row for row in top_words if row.lang == language.lang),
            key=lambda row: row.position,
        )
        counts = [row.uses for row in ranked]
        word_shares = _normalise([*counts, totals[language.lang] - sum(counts)])
        return LanguageReference(
            language.lang,
            _normalise(language.medians),
            [row.word for row in ranked],
            word_shares,
        )

    return [build_reference(language) for language in languages]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each ``doc_id, text, lang`` row, without a shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    (words covered by repeated trigrams). ``base_failed`` flags documents that are too short or too
    repetitive; these skip the distance check. The rest are ``kept`` if ``char_distance`` and
    ``word_distance`` are within the thresholds for their own language's reference or, failing that,
    for the best-matching reference, so mislabelled documents are not penalised. ``reference_lang``
    identifies the reference used. Languages without a reference are checked on character distance
    only. If ``references`` is empty, the distances are null and only the base rules apply.

    Null text has zero words and fails. Text is never truncated, and rows are evaluated independently
    regardless of id. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id", _build_assessment(references, rules).alias("quality")
    ).select("doc_id", "quality.*")


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(_build_assessment(references, rules)["kept"])


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(array_sum(terms, "double") / 2, F.lit(0.0)))


def _build_assessment(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"),
        lambda line: (F.ascii(line) > 0x20) | line.rlike(WORD_PATTERN),
    )

    def assess(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("long")
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        metrics = {
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": n_repeated,
        }
        return bind(
            F.when(
                ~base_failed & (n_words > 0),
                _match_best_reference(text, words, references, rules),
            ),
            lambda match: F.struct(
                *[value.cast("long").alias(name) for name, value in metrics.items()],
                base_failed.alias("base_failed"),
                (~base_failed & F.coalesce(match["excess"] <= 1, F.lit(True))).alias(
                    "kept"
                ),
                *[
                    match[name].alias(name)
                    for name in ("reference_lang", "char_distance", "word_distance")
                ],
            ),
        )

    return bind(
        _words(text),
        lambda words: bind(
            _count_repeated_words(words), lambda count: assess(words, count)
        ),
    )


def _match_best_reference(
    text: Column,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the distances to the selected reference and a combined ``excess`` score, where values above 1 fail."""
    all_references = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_TYPE,
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    has_reference = _language_or_unknown().isin(
        [reference.lang for reference in references]
    )
    n_words = F.size(words)
    char_limit = F.sqrt(rules.max_char_distance**2 + rules.char_noise / n_words)
    word_limit = F.sqrt(rules.max_word_distance**2 + rules.word_noise / n_words)

    def score_reference(features: Column, reference: Column) -> Column:
        in_vocab = features["common"]
        counts = F.transform(
            reference["words"],
            lambda word: F.size(in_vocab) - F.size(F.array_remove(in_vocab, word)),
        )
        histogram = bind(
            counts,
            lambda values: F.array_append(values, n_words - array_sum(values, "int")),
        )
        distances = F.array(
            jensen_shannon_distance(features["chars"], reference["char_shares"]),
            jensen_shannon_distance(
                F.transform(histogram, lambda count: count / n_words),
                reference["word_shares"],
            ),
        )
        return bind(
            distances,
            lambda pair: F.struct(
                F.hypot(
                    pair[0] / char_limit,
                    has_reference.cast("int") * pair[1] / word_limit,
                ).alias("excess"),
                reference["lang"].alias("reference_lang"),
                pair[0].alias("char_distance"),
                pair[1].alias("word_distance"),
            ),
        )

    def select_match(features: Column) -> Column:
        def find_closest(candidates: Column) -> Column:
            return F.array_min(
                F.transform(
                    candidates, lambda reference: score_reference(features, reference)
                )
            )

        lang_match = find_closest(
            F.filter(
                all_references,
                lambda reference: reference["lang"] == _language_or_unknown(),
            )
        )
        return bind(
            lang_match,
            lambda match: F.when(match["excess"] <= 1, match).otherwise(
                find_closest(all_references)
            ),
        )

    in_vocab = F.filter(words, lambda word: word.isin(vocabulary))
    return bind(
        F.struct(_char_shares(text).alias("chars"), in_vocab.alias("common")),
        select_match,
    )


def _char_shares(text: Column) -> Column:
    """Return the ``CHARACTER_CLASSES`` distribution of a non-empty text. Caseless letters count as ``letter``."""

    def compute_shares(remainder: Column, n_chars: Column, n_spaces: Column) -> Column:
        space, letter, capital, digit, punctuation = (
            _count_matching_chars(remainder, pattern) for pattern in _CLASS_PATTERNS
        )
        class_counts = F.array(
            space + n_spaces,
            letter + n_chars - n_spaces - F.length(remainder),
            capital,
            digit,
            punctuation,
        )
        histogram = bind(
            class_counts.cast("array<long>"),
            lambda counts: F.array_append(counts, n_chars - array_sum(counts)),
        )
        return F.transform(histogram, lambda count: count / n_chars)

    # Most characters are spaces or lowercase ASCII. Run the slower Unicode patterns only on the remainder.
    remainder = F.regexp_replace(text, "[ a-z]+", "")
    totals = F.array(
        F.length(text),
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
    )
    return bind(
        remainder,
        lambda chars: bind(
            totals, lambda counts: compute_shares(chars, counts[0], counts[1])
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. Each hash and position is packed into a long, which is
    cheap to sort. Only trigrams with matching hashes are then sorted by text to rule out collisions.
    """

    def find_duplicate_starts(
        items: Column,
        is_equal: Callable[[Column, Column], Column],
        get_start: Callable[[Column], Column],
    ) -> Column:
        def match_adjacent(ordered: Column) -> Column:
            shifted = F.slice(ordered, 2, F.size(ordered))
            return F.zip_with(
                ordered,
                shifted,
                lambda a, b: F.when(
                    is_equal(a, b), F.array(get_start(a), get_start(b))
                ),
            )

        return F.array_distinct(
            F.flatten(F.array_compact(bind(F.sort_array(items), match_adjacent)))
        )

    def build_trigram(start: Column) -> Column:
        # Index directly, because slice would traverse the array from the beginning.
        trigram = F.concat_ws(" ", *[words[start + offset] for offset in range(3)])
        return F.struct(trigram.alias("text"), start.alias("start"))

    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.arrays_zip(*[F.slice(words, start, n_trigrams) for start in (1, 2, 3)])
    candidates = find_duplicate_starts(
        F.transform(
            trigrams,
            lambda trigram, i: F.xxhash64(trigram).bitwiseAND(~_POSITION_MASK) + i,
        ),
        lambda a, b: a.bitwiseOR(_POSITION_MASK) >= b,
        lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int"),
    )
    starts = find_duplicate_starts(
        F.transform(candidates, build_trigram),
        lambda a, b: a["text"] == b["text"],
        lambda item: item["start"],
    )
    word_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(word_positions)).cast("long")


def _words(text: Column) -> Column:
    """Split text into ``WORD_PATTERN`` matches. Splitting on a literal space is twice as fast as regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _language_or_unknown() -> Column:
    return F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE))


def _normalise(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]
