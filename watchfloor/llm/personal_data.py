"""Detect personal data (PII) by bootstrapping: learn context patterns from known identifiers to find new ones.

Email addresses, IP addresses, card numbers and international phone numbers are matched by regex and
used as seeds. Each candidate identifier's patterns combine its surrounding words with its coarse
shape. Patterns and values form a bipartite graph in which confidence propagates from the seeds, as in
Snowball (Agichtein and Gravano, 2000). Everything runs as Spark SQL expressions and joins.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.columns import array_sum, bind, prefix_sums, select_id_and_text
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.sources.scratch import materialize, materialize_narrow

BASE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear
# and stack depth constant on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_VALID_OCTETS_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"

# A candidate is a number with common separators, or a word containing a digit or a (possibly obfuscated) at sign.
_AT_SIGN_PATTERN = r"(?:@|\[at\]|\(at\))"
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@/-])(?:[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\w@])"
    rf"|[A-Za-z_.%+-]*+(?:[0-9]|{_AT_SIGN_PATTERN})(?:[.%+-]?(?:\w|{_AT_SIGN_PATTERN}))*+)"
)
_CONTEXT_CHARS = 48
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for selecting trusted patterns.

    A pattern's confidence for a kind is the total confidence of its values of that kind, divided by
    ``known count + unknown_weight * unknown count + prior``. Values are deduplicated before
    counting. A new value inherits the confidence of its best pattern, which is lower than that of
    the values supporting the pattern. This limits semantic drift from the seeds.
    """

    min_length: int = 6
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    prior: float = 1.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id, base_spans, learned_spans`` for each ``doc_id, text`` row.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. ``base_spans`` holds
    identifiers of the ``BASE_KINDS``, sorted in that order and then by start. ``learned_spans``, sorted by start,
    holds all other mentions of those identifiers, of bootstrapped values, and of the optional ``seeds``,
    a ``value, kind`` table that may use custom kinds. If several kinds tie for a value, the
    alphabetically last one is used.

    Null or empty text has no spans. Texts are searched in full, and each input row produces one output row,
    regardless of its id. Other columns are ignored; empty input returns no rows.
    """
    text = F.col("text")
    extracted = select_id_and_text(docs).select(
        "doc_id", _extract_mentions(text, settings.min_length).alias("found")
    )
    mentions = materialize(
        extracted.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    candidates = mentions.select("row", F.inline("candidates"))
    all_seeds = mentions.select(F.inline("base")).select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    edges = candidates.select("value", F.explode("patterns").alias("pattern"))
    known_values = bootstrap(edges, all_seeds, settings)

    hits = lookup_join(
        candidates, known_values.select("value", "kind"), ["value"], "inner"
    )
    learned_spans = _exclude_covered_hits(
        mentions.select("row", F.inline("base")), hits
    )
    return mentions.join(learned_spans.hint("merge"), "row", "left").select(
        "doc_id",
        _as_spans(F.col("base")).alias("base_spans"),
        F.coalesce(_as_spans(F.col("learned")), F.array().cast(_SPANS_TYPE)).alias(
            "learned_spans"
        ),
    )


def bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``value, kind, confidence, step`` for the ``seeds`` and all values learned from ``value, pattern`` edges.

    Each iteration scores all patterns against the known values, then labels the unknown values that match a
    trusted pattern. Iteration stops when no new values are found.
    """
    edges = materialize_narrow(edges.distinct())
    known_values = seeds.groupBy("value").agg(F.max("kind").alias("kind"))
    known_values = materialize_narrow(
        known_values.withColumns({"confidence": F.lit(1.0), "step": F.lit(0)})
    )
    step = 0
    while True:
        step += 1
        labelled_edges = lookup_join(edges, known_values.drop("step"), ["value"])
        trusted_patterns = materialize_narrow(
            _select_trusted_patterns(labelled_edges, settings)
        )
        unlabelled_edges = labelled_edges.filter(F.col("kind").isNull()).select(
            "value", "pattern"
        )
        matches = lookup_join(unlabelled_edges, trusted_patterns, ["pattern"], "inner")
        best_matches = matches.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_values = materialize_narrow(
            best_matches.select(
                "value", "best.kind", "best.confidence", F.lit(step).alias("step")
            )
        )
        if new_values.isEmpty():
            return known_values
        known_values = materialize_narrow(known_values.union(new_values))


def _select_trusted_patterns(
    labelled_edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    stats = labelled_edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("support"), F.sum("confidence").alias("mass")
    )
    weight = F.col("support") * F.when(
        F.col("kind").isNull(), settings.unknown_weight
    ).otherwise(1.0)
    # Each pattern's window partition has only one row per kind.
    confidence = F.col("mass") / (
        F.sum(weight).over(Window.partitionBy("pattern")) + settings.prior
    )
    scored_patterns = stats.withColumn("confidence", F.round(confidence, 9))
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    return scored_patterns.filter(is_trusted).select("pattern", "kind", "confidence")


def _exclude_covered_hits(base_spans: DataFrame, hits: DataFrame) -> DataFrame:
    """For each ``row``, collect the hits not contained in any of its base spans into a ``learned`` array."""
    spans = union_sources(
        base_spans.selectExpr("row", "start", "end AS base_end"), hits
    )
    running_max_end = F.max("base_end").over(Window.partitionBy("row").orderBy("start"))
    uncovered = spans.withColumn("reach", running_max_end).filter(
        "end > coalesce(reach, 0)"
    )
    return uncovered.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("learned")
    )


def _extract_mentions(text: Column, min_length: int) -> Column:
    """Extract a struct of the text's ``base`` identifiers and its ``candidates`` with their context patterns."""

    def match_kind(
        kind: str, pattern: str, is_valid: Callable[[Column], Column], prefilter: Column
    ) -> Column:
        valid = F.filter(
            _find_regex_matches(F.when(prefilter, text).otherwise(""), pattern),
            lambda match: is_valid(match["value"]),
        )
        return F.transform(
            valid,
            lambda match: match.dropFields("before", "after").withField(
                "kind", F.lit(kind)
            ),
        )

    def extract_base(has_digit: Column) -> Column:
        return F.concat(
            match_kind(
                "email", _EMAIL_PATTERN, lambda _: F.lit(True), text.contains("@")
            ),
            match_kind(
                "ip",
                _IP_PATTERN,
                lambda value: value.rlike(_VALID_OCTETS_PATTERN),
                has_digit,
            ),
            match_kind("card", _CARD_PATTERN, _is_card_number, has_digit),
            match_kind(
                "phone",
                _PHONE_PATTERN,
                lambda value: F.length(_extract_digits(value)).between(9, 15),
                text.contains("+"),
            ),
        )

    def extract_candidates(has_digit: Column) -> Column:
        prefilter = (
            has_digit
            | text.contains("@")
            | text.contains("[at]")
            | text.contains("(at)")
        )
        matches = _find_regex_matches(
            F.when(prefilter, text).otherwise(""), _CANDIDATE_PATTERN
        )
        return F.transform(
            F.filter(matches, lambda match: F.length(match["value"]) >= min_length),
            lambda match: F.struct(
                *[match[name].alias(name) for name in ("start", "end", "value")],
                _build_context_patterns(match).alias("patterns"),
            ),
        )

    def build_mentions_struct(has_digit: Column) -> Column:
        return F.struct(
            extract_base(has_digit).alias("base"),
            extract_candidates(has_digit).alias("candidates"),
        )

    return bind(text.rlike("[0-9]"), build_mentions_struct)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match with its ``start``, ``end``, ``value`` and the context ``before`` and ``after`` it.

    Spark does not return match offsets, so they are computed as prefix sums of match and gap lengths.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        ends = prefix_sums(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return bind(
        F.array(F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)),
        locate_matches,
    )


def _build_context_patterns(match: Column) -> Column:
    """Combine a candidate's shape with the previous word, the previous two words, and one word on each side."""
    value = match["value"]
    shape = (
        F.when(value.rlike(_AT_SIGN_PATTERN), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .when(F.length(_extract_digits(value)) > 12, "<long number>")
        .otherwise("<number>")
    )
    before, after = (
        F.regexp_extract_all(F.lower(match[side]), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    prev_word, prev2_word = (
        F.try_element_at(before, F.lit(index)) for index in (-1, -2)
    )
    next_word, space = F.get(after, 0), F.lit(" ")
    patterns = [
        (prev_word, space, shape),
        (prev2_word, space, prev_word, space, shape),
        (prev_word, space, shape, space, next_word),
    ]
    return F.array_compact(F.array(*[F.concat(*parts) for parts in patterns]))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = array_sum(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), has_valid_length_and_checksum)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _as_spans(mentions: Column) -> Column:
    return F.transform(
        mentions,
        lambda mention: F.struct(
            *[mention[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
