"""Data quality: cast raw alerts, split them into valid and rejected rows, and validate file schemas."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.parsing import parse_number, parse_timestamp, parse_boolean
from watchfloor.operators.joins import union_sources
from watchfloor.policy import QUALITY_RULES, SEVERITIES
from watchfloor.schemas import RAW_EXPORT_SCHEMAS


def cast_alert_types(raw_alerts: DataFrame) -> DataFrame:
    """Cast the three non-string alert columns. Unparseable values become null and are left to the quality rules."""
    return raw_alerts.withColumns(
        {
            "alert_timestamp": parse_timestamp(F.col("alert_timestamp")),
            "time_to_triage_minutes": parse_number(F.col("time_to_triage_minutes")),
            "false_positive": parse_boolean(F.col("false_positive")),
        }
    )


def satisfies_all(*conditions: str) -> Column:
    """Return a predicate that is true if all the SQL conditions are true."""
    return F.expr(" AND ".join(f"({condition})" for condition in conditions) or "true")


def violates_any(*conditions: str) -> Column:
    """Return a non-null predicate that is true if any of the SQL conditions is false or null."""
    return ~satisfies_all(*conditions).eqNullSafe(True)


def evaluate_quality(
    alerts: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Add ``dq_reasons``, listing each row's failed rules in the order of ``rules``. Empty for valid rows."""
    reasons = F.array(
        *(
            F.when(violates_any(condition), reason)
            for reason, condition in rules.items()
        )
    )
    return alerts.withColumn(
        "dq_reasons", F.array_compact(reasons).cast("array<string>")
    )


def filter_valid_alerts(
    alerts: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass every rule. The filter is simple enough for Parquet predicate pushdown."""
    return alerts.filter(satisfies_all(*rules.values()))


def get_pre_triage_rules(rules: Mapping[str, str]) -> dict[str, str]:
    """Return the rules that apply to alerts awaiting triage: all except the triage time rule."""
    return {
        reason: rule for reason, rule in rules.items() if reason != "bad_triage_time"
    }


def filter_valid_pre_triage(
    alerts: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass every rule except the triage time rule, for reports on alerts awaiting triage."""
    return filter_valid_alerts(alerts, get_pre_triage_rules(rules))


def normalize_severity(alerts: DataFrame) -> DataFrame:
    """Normalize severities that match a known level, ignoring ASCII case and leading or trailing spaces."""
    lowercased = F.translate(
        F.trim("severity"), string.ascii_uppercase, string.ascii_lowercase
    )
    level_matches = [F.when(lowercased == level.lower(), level) for level in SEVERITIES]
    return alerts.withColumn("severity", F.coalesce(*level_matches, "severity"))


def quarantined_alerts(
    alerts: DataFrame,
    rules: Mapping[str, str] = QUALITY_RULES,
    keep_unknown: bool = True,
) -> DataFrame:
    """Return the rows rejected by ``filter_valid_alerts``, with their ``dq_reasons``.

    With ``keep_unknown=False``, a row is returned only if a rule evaluates to false rather than null. Rows
    that fail only because of a null severity or triage time are then in neither the valid nor the invalid set.
    """
    is_rejected = (
        violates_any(*rules.values())
        if keep_unknown
        else ~satisfies_all(*rules.values())
    )
    return evaluate_quality(alerts.filter(is_rejected), rules)


def check_schema(headers: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Compare each file's ``header``, an array of column names, with the expected columns.

    Returns one row per ``file_name`` and column, with its finding (present, missing or unexpected) and its
    1-based position in the header. Column order does not affect the findings.
    """
    column_name = F.explode(F.array_union(F.lit(list(expected_cols)), "header")).alias(
        "column_name"
    )
    position = F.expr("int(nullif(array_position(header, column_name), 0))")
    finding = (
        F.when(position.isNull(), "missing")
        .when(F.col("column_name").isin(*expected_cols), "present")
        .otherwise("unexpected")
    )
    return headers.select("file_name", "header", column_name).select(
        "file_name",
        "column_name",
        finding.alias("finding"),
        position.alias("header_position"),
    )


def check_export_schemas(headers_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``check_schema`` for each kind of raw export and union the results, with ``extract_kind`` first."""
    return union_sources(
        *(
            check_schema(headers, RAW_EXPORT_SCHEMAS[kind].names).select(
                F.lit(kind).alias("extract_kind"), "*"
            )
            for kind, headers in headers_by_kind.items()
        )
    )
