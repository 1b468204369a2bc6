"""Data quality audits of the input feeds: rule violations, duplicate IDs, unmatched keys and late arrivals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.metrics import percent
from watchfloor.operators.joins import (
    lookup_join,
    prefilter,
    salted_join,
    union_sources,
)
from watchfloor.operators.quality import (
    violates_any,
    satisfies_all,
    normalize_severity,
    get_pre_triage_rules,
    filter_valid_alerts,
)
from watchfloor.policy import QUALITY_RULES, UNRESOLVED_STATUSES
from watchfloor.schemas import ALERT_SCHEMA, ASSET_SCHEMA
from watchfloor.sources.scratch import checkpoint, materialize


def build_quality_rule_report(
    alerts: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Count violations of each rule by received date and source. A row counts toward every rule it violates."""
    return alerts.groupBy(
        F.to_date("received_at").alias("received_date"), "source_system"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(satisfies_all(*rules.values())).alias("valid_count"),
        F.count_if(violates_any(*rules.values())).alias("quarantined_count"),
        *(
            F.count_if(violates_any(condition)).alias(f"{reason}_count")
            for reason, condition in rules.items()
        ),
    )


def quarantine_recovery(
    alerts: DataFrame, revisions: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Count rejected rows by source and recovery ``outcome``. Each row gets the first outcome that applies.

    'redelivered' or 'revised': a valid row or revision of the same alert arrived later. IDs can collide, so
    the source and asset must also match. 'repairable': the row is valid after normalizing the case and whitespace
    of its severity. 'awaiting_triage': it is unresolved and only missing its triage time. Otherwise 'lost'.
    """
    # Struct comparison is null-safe for fields, so alerts with a null source or asset can still match.
    alert_key = F.struct("alert_id", "source_system", "asset_id").alias("alert")
    valid_arrivals = union_sources(
        filter_valid_alerts(alerts, rules).select(
            "alert_id", alert_key, F.col("received_at").alias("delivered_at")
        ),
        filter_valid_alerts(revisions, rules).select(
            "alert_id", alert_key, F.col("received_at").alias("revised_at")
        ),
    )
    is_awaiting_triage = F.expr(
        f"time_to_triage_minutes IS NULL AND status IN {UNRESOLVED_STATUSES}"
    )
    fallback_outcome = (
        F.when(satisfies_all(*rules.values()), "repairable")
        .when(
            is_awaiting_triage & satisfies_all(*get_pre_triage_rules(rules).values()),
            "awaiting_triage",
        )
        .otherwise("lost")
    )
    rejected = normalize_severity(alerts.filter(violates_any(*rules.values())))
    rejected = materialize(
        rejected.select(alert_key, "received_at", fallback_outcome.alias("by_itself"))
    )
    latest_arrivals = (
        prefilter(valid_arrivals, rejected.select("alert.alert_id"))
        .groupBy("alert")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max("revised_at").alias("revised_at"),
        )
    )
    outcome = (
        F.when(F.col("delivered_at") > F.col("received_at"), "redelivered")
        .when(F.col("revised_at") > F.col("received_at"), "revised")
        .otherwise(F.col("by_itself"))
    )
    return (
        salted_join(rejected, latest_arrivals, ["alert"])
        .groupBy("alert.source_system", outcome.alias("outcome"))
        .agg(F.count("*").alias("rejected_count"))
    )


def duplicate_alert_audit(alerts: DataFrame) -> DataFrame:
    """Report duplicate alert IDs. Duplicates conflict if they differ in anything other than arrival time.

    IDs are counted first so that full rows are compared only for the few duplicated IDs.
    """
    alerts_with_id = alerts.filter("alert_id IS NOT NULL")
    versions = (
        lookup_join(
            alerts_with_id,
            _find_duplicate_keys(alerts, "alert_id").select("alert_id"),
            ["alert_id"],
            "left_semi",
        )
        .groupBy(*ALERT_SCHEMA.names)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return versions.groupBy("alert_id").agg(
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("version_count"),
        (F.count("*") > 1).alias("is_conflict"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def dimension_coverage(
    alerts: DataFrame, assets: DataFrame, roster: DataFrame
) -> DataFrame:
    """Report asset and analyst keys that are unmatched between the alerts and the dimension tables.

    A key is 'unlisted' if alerts reference it but it is missing from the inventory or roster, and 'unused'
    if no alert references it. Alerts with a null key are grouped under 'missing_key'.
    """
    key_occurrences = union_sources(
        alerts.selectExpr(
            "stack(2, 'asset', asset_id, 'analyst', assigned_analyst) AS (dimension, key_value)",
            "false AS is_listed",
        ),
        assets.selectExpr(
            "'asset' AS dimension", "asset_id AS key_value", "true AS is_listed"
        ).dropna(),
        roster.selectExpr(
            "'analyst' AS dimension", "analyst_id AS key_value", "true AS is_listed"
        ).dropna(),
    )
    key_coverage = key_occurrences.groupBy("dimension", "key_value").agg(
        F.count_if(~F.col("is_listed")).alias("alert_count"),
        F.bool_or("is_listed").alias("is_listed"),
    )
    problem = (
        F.when(F.isnull("key_value"), "missing_key")
        .when(~F.col("is_listed"), "unlisted")
        .when(F.col("alert_count") == 0, "unused")
    )
    return key_coverage.select(
        "dimension", "key_value", problem.alias("problem"), "alert_count"
    ).filter("problem IS NOT NULL")


def late_arrival_report(alerts: DataFrame) -> DataFrame:
    """Count alerts by source and arrival delay in calendar days, with the cumulative percentage received."""
    days_late = F.datediff(
        F.to_date("received_at"), F.to_date("alert_timestamp")
    ).alias("days_late")
    delay_counts = alerts.groupBy("source_system", days_late).agg(
        F.count("*").alias("alert_count")
    )
    source_window = Window.partitionBy("source_system")
    cumulative_pct = percent(
        F.sum("alert_count").over(source_window.orderBy("days_late")),
        F.sum("alert_count").over(source_window),
    )
    return delay_counts.withColumn("arrived_pct", cumulative_pct)


def with_key_count(df: DataFrame, key: str) -> DataFrame:
    """Add ``key_count``, the number of rows with the same ``key``, or null if the key is null.

    Only duplicate keys are joined back, which avoids a second shuffle when the table has few duplicates.
    """
    key_count = F.when(F.isnotnull(key), F.coalesce("repeats", F.lit(1)))
    joined = lookup_join(df, _find_duplicate_keys(df, key), [key])
    return joined.select(*df.columns, key_count.alias("key_count"))


def inventory_export_diff(exported_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Reconcile a CSV export with the inventory and return the assets that would load differently.

    ``problem`` is 'not_exported', 'not_listed', 'differs' (see ``differing_columns``) or 'repeated'.
    Records with a null ID form one 'not_listed' row. Empty strings are treated as null, as CSV does not preserve them.
    """
    attribute_columns = [name for name in ASSET_SCHEMA.names if name != "asset_id"]
    inventory = assets.select("asset_id", F.struct(*attribute_columns).alias("listed"))
    diff_exprs = [
        f"if(bool_or(count > 0 AND listed IS NOT NULL AND NOT {name} <=> nullif(listed.{name}, '')), '{name}', NULL)"
        for name in attribute_columns
    ]
    comparison = (
        exported_assets.groupBy(*ASSET_SCHEMA.names)
        .count()
        .join(inventory, "asset_id", "full")
        .groupBy("asset_id")
        .agg(
            F.expr("coalesce(sum(count), 0) AS record_count"),
            F.expr(
                f"array_compact(array({', '.join(diff_exprs)})) AS differing_columns"
            ),
            F.expr("bool_or(listed IS NOT NULL) AS is_listed"),
        )
    )
    problem = (
        F.when(F.col("record_count") == 0, "not_exported")
        .when(~F.col("is_listed"), "not_listed")
        .when(F.size("differing_columns") > 0, "differs")
        .when(F.col("record_count") > 1, "repeated")
    )
    findings = comparison.select(
        "asset_id", problem.alias("problem"), "record_count", "differing_columns"
    )
    return findings.filter("problem IS NOT NULL")


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    key_counts = df.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("repeats"))
    return checkpoint(key_counts.filter("repeats > 1"))
