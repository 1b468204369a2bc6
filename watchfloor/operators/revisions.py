"""Alert versioning. Each revision is a full alert record, and a higher ``revision_id`` is newer."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import timestamp_literal
from watchfloor.functions.literals import array_literal
from watchfloor.operators.enrich import add_derived_fields
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.operators.tally import (
    breach_rate,
    false_positive_rate,
    mean_triage_minutes,
    aggregate_alerts,
)
from watchfloor.policy import (
    DEFAULT_POLICY,
    PERIOD_DAYS,
    SEVERITIES,
    UNRESOLVED_STATUSES,
    Policy,
)
from watchfloor.schemas import ALERT_SCHEMA
from watchfloor.sources.scratch import materialize

# Each window partition holds the revisions of one alert whose IDs differ only in this many low-order bits.
_SEGMENT_BITS = 20


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each alert. Partial aggregation deduplicates by ID before the shuffle."""
    payload = F.struct(*(name for name in revisions.columns if name != "alert_id"))
    latest = revisions.groupBy("alert_id").agg(
        F.max_by(payload, "revision_id").alias("newest")
    )
    return latest.select("alert_id", "newest.*")


def build_version_history(alerts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of original alerts and distinct revisions, with ``[valid_from, valid_to)`` intervals.

    Both inputs must be valid. A version is current from its arrival until any newer revision arrives, so one
    already superseded on arrival has an empty interval. Originals have a null ``revision_id`` and are the oldest.
    """
    segment = F.shiftright("revision_id", _SEGMENT_BITS).alias("segment")
    deduplicated = materialize(
        revisions.select(
            *ALERT_SCHEMA.names, "revision_id", "received_at", segment
        ).distinct()
    )
    newer_frame = Window.unboundedPreceding, -1
    segments = deduplicated.groupBy("alert_id", "segment").agg(
        F.min("received_at").alias("first_arrival")
    )
    newer_segment_arrival = F.min("first_arrival").over(
        Window.partitionBy("alert_id")
        .orderBy(F.desc("segment"))
        .rowsBetween(*newer_frame)
    )
    segment_window = (
        Window.partitionBy("alert_id", "segment")
        .orderBy(F.desc("revision_id"))
        .rowsBetween(*newer_frame)
    )
    revised = deduplicated.join(
        segments.withColumn("across", newer_segment_arrival), ["alert_id", "segment"]
    )
    first_revision_times = segments.groupBy("alert_id").agg(
        F.min("first_arrival").alias("outdated_at")
    )
    versions = union_sources(
        revised.withColumn(
            "outdated_at", F.least("across", F.min("received_at").over(segment_window))
        ),
        lookup_join(alerts, first_revision_times, ["alert_id"]),
    )
    return versions.selectExpr(
        *ALERT_SCHEMA.names,
        "revision_id",
        "received_at AS valid_from",
        "if(outdated_at < received_at, received_at, outdated_at) AS valid_to",
        "outdated_at IS NULL AS is_current",
    )


def get_alerts_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return a point-in-time snapshot of the alerts from the output of ``build_version_history``."""
    as_of_ts = timestamp_literal(as_of)
    return history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )


def compute_scorecard_as_of(
    history: DataFrame,
    report_dates: Collection[date],
    policy: Policy = DEFAULT_POLICY,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute unrounded KPIs for the ``days`` before each report date, as of that date's start (``then``) and ``now``.

    The output of ``build_version_history`` is aggregated once by validity interval, rounded up to midnight,
    and only those aggregates are expanded per report date. Snapshots with no alerts produce no row.
    """
    validity_bounds = [
        F.expr(f"date(valid_{bound} - INTERVAL 1 MICROSECOND) + 1 AS midnight_{bound}")
        for bound in ("from", "to")
    ]
    aggregates = aggregate_alerts(
        add_derived_fields(history, policy),
        "alert_date",
        "is_current",
        *validity_bounds,
    )
    with_report_date = aggregates.withColumn(
        "report_date", F.explode(array_literal(sorted(set(report_dates)), "date"))
    )
    was_current = (
        "midnight_from <= report_date AND (is_current OR midnight_to > report_date)"
    )
    snapshots = with_report_date.filter(
        F.datediff("report_date", "alert_date").between(1, days)
    ).withColumn(
        "known",
        F.expr(
            f"explode(array_compact(array(if({was_current}, 'then', NULL), if(is_current, 'now', NULL))))"
        ),
    )
    return aggregate_alerts(snapshots, "report_date", "known").select(
        "report_date",
        "known",
        "alert_count",
        false_positive_rate().alias("false_positive_rate_pct"),
        mean_triage_minutes().alias("avg_triage_minutes"),
        breach_rate().alias("sla_breach_rate_pct"),
    )


def restate_daily_kpis(
    alerts: DataFrame, revisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count daily alerts, false positives and SLA breaches before and after applying the revisions.

    Both inputs must be valid. The latest revision replaces every row with its ``alert_id``, regardless of date.
    """
    required_cols = (
        "alert_id",
        "alert_timestamp",
        "severity",
        "time_to_triage_minutes",
        "false_positive",
    )
    latest = materialize(
        get_latest_revisions(revisions.select(*required_cols, "revision_id"))
    )
    originals = lookup_join(
        alerts.select(*required_cols),
        latest.select("alert_id", "revision_id"),
        ["alert_id"],
    )
    versions = union_sources(
        originals.selectExpr(
            *required_cols, "true AS is_before", "revision_id IS NULL AS is_after"
        ),
        latest.selectExpr(*required_cols, "false AS is_before", "true AS is_after"),
    )
    metric_conditions = {
        "alerts": "true",
        "false_positives": "false_positive",
        "breached": "sla_breached_calc",
    }
    count_exprs = [
        F.expr(f"count_if(is_{snapshot} AND {condition}) AS {name}_{snapshot}")
        for name, condition in metric_conditions.items()
        for snapshot in ("before", "after")
    ]
    return add_derived_fields(versions, policy).groupBy("alert_date").agg(*count_exprs)


def revision_changes(alerts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the changes between each revised alert's original record and latest revision, per source system.

    Both inputs must be valid. ``unknown_count`` counts revised alerts with no original record. Frequent
    changes to severity or false positive status indicate that a source's initial classifications are unreliable.
    """
    compare_cols = (
        "alert_timestamp",
        "severity",
        "assigned_analyst",
        "status",
        "false_positive",
    )
    latest = materialize(
        get_latest_revisions(
            revisions.select("alert_id", "revision_id", "source_system", *compare_cols)
        )
    )
    originals = (
        lookup_join(alerts, latest.select("alert_id"), ["alert_id"], "left_semi")
        .groupBy("alert_id")
        .agg(F.min(F.struct("received_at", *compare_cols)).alias("was"))
    )
    severity_delta = f"array_position(array{SEVERITIES}, was.severity) - array_position(array{SEVERITIES}, severity)"
    change_conditions = {
        "closed_count": f"was.status IN {UNRESOLVED_STATUSES} AND status = 'Closed'",
        "reassigned_count": "was.assigned_analyst IS DISTINCT FROM assigned_analyst",
        "escalated_count": f"{severity_delta} > 0",
        "downgraded_count": f"{severity_delta} < 0",
        "overturned_count": "was.false_positive != false_positive",
        "redated_count": "was.alert_timestamp != alert_timestamp",
    }
    return (
        latest.join(originals, "alert_id", "left")
        .groupBy("source_system")
        .agg(
            F.count("*").alias("revised_count"),
            F.count_if(F.isnull("was")).alias("unknown_count"),
            *(
                F.expr(f"count_if(was IS NOT NULL AND {condition}) AS {name}")
                for name, condition in change_conditions.items()
            ),
        )
    )
