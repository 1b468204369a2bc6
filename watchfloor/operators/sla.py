"""Triage SLA analysis: target simulation, hourly backlog and time-to-triage survival curves."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.clock import (
    minutes_interval,
    seconds_between,
    timestamp_literal,
)
from watchfloor.functions.metrics import percent
from watchfloor.operators.enrich import add_alert_age
from watchfloor.operators.quality import filter_valid_pre_triage
from watchfloor.policy import QUALITY_RULES, SEVERITIES, UNRESOLVED_STATUSES

_SECONDS_PER_HOUR = 3600


def sla_policy_what_if(
    alerts: DataFrame, target_pcts: Sequence[int] = (50, 75, 100, 150, 200)
) -> DataFrame:
    """Compute the breach rate per severity with the current SLA target scaled by each given percentage."""

    def build_scenario(target_pct: int) -> Column:
        scaled_target = F.expr(f"sla_target_minutes * {target_pct:d} / 100")
        return F.struct(
            F.lit(target_pct).alias("target_pct"),
            scaled_target.alias("sla_target_minutes"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("time_to_triage_minutes") > scaled_target).alias(
                "breached_count"
            ),
        )

    scenarios = F.array(
        *(build_scenario(target_pct) for target_pct in target_pcts)
    ).alias("scenarios")
    counts = (
        alerts.groupBy("severity", "sla_target_minutes")
        .agg(scenarios)
        .select("severity", F.inline("scenarios"))
    )
    return counts.withColumn(
        "sla_breach_rate_pct", percent("breached_count", "alert_count")
    )


def compute_hourly_triage_backlog(
    alerts: DataFrame, start: date, end: date
) -> DataFrame:
    """Count alerts awaiting triage, and those overdue, per severity and hour from ``start`` through ``end``.

    To avoid exploding alerts into one row per hour waited, each alert emits +1 at the first hourly snapshot
    that includes it and -1 at the first that no longer does. The backlog is the running sum of these deltas.
    """
    last_hour = (end - start) // timedelta(hours=1)
    offset_seconds = seconds_between(timestamp_literal(start), F.col("alert_timestamp"))
    wait_intervals = alerts.withColumn("fired", offset_seconds).selectExpr(
        "severity",
        f"ceil(fired / {_SECONDS_PER_HOUR}) AS first_waiting",
        f"floor((fired + sla_target_minutes * 60) / {_SECONDS_PER_HOUR}) + 1 AS first_overdue",
        f"ceil((fired + floor(time_to_triage_minutes * 60 + 0.5)) / {_SECONDS_PER_HOUR}) AS first_done",
    )
    deltas = wait_intervals.selectExpr(
        "severity",
        """stack(3,
            first_waiting, 1, 0,
            least(first_overdue, first_done), 0, 1,
            first_done, -1, -1
        ) AS (hour, waiting, overdue)""",
    )
    hour_spine = alerts.sparkSession.range(last_hour + 1).selectExpr(
        f"explode(array{SEVERITIES}) AS severity",
        "id AS hour",
        "0 AS waiting",
        "0 AS overdue",
    )
    hourly_deltas = (
        deltas.filter(F.col("hour") <= last_hour)
        .unionByName(hour_spine)
        .groupBy("severity", F.greatest("hour", F.lit(0)).cast("int").alias("hour"))
        .agg(F.sum("waiting").alias("waiting"), F.sum("overdue").alias("overdue"))
    )
    cumulative_window = Window.partitionBy("severity").orderBy("hour")
    return hourly_deltas.select(
        (timestamp_literal(start) + minutes_interval(F.col("hour") * 60)).alias(
            "as_of"
        ),
        "severity",
        F.sum("waiting").over(cumulative_window).alias("waiting_count"),
        F.sum("overdue").over(cumulative_window).alias("overdue_count"),
    )


def estimate_triage_survival(
    alerts: DataFrame, as_of: date, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the percentage triaged by the end of each hour waited, per severity.

    The KPIs cover only triaged alerts, which biases them optimistically. This function takes unvalidated
    alerts and includes those still waiting at ``as_of``, right-censored at their age in minutes. Hours
    with no triaged or censored alerts are omitted.
    """
    is_eligible = f"time_to_triage_minutes >= 0 OR time_to_triage_minutes IS NULL AND status IN {UNRESOLVED_STATUSES}"
    cohort = (
        filter_valid_pre_triage(alerts, rules)
        .filter(is_eligible)
        .filter(F.col("alert_timestamp") <= timestamp_literal(as_of))
    )
    is_triaged = F.expr("(time_to_triage_minutes <= alert_age_minutes) IS TRUE")
    counts_by_minute = (
        add_alert_age(cohort, as_of)
        .groupBy(
            "severity",
            F.expr("floor(least(time_to_triage_minutes, alert_age_minutes)) AS minute"),
        )
        .agg(
            F.count_if(is_triaged).alias("triaged"),
            F.count_if(~is_triaged).alias("still_waiting"),
        )
    )
    severity_window = Window.partitionBy("severity")
    at_risk_count = F.sum(F.expr("triaged + still_waiting")).over(
        severity_window.orderBy(F.desc("minute"))
    )
    survival_prob = F.product(F.expr("1 - triaged / reached")).over(
        severity_window.orderBy("minute")
    )
    survival_curve = counts_by_minute.withColumn("reached", at_risk_count).withColumn(
        "untriaged", survival_prob
    )
    return survival_curve.groupBy(
        "severity", F.expr("int(minute div 60) AS hours_waited")
    ).agg(
        F.sum("triaged").alias("triaged_count"),
        F.sum("still_waiting").alias("still_waiting_count"),
        F.max("reached").alias("reached_count"),
        ((1 - F.min("untriaged")) * 100).alias("triaged_pct"),
    )
