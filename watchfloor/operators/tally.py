"""Additive measures (counts and sums) from which every KPI is derived.

Unlike rates and means, these measures can be re-aggregated, so alerts are aggregated once and the much
smaller result is rolled up, joined or windowed. ``aggregate_alerts`` and every report built on it
accept either alert rows or an existing aggregate at a finer grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.metrics import percent
from watchfloor.policy import HIGH_SEVERITIES
from watchfloor.sources.scratch import checkpoint

# Maps each measure column to its aggregate expression over valid alerts with the SLA breach flag.
MEASURES = {
    "alert_count": "count(*)",
    "judged_count": "count(false_positive)",
    "false_positive_count": "count_if(false_positive)",
    "high_severity_count": f"count_if(severity IN {HIGH_SEVERITIES})",
    "breached_count": "count_if(sla_breached_calc)",
    "triage_minutes": "sum(time_to_triage_minutes)",
}


def aggregate_alerts(alerts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the measures by the given keys. Null keys form their own group."""
    return alerts.groupBy(*keys).agg(*_measure_columns(alerts))


def aggregate_by_grains(alerts: DataFrame, *grains: Sequence[str]) -> list[DataFrame]:
    """Return one checkpointed aggregate per grain, computed in a single pass. Grains must be distinct."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    grouped = alerts.groupingSets([list(grain) for grain in grains], *keys)
    aggregates = checkpoint(
        grouped.agg(F.grouping_id().alias("_grain"), *_measure_columns(alerts))
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    return [
        aggregates.filter(f"_grain = {get_grouping_id(grain)}").select(
            *grain, *MEASURES
        )
        for grain in grains
    ]


def aggregate_cube(alerts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the measures for every subset of the keys, pre-aggregating so the cube never expands alert rows.

    ``rolled_up`` is a bitmask with one bit per key (the last key is least significant), set when that
    key is rolled up. It distinguishes subtotals from groups with a null key.
    """
    pre_aggregated = aggregate_alerts(alerts, *keys)
    return pre_aggregated.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *_measure_columns(pre_aggregated),
    )


def false_positive_rate() -> Column:
    """Return the percentage of false positives among alerts with a verdict, from aggregated measures."""
    return percent("false_positive_count", "judged_count")


def breach_rate() -> Column:
    """Return the percentage of alerts that breached their SLA, from aggregated measures."""
    return percent("breached_count", "alert_count")


def high_severity_rate() -> Column:
    """Return the percentage of Critical or High alerts, from aggregated measures."""
    return percent("high_severity_count", "alert_count")


def mean_triage_minutes() -> Column:
    """Return the mean time to triage in minutes, from aggregated measures."""
    return F.try_divide("triage_minutes", "alert_count")


def _measure_columns(alerts: DataFrame) -> list[Column]:
    if MEASURES.keys() <= set(alerts.columns):
        return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES]
    return [F.expr(f"{agg_expr} AS {name}") for name, agg_expr in MEASURES.items()]
