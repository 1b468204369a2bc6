"""Backtest the spike detector by injecting synthetic spikes and sweeping its parameters.

A spike plan has the columns ``spike_id, alert_date, source_system, n_extra``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.concurrency import repartition_by_keys
from watchfloor.functions.clock import minutes_interval
from watchfloor.operators.anomalies import filter_known_sources
from watchfloor.operators.joins import union_sources
from watchfloor.operators.series import (
    exceeds_threshold,
    flag_anomalies,
    add_rolling_z_score,
)
from watchfloor.policy import DEFAULT_DETECTOR, DetectorConfig
from watchfloor.schemas import ALERT_SCHEMA

_MINUTES_PER_DAY = 24 * 60
_ALERTS_PER_CHUNK = 100_000


def inject_spikes(
    alerts: DataFrame,
    spike_plan: DataFrame,
    severity: str = "Low",
    triage_minutes: float = 1.0,
) -> DataFrame:
    """Append synthetic alerts for each planned spike, flagged ``is_injected`` and one minute apart within its date.

    Generation is deterministic. Spikes are split into chunks so that large ones are generated in parallel.
    """
    chunks = _filter_valid_spikes(spike_plan).selectExpr(
        "*", f"explode(sequence(1L, n_extra, {_ALERTS_PER_CHUNK})) AS first"
    )
    sequence_expr = f"explode(sequence(first, least(first + {_ALERTS_PER_CHUNK - 1}, n_extra))) AS number"
    exploded = repartition_by_keys(chunks, "spike_id", "first").selectExpr(
        "*", sequence_expr
    )
    alert_timestamp = F.col("alert_date").cast("timestamp_ntz") + minutes_interval(
        (F.col("number") % _MINUTES_PER_DAY).cast("int")
    )
    injected_alerts = exploded.select(
        F.concat_ws("-", F.lit("INJ"), "spike_id", "number").alias("alert_id"),
        alert_timestamp.alias("alert_timestamp"),
        "source_system",
        F.lit(severity).alias("severity"),
        F.lit(triage_minutes).alias("time_to_triage_minutes"),
        F.lit(True).alias("is_injected"),
    )
    return union_sources(
        alerts.selectExpr(*ALERT_SCHEMA.names, "false AS is_injected"), injected_alerts
    )


def backtest_detector(
    daily_counts: DataFrame,
    spike_plan: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Report whether each planned date and source is flagged before and after injecting all spikes.

    Spikes are added directly to the daily counts, so no individual alerts are generated.
    """
    spikes = _filter_valid_spikes(spike_plan).select(
        "alert_date", "source_system", "n_extra"
    )
    combined_counts = (
        union_sources(filter_known_sources(daily_counts), spikes)
        .groupBy("alert_date", "source_system")
        .agg(
            F.sum("alert_count").alias("real_count"),
            F.sum("n_extra").alias("injected_count"),
        )
        .selectExpr(
            "*",
            "real_count IS NOT NULL AS is_real",
            "coalesce(real_count, 0) + coalesce(injected_count, 0) AS alert_count",
        )
    )
    # Days with only injected alerts must be excluded from the rolling windows of the real series.
    scored_before = flag_anomalies(
        combined_counts, ["source_system", "is_real"], "real_count", detector
    )
    scored_after = flag_anomalies(
        scored_before.withColumnRenamed("is_anomaly", "was_flagged"),
        ["source_system"],
        detector=detector,
    )
    return scored_after.filter("injected_count IS NOT NULL").selectExpr(
        "alert_date",
        "source_system",
        "injected_count",
        "alert_count",
        "z_score",
        "is_anomaly AS is_detected",
        "was_flagged",
    )


def detector_parameter_sweep(
    daily_counts: DataFrame,
    window_sizes: Sequence[int] = (7, 14, 28),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 3.5),
    min_periods: int = DEFAULT_DETECTOR.min_periods,
) -> DataFrame:
    """Count scored and flagged days per source for every combination of window size and threshold."""
    scored = filter_known_sources(daily_counts)
    for window_size in window_sizes:
        scored = add_rolling_z_score(
            scored,
            ["source_system"],
            detector=DetectorConfig(window_size, min_periods=min_periods),
        )
        scored = scored.withColumnRenamed("z_score", f"z_{window_size}")
    stack_args = ", ".join(
        f"{window_size}, z_{window_size}" for window_size in window_sizes
    )
    unpivoted = scored.selectExpr(
        "source_system",
        f"stack({len(window_sizes)}, {stack_args}) AS (window_rows, z_score)",
    )
    score_grid = unpivoted.withColumn(
        "z_threshold", F.explode(F.lit([float(threshold) for threshold in thresholds]))
    )
    return score_grid.groupBy("source_system", "window_rows", "z_threshold").agg(
        F.count("z_score").alias("scored_days"),
        F.count_if(exceeds_threshold(F.col("z_score"), F.col("z_threshold"))).alias(
            "flagged_days"
        ),
    )


def _filter_valid_spikes(spike_plan: DataFrame) -> DataFrame:
    return spike_plan.filter(
        "alert_date IS NOT NULL AND source_system IS NOT NULL AND n_extra > 0"
    )
