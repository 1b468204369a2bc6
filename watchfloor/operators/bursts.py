"""Detect bursts that daily source totals mask: hourly spikes and rules firing on many new assets.

Both are scored against the preceding days and against the same weekday in preceding weeks, so weekly
seasonality is not flagged. From a series' first date onward, missing days count as 0 without needing a row.
The variance is floored at the Poisson noise level; otherwise a second alert in a quiet hour would be flagged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.operators.series import exceeds_threshold
from watchfloor.operators.summaries import count_daily_alerts
from watchfloor.policy import DEFAULT_DETECTOR, DetectorConfig

# Hourly detection runs 24 times as many tests as daily detection, so it uses a higher threshold.
HOURLY_DETECTOR = DetectorConfig(z_threshold=5.0)

BASELINE_WEEKS = 4


def detect_hourly_volume_spikes(
    alerts: DataFrame, detector: DetectorConfig = HOURLY_DETECTOR
) -> DataFrame:
    """Return the hours in which a source's volume spiked relative to the same hour in preceding days and weeks."""
    series_keys = ["source_system", "alert_hour"]
    hourly_counts = count_daily_alerts(
        alerts.filter("source_system IS NOT NULL"), *series_keys
    )
    spikes = _detect_bursts(
        hourly_counts, ["source_system"], series_keys, "alert_count", detector
    )
    return spikes.select(
        "source_system",
        "alert_date",
        "alert_hour",
        "alert_count",
        "baseline_mean",
        "z_score",
    )


def detect_rule_outbreaks(
    alerts: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the days on which a rule fired on unusually many assets for the first time.

    This ignores alert storms on a single asset but detects activity spreading across assets, even at low volume.
    """
    rule_keys = ["source_system", "alert_type"]
    first_seen = (
        alerts.dropna(subset=[*rule_keys, "asset_id"])
        .groupBy(*rule_keys, "asset_id")
        .agg(F.min("alert_date").alias("alert_date"))
    )
    new_asset_counts = first_seen.groupBy(*rule_keys, "alert_date").agg(
        F.count("*").alias("new_assets")
    )
    return _detect_bursts(
        new_asset_counts, rule_keys, rule_keys, "new_assets", detector
    ).select(*new_asset_counts.columns, "baseline_mean", "z_score")


def _detect_bursts(
    daily_counts: DataFrame,
    group_keys: Sequence[str],
    series_keys: Sequence[str],
    value_column: str,
    detector: DetectorConfig,
) -> DataFrame:
    """Return rows exceeding both baselines, with the lower z-score. Series start on their ``group_keys`` group's first date."""
    epoch_day = F.unix_date("alert_date")
    count = F.col(value_column).cast("double")

    def score_against_baseline(period_days: int, num_periods: int) -> Column:
        baseline_window = (
            Window.partitionBy(*series_keys, F.pmod(epoch_day, F.lit(period_days)))
            .orderBy(epoch_day)
            .rangeBetween(-period_days * num_periods, -1)
        )
        sample_size = F.least(F.floor(F.col("age") / period_days), F.lit(num_periods))
        total, sum_of_squares = (
            F.coalesce(F.sum(term).over(baseline_window), F.lit(0.0))
            for term in (count, count * count)
        )
        mean = F.try_divide(total, sample_size)
        variance = F.greatest(
            F.try_divide(sum_of_squares - total * mean, sample_size - 1), mean + 1
        )
        return F.when(
            sample_size > 0,
            F.struct(
                ((count - mean) / F.sqrt(variance)).alias("z_score"), mean.alias("mean")
            ),
        )

    with_age = daily_counts.withColumn(
        "age", epoch_day - F.min(epoch_day).over(Window.partitionBy(*group_keys))
    )
    scored = with_age.withColumn(
        "nearer",
        F.least(
            score_against_baseline(1, detector.window),
            score_against_baseline(7, BASELINE_WEEKS),
        ),
    )
    is_burst = (F.col("age") >= detector.min_periods) & exceeds_threshold(
        F.col("nearer.z_score"), detector.z_threshold
    )
    return scored.filter(is_burst).selectExpr(
        *daily_counts.columns, "nearer.mean AS baseline_mean", "nearer.z_score"
    )
