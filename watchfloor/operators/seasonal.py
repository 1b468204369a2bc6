"""Seasonal Hybrid ESD test for daily volume spikes, robust to weekly seasonality and multiple outliers.

Applies Rosner's generalized extreme Studentized deviate test (Technometrics, 1983) to seasonal
residuals, using the median and median absolute deviation (MAD) instead of the mean and standard
deviation (Hochenbaum, Vallis and Kejariwal, 2017).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.statistics import median_of_sorted, student_t_tail
from watchfloor.operators.anomalies import filter_known_sources
from watchfloor.operators.series import fill_missing_dates

# Scale factor that makes the MAD an estimator of the standard deviation for normally distributed data.
_MAD_TO_STD = 1.4826


def detect_seasonal_esd_anomalies(
    daily_counts: DataFrame, alpha: float = 0.05, days_per_spike: int = 10
) -> DataFrame:
    """Detect daily spikes per source at significance level ``alpha``, at most one per ``days_per_spike`` days.

    Each step tests the largest residual against the remaining sample, then removes it. All days removed
    up to and including the last significant step are spikes. The test stops at the first step with zero MAD.
    """
    steps = _compute_esd_steps(_compute_weekday_residuals(daily_counts), days_per_spike)
    source_window = Window.partitionBy("source_system")
    is_running = F.min("deviation").over(source_window.orderBy("removal_step")) > 0
    statistic = F.try_divide(
        F.col("residual") - F.col("center"), F.col("deviation") * _MAD_TO_STD
    )
    scored_steps = steps.withColumns(
        {"is_running": is_running, "test_statistic": statistic}
    ).filter("is_running")
    is_significant = _is_significant(
        F.col("test_statistic"), F.col("sample_size"), alpha
    )
    last_significant_step = F.max(F.when(is_significant, F.col("removal_step"))).over(
        source_window
    )
    return (
        scored_steps.withColumn("last_significant", last_significant_step)
        .filter("removal_step <= last_significant")
        .select(
            "source_system",
            "alert_date",
            "alert_count",
            "residual",
            "removal_step",
            "test_statistic",
        )
    )


def _compute_weekday_residuals(daily_counts: DataFrame) -> DataFrame:
    filled_counts = fill_missing_dates(
        filter_known_sources(daily_counts), ["source_system"], ["alert_count"]
    )
    weekday_median = F.median("alert_count").over(
        Window.partitionBy("source_system", F.weekday("alert_date"))
    )
    return filled_counts.withColumn("residual", F.col("alert_count") - weekday_median)


def _compute_esd_steps(residuals: DataFrame, days_per_spike: int) -> DataFrame:
    """Return one row per ESD step with the sample size, median and MAD of the remaining residuals.

    The removal order is known in advance, so no iteration is needed: step i uses the sorted
    residuals from position i onward. Each source's array has one element per calendar day.
    """
    day_struct = F.struct(
        (-F.col("residual")).alias("largest_first"),
        "alert_date",
        "alert_count",
        "residual",
    )
    series = residuals.groupBy("source_system").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days"),
        F.expr("count_if(residual = 0) AS usual_days"),
    )
    # Skip mostly-zero series (e.g. from a single very old timestamp), which would stop at the first step anyway.
    candidates = series.filter("usual_days * 2 <= size(days)").selectExpr(
        "source_system",
        "days.residual AS residuals",
        f"posexplode(slice(days, 1, int(size(days) div {days_per_spike:d}))) AS (removed_before, day)",
    )
    steps = candidates.selectExpr(
        "source_system",
        "day.*",
        "removed_before + 1 AS removal_step",
        "slice(residuals, removed_before + 1, size(residuals)) AS remaining",
    )
    abs_deviations = F.sort_array(
        F.transform("remaining", lambda residual: F.abs(residual - F.col("center")))
    )
    return (
        steps.withColumns(
            {
                "sample_size": F.size("remaining"),
                "center": median_of_sorted(F.col("remaining")),
            }
        )
        .withColumn("distances", abs_deviations)
        .withColumn("deviation", median_of_sorted(F.col("distances")))
        .drop("remaining", "distances")
    )


def _is_significant(statistic: Column, sample_size: Column, alpha: float) -> Column:
    """Check whether a statistic exceeds the critical value (m - 1) t / sqrt(m (m - 2 + t^2)) for sample size m.

    Solves for t and compares its tail probability with alpha / m, which avoids the need for a
    quantile function. A statistic beyond the formula's range is significant at any level.
    """
    degrees_of_freedom = sample_size - 2
    ratio = statistic * F.sqrt(sample_size) / (sample_size - 1)
    t = ratio * F.sqrt(F.try_divide(degrees_of_freedom, 1 - ratio * ratio))
    return (ratio >= 1) | (student_t_tail(t, degrees_of_freedom) < alpha / sample_size)
