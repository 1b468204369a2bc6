"""Daily alert volume forecasts per source system: the recent weekly level times each weekday's share."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.operators.anomalies import filter_known_sources
from watchfloor.operators.series import fill_missing_dates

BASELINE_DAYS = 28

_LEVEL_HALF_LIFE_DAYS = 10

# Cap gap filling so one outlier date cannot generate centuries of rows. Empty days over a year old have weight < 1e-10.
_MAX_GAP_WEEKS = 52

# Prior weight, in alerts, for shrinking a source's weekday shares towards the pooled shares of all sources.
_POOLED_SHARE_WEIGHT = 50


def forecast_volume(
    daily_counts: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Compute ``forecast_count`` for ``horizon_days`` days from ``start_date``, for each source with earlier alerts.

    Only dates before ``start_date`` are used for fitting. For evaluation, each row also includes
    ``actual_count`` from ``daily_counts`` and ``baseline_count``, the mean of the last ``BASELINE_DAYS`` days.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    series = filter_known_sources(daily_counts).filter(F.col("alert_date") <= end_date)
    days = fill_missing_dates(
        series, ["source_system"], ["alert_count"], F.lit(end_date), _MAX_GAP_WEEKS
    ).withColumns(
        {
            "age": F.datediff(F.lit(start_date), "alert_date"),
            "weekday": F.weekday("alert_date"),
        }
    )
    source_window = Window.partitionBy("source_system")
    with_seasonality = days.transform(_add_smoothed_count).transform(_add_weekday_share)
    weight = F.when(F.col("age") > 0, F.pow(0.5, F.col("age") / _LEVEL_HALF_LIFE_DAYS))
    weekly_level = F.try_divide(
        F.sum(weight * F.col("calm_count")).over(source_window),
        F.sum(weight * F.col("weekday_share")).over(source_window),
    )
    recent_count = F.when(
        F.col("age").between(1, BASELINE_DAYS), F.col("alert_count")
    ).otherwise(0)
    forecast_columns = {
        "baseline_count": F.sum(recent_count).over(source_window) / BASELINE_DAYS,
        "forecast_count": F.coalesce(weekly_level * F.col("weekday_share"), F.lit(0.0)),
        "has_history": F.max("age").over(source_window) > 0,
    }
    return (
        with_seasonality.withColumns(forecast_columns)
        .filter("has_history AND age <= 0")
        .selectExpr(
            "source_system",
            "alert_date",
            "alert_count AS actual_count",
            "baseline_count",
            "forecast_count",
        )
    )


def _add_smoothed_count(days: DataFrame) -> DataFrame:
    """Add ``calm_count``: the historical count, with outliers (spikes and outages) replaced by a rolling median.

    The median covers the same weekday within two weeks either side, so it tracks lasting level shifts.
    A count is an outlier if it deviates from the median by more than half the median plus Poisson noise.
    """
    with_past_count = days.withColumn(
        "past_count", F.expr("if(age > 0, alert_count, NULL)")
    )
    weekday_window = (
        Window.partitionBy("source_system", "weekday")
        .orderBy("alert_date")
        .rowsBetween(-2, 2)
    )
    rolling_median = F.percentile("past_count", 0.5).over(weekday_window)
    smoothed_count = F.expr(
        "if(abs(past_count - usual) > usual / 2 + 3 * sqrt(usual + 1), usual, past_count)"
    )
    return with_past_count.withColumn("usual", rolling_median).withColumn(
        "calm_count", smoothed_count
    )


def _add_weekday_share(days: DataFrame) -> DataFrame:
    """Add ``weekday_share``: the weekday's fraction of mean weekly volume, shrunk towards the pooled share."""

    def compute_share(*keys: str) -> Column:
        overall_mean = F.avg("calm_count").over(Window.partitionBy(*keys))
        return F.try_divide(
            F.avg("calm_count").over(Window.partitionBy(*keys, "weekday")),
            overall_mean * 7,
        )

    source_total = F.sum("calm_count").over(Window.partitionBy("source_system"))
    shrinkage_columns = {
        "own": compute_share("source_system"),
        "trust": source_total / (source_total + _POOLED_SHARE_WEIGHT),
        "pooled": F.coalesce(compute_share(), F.lit(1 / 7)),
    }
    blended_share = F.expr("trust * coalesce(own, pooled) + (1 - trust) * pooled")
    return days.withColumns(shrinkage_columns).withColumn(
        "weekday_share", blended_share
    )
