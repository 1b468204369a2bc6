"""Rolling statistics over daily time series.

A series has one row per ``alert_date`` for each combination of its keys. Inputs are pre-aggregated,
so a window holds at most one row per calendar day regardless of a key's alert volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchfloor.policy import DEFAULT_DETECTOR, DetectorConfig

# Small counts can put a score exactly on the threshold. Floating-point error must not cause it to be flagged.
TOLERANCE = 1e-9


def trailing_window(
    keys: Sequence[str], num_rows: int, include_current: bool = True
) -> WindowSpec:
    """Return a window over the last ``num_rows`` rows by date, ending at the current or the preceding row."""
    frame_end = 0 if include_current else -1
    return (
        Window.partitionBy(*keys)
        .orderBy("alert_date")
        .rowsBetween(frame_end - num_rows + 1, frame_end)
    )


def rolling_mean(value_col: str, window: WindowSpec, min_periods: int) -> Column:
    """Return the mean over a window, or null with fewer than ``min_periods`` values."""
    return F.when(
        F.count(value_col).over(window) >= min_periods, F.avg(value_col).over(window)
    )


def rolling_std(value_col: str, window: WindowSpec, min_periods: int) -> Column:
    """Return the sample standard deviation over a window, or null with fewer than ``min_periods`` values."""
    return F.when(
        F.count(value_col).over(window) >= min_periods,
        F.stddev_samp(value_col).over(window),
    )


def add_rolling_z_score(
    series: DataFrame,
    keys: Sequence[str] = (),
    value_col: str = "alert_count",
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Add ``rolling_mean``, ``rolling_std`` and ``z_score``. The score is null with too few values or zero variance."""
    window = trailing_window(keys, detector.window)
    baseline_cols = {
        "rolling_mean": rolling_mean(value_col, window, detector.min_periods),
        "rolling_std": rolling_std(value_col, window, detector.min_periods),
    }
    deviation = F.col(value_col) - F.col("rolling_mean")
    return series.withColumns(baseline_cols).withColumn(
        "z_score", F.try_divide(deviation, "rolling_std")
    )


def add_preceding_baseline(
    series: DataFrame, keys: Sequence[str], detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Add ``baseline_mean`` and ``baseline_std`` of ``alert_count`` over a trailing window excluding the current row."""
    preceding_window = trailing_window(keys, detector.window, include_current=False)
    return series.withColumns(
        {
            "baseline_mean": rolling_mean(
                "alert_count", preceding_window, detector.min_periods
            ),
            "baseline_std": rolling_std(
                "alert_count", preceding_window, detector.min_periods
            ),
        }
    )


def exceeds_threshold(score: Column, threshold: Column | float) -> Column:
    """Check whether ``score`` exceeds ``threshold`` by more than ``TOLERANCE``. Returns false if either is null."""
    return F.coalesce(score > threshold + TOLERANCE, F.lit(False))


def flag_anomalies(
    series: DataFrame,
    keys: Sequence[str] = (),
    value_col: str = "alert_count",
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Add the rolling z-score and ``is_anomaly``. The test is one-sided, so drops are never flagged."""
    scored = add_rolling_z_score(series, keys, value_col, detector)
    return scored.withColumn(
        "is_anomaly", exceeds_threshold(F.col("z_score"), detector.z_threshold)
    )


def fill_missing_dates(
    series: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    end_date: Column | str = "alert_date",
    gap_weeks: int | None = None,
) -> DataFrame:
    """Add a row for each missing date after the start of each series, with ``value_cols`` set to zero.

    A series ends on its own last date unless ``end_date`` is later. Gaps longer than ``gap_weeks``
    are shortened by skipping whole weeks at their start. Existing rows are always preserved.
    """
    next_date = F.lead("alert_date").over(
        Window.partitionBy(*keys).orderBy("alert_date")
    )
    date_ranges = series.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), end_date)
    )
    gap_days = "datediff(_until, alert_date)"
    skipped_days = (
        "0"
        if gap_weeks is None
        else f"int(greatest({gap_days} div 7 - {gap_weeks:d}, 0)) * 7"
    )
    exploded = date_ranges.selectExpr(
        "*", f"posexplode(sequence({skipped_days}, {gap_days})) AS (_place, _offset)"
    )
    return exploded.selectExpr(
        *keys,
        "date_add(alert_date, if(_place = 0, 0, _offset)) AS alert_date",
        *(f"if(_place = 0, {value_col}, 0) AS {value_col}" for value_col in value_cols),
    )
