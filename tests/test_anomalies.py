"""Tests for the anomaly detectors against worked examples and Python reference implementations."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta
from functools import cache
from statistics import mean, median, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY, make_daily_volumes, make_df, collect_rows, values
from tests.compare import assert_same_rows
from watchfloor.functions.statistics import student_t_tail
from watchfloor.operators.anomalies import (
    source_volume_anomalies,
    detect_source_volume_drops,
    detect_anomalies_iteratively,
)
from watchfloor.operators.backtest import backtest_detector, inject_spikes
from watchfloor.operators.enrich import add_derived_fields
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.operators.seasonal import detect_seasonal_esd_anomalies
from watchfloor.operators.summaries import daily_volume_by_source
from watchfloor.plans import anomalies as queries
from watchfloor.plans import inputs
from watchfloor.sources.landing import read_landing

# Each case holds the daily counts and the expected z-score and anomaly flag for the last day.
WORKED_EXAMPLES = {
    "warm_up": ([10, 10, 10, 100], None, False),
    "first_scored_day": ([1, 2, 3, 4, 5], 1.264911, False),
    "ten_days_cannot_flag": ([10] * 9 + [100], 2.846050, False),
    "earliest_flag": ([10] * 10 + [100], 3.015113, True),
    "any_rise_over_a_flat_past": ([10] * 13 + [11], 3.474396, True),
    "gaps_stretch_the_window": ([10, 0, 0] * 13 + [100], 3.474396, True),
    "one_spike_masks_the_next": ([10] * 13 + [100, 100], 2.360387, False),
    "dip": ([100] * 13 + [10], -3.474396, False),
    "flat": ([5] * 14, None, False),
    "huge_counts": ([10**12] * 13 + [2 * 10**12], 3.474396, True),
}


def test_worked_examples(spark):
    volumes_df = make_daily_volumes(
        spark, **{name: series for name, (series, _, _) in WORKED_EXAMPLES.items()}
    )
    latest_by_source = {
        row.source_system: row
        for row in source_volume_anomalies(volumes_df).orderBy("alert_date").collect()
    }
    for name, (_, z_score, is_anomaly) in WORKED_EXAMPLES.items():
        assert (latest_by_source[name].z_score, latest_by_source[name].is_anomaly) == (
            pytest.approx(z_score),
            is_anomaly,
        ), name


def test_retired_source_is_flagged_silent_through_global_max_date(spark):
    drops_df = detect_source_volume_drops(
        make_daily_volumes(spark, retired=[9] * 6, steady=[9] * 8)
    ).filter("source_system = 'retired'")
    assert values(drops_df.orderBy("alert_date"), "is_drop", "is_silent")[5:] == [
        (False, False),
        (True, True),
        (False, True),
    ]


def test_large_injected_spike_has_contiguous_alert_ids(spark):
    spike = {
        "spike_id": 1,
        "alert_date": MONDAY,
        "source_system": "IDS",
        "n_extra": 250_001,
    }
    injected_df = inject_spikes(
        make_df(spark, "alerts"), make_df(spark, "spike_plan", [spike])
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT alert_id)",
        "max(int(substr(alert_id, 7)))",
        "max(date(alert_timestamp))",
    )
    assert tuple(injected_df.selectExpr(*agg_exprs).first()) == (
        250_001,
        250_001,
        250_001,
        MONDAY,
    )


def test_backtest_matches_row_level_spike_injection(spark, odd_dir):
    spike_plan_df = read_landing(spark, odd_dir, "spike_plan")
    injected_df = add_derived_fields(
        filter_valid_alerts(
            inject_spikes(read_landing(spark, odd_dir, "alerts"), spike_plan_df)
        )
    )
    backtest_df = backtest_detector(
        inputs.load_daily_counts(spark, odd_dir), spike_plan_df
    )
    scored_df = source_volume_anomalies(daily_volume_by_source(injected_df))
    columns = ["alert_date", "source_system", "alert_count", "z_score"]
    assert_same_rows(
        collect_rows(backtest_df.select(columns)),
        collect_rows(scored_df.join(backtest_df, columns[:2], "semi")[columns]),
    )


@pytest.fixture(scope="module")
def stormy_volumes(spark):
    """Build daily volumes with consecutive spikes, weekly seasonality, gaps, ties, zero variance and too little history."""
    rng = random.Random(3)
    noisy_series = {
        f"noisy_{num_days}": [
            rng.randint(20, 30)
            * (1 if day % 7 > 4 else 3)
            * rng.choices([0, 1, 2, 9], [2, 40, 2, 1])[0]
            for day in range(num_days)
        ]
        for num_days in (9, 10, 19, 20, 31, 64, 125, 400)
    }
    consecutive_spikes = [10, 11] * 8 + [5000, 900, 200, 60] + [10, 11] * 8
    return make_daily_volumes(
        spark,
        chain=consecutive_spikes,
        flat=[4] * 30,
        single=[7],
        rare=[1, *[0] * 40, 50],
        **noisy_series,
    )


def test_iterative_detection_finds_masked_consecutive_spikes(stormy_volumes):
    anomalies = collect_rows(detect_anomalies_iteratively(stormy_volumes))
    assert max(row["found_in_round"] for row in anomalies) == 4
    assert_same_rows(
        anomalies, _detect_per_tool(stormy_volumes, _reference_iterative_zscore)
    )


def test_seasonal_esd_matches_sequential_reference(stormy_volumes):
    anomalies = collect_rows(detect_seasonal_esd_anomalies(stormy_volumes))
    assert len(anomalies) > 20
    assert_same_rows(anomalies, _detect_per_tool(stormy_volumes, _reference_esd))


def test_iterative_queries_match_reference_implementations(spark, data_dir):
    volumes_df = inputs.load_daily_counts(spark, data_dir)
    assert_same_rows(
        collect_rows(queries.unmask_volume_anomalies(spark, data_dir)),
        _detect_per_tool(volumes_df, _reference_iterative_zscore),
    )
    assert_same_rows(
        collect_rows(queries.seasonal_esd_anomalies(spark, data_dir)),
        _detect_per_tool(volumes_df, _reference_esd),
    )


@pytest.mark.parametrize(
    ("t", "degrees", "tail"),
    [
        (2.919986, 2, 0.05),
        (4.540703, 3, 0.01),
        (4.296806, 9, 0.001),
        (3.373454, 120, 0.0005),
    ],
)
def test_student_t_tail_matches_published_tables(spark, t, degrees, tail):
    assert spark.range(1).select(student_t_tail(F.lit(t), F.lit(degrees))).first()[
        0
    ] == pytest.approx(tail, rel=1e-5)


def _detect_per_tool(volumes_df, detector):
    counts_by_source = defaultdict(dict)
    for row in volumes_df.dropna().orderBy("alert_date").collect():
        counts_by_source[row.source_system][row.alert_date] = row.alert_count
    return [
        {"source_system": source, **anomaly}
        for source, counts in counts_by_source.items()
        for anomaly in detector(counts)
    ]


def _reference_iterative_zscore(counts):
    for iteration in itertools.count(1):
        flagged = {}
        for end, (day, count) in enumerate(counts.items(), start=1):
            window = list(counts.values())[:end][-14:]
            if len(window) >= 5 and count - mean(window) > (3 + 1e-9) * stdev(window):
                flagged[day] = (count - mean(window)) / stdev(window)
        if not flagged:
            return
        for day, z_score in flagged.items():
            yield {
                "alert_date": day,
                "alert_count": counts.pop(day),
                "found_in_round": iteration,
                "z_score": z_score,
            }


def _reference_esd(counts):
    days = [
        min(counts) + timedelta(days=offset)
        for offset in range((max(counts) - min(counts)).days + 1)
    ]
    residuals = {
        day: float(
            counts.get(day, 0)
            - median(
                counts.get(same_weekday, 0) for same_weekday in days[index % 7 :: 7]
            )
        )
        for index, day in enumerate(days)
    }
    candidates, num_anomalies = [], 0
    for step in range(1, len(days) // 10 + 1):
        size, center = len(residuals), median(residuals.values())
        mad = median(abs(residual - center) for residual in residuals.values())
        if mad == 0:
            break
        day = max(residuals, key=residuals.get)
        statistic = (residuals[day] - center) / (1.4826 * mad)
        t = _student_quantile(1 - 0.05 / size, size - 2)
        if statistic > (size - 1) * t / math.sqrt(size * (size - 2 + t * t)):
            num_anomalies = step
        candidate = {
            "alert_date": day,
            "alert_count": counts.get(day, 0),
            "residual": residuals.pop(day),
        }
        candidates.append(
            {**candidate, "removal_step": step, "test_statistic": statistic}
        )
    return candidates[:num_anomalies]


@cache
def _student_quantile(probability, degrees):
    """Compute a Student's t quantile by numerically integrating the density."""
    edges, width = np.linspace(0, 12, 240_001, retstep=True)
    scale = math.exp(
        math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    ) / math.sqrt(degrees * math.pi)
    density = scale * (1 + (edges[1:] - width / 2) ** 2 / degrees) ** (
        -(degrees + 1) / 2
    )
    return float(np.interp(probability, 0.5 + np.cumsum(density) * width, edges[1:]))
