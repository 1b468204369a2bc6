"""Tests for triage percentiles, backlog, survival curves and SLA breach attribution against known results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import (
    NOON,
    make_alert,
    make_assessed_alerts,
    make_df,
    roster,
    values,
)
from watchfloor.operators.attribution import (
    compute_analyst_case_mix,
    decompose_breach_rate_change,
)
from watchfloor.operators.enrich import join_roster
from watchfloor.operators.percentiles import triage_percentiles
from watchfloor.operators.sla import (
    compute_hourly_triage_backlog,
    estimate_triage_survival,
)

HOUR = timedelta(hours=1)


def make_alert_batch(size, breach_count, **changes):
    return [
        make_alert(time_to_triage_minutes=500.0 if i < breach_count else 5.0, **changes)
        for i in range(size)
    ]


def test_exact_percentiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(5)
    samples = {
        "single": [7.5],
        "pair": [0.0, 1e300],
        "equal": [3.0] * 50,
        "neighbouring_floats": 100 + np.arange(999) * np.spacing(100.0),
        "nested_clusters": 100 + 10.0 ** -rng.integers(0, 13, 1000) * rng.random(1000),
        "tiny": rng.random(500) * 1e-200,
        None: np.concatenate([rng.gamma(2, 600, 2000), np.zeros(1000)]),
    }
    rows = (
        make_alert(status=name, time_to_triage_minutes=minutes)
        for name, sample in samples.items()
        for minutes in sample
    )
    percentile_rows = triage_percentiles(
        make_df(spark, "alerts", rows), ["status"]
    ).collect()
    result = {name: stats for name, *stats in percentile_rows}
    for name, sample in samples.items():
        expected = [len(sample), *np.percentile(sample, [50, 90, 99, 100])]
        assert result[name] == pytest.approx(expected, rel=1e-14, abs=0), name


def test_exact_percentiles_terminate_on_non_finite_values(spark):
    rows = (
        make_alert(time_to_triage_minutes=minutes)
        for minutes in (0.0, 1.0, 2.0, math.inf, math.nan)
    )
    result = triage_percentiles(make_df(spark, "alerts", rows), ["severity"])
    assert values(result, "p50_minutes", "max_minutes") == [(2.0, math.inf)]


@pytest.mark.parametrize(
    ("fired", "triage_minutes", "waiting", "overdue"),
    [
        (NOON, 0.0, [0, 0, 0, 0], [0, 0, 0, 0]),
        (NOON, 180.0, [1, 1, 1, 0], [0, 0, 0, 0]),
        (NOON, 180.008, [1, 1, 1, 0], [0, 0, 0, 0]),
        (NOON, 180.009, [1, 1, 1, 1], [0, 0, 0, 1]),
        (NOON + timedelta(microseconds=1), 60.0, [0, 1, 0, 0], [0, 0, 0, 0]),
        (NOON - timedelta(microseconds=1), 121.0, [1, 1, 1, 0], [0, 0, 1, 0]),
        (NOON - 10_000 * HOUR, 1e300, [1, 1, 1, 1], [1, 1, 1, 1]),
    ],
)
def test_backlog_boundaries(spark, fired, triage_minutes, waiting, overdue):
    alerts_df = make_assessed_alerts(
        spark,
        [make_alert(alert_timestamp=fired, time_to_triage_minutes=triage_minutes)],
    )
    backlog_df = (
        compute_hourly_triage_backlog(alerts_df, NOON, NOON + 3 * HOUR)
        .filter("severity = 'High'")
        .orderBy("as_of")
    )
    assert values(backlog_df, "waiting_count", "overdue_count") == list(
        zip(waiting, overdue, strict=True)
    )


def test_survival_censors_untriaged_alerts_at_current_age(spark):
    untriaged_fields = {"status": "Open", "time_to_triage_minutes": None}
    alerts = [
        make_alert(time_to_triage_minutes=10.0),
        make_alert(alert_timestamp=NOON + 4 * HOUR, **untriaged_fields),
        make_alert(time_to_triage_minutes=130.0),
        make_alert(time_to_triage_minutes=9000.0),
        make_alert(time_to_triage_minutes=None),
    ]
    survival_df = estimate_triage_survival(
        make_df(spark, "alerts", alerts), NOON + 5 * HOUR
    ).orderBy("hours_waited")
    assert values(survival_df, "hours_waited", "reached_count", "triaged_pct") == [
        (0, 4, 25.0),
        (1, 3, 25.0),
        (2, 2, 62.5),
        (5, 1, 62.5),
    ]


def test_recent_untriaged_alerts_do_not_dilute_hourly_triage_rate(spark):
    recent_alert = make_alert(
        alert_timestamp=NOON + HOUR - timedelta(minutes=1),
        status="Open",
        time_to_triage_minutes=None,
    )
    alerts_df = make_df(
        spark,
        "alerts",
        [make_alert(time_to_triage_minutes=30.0)] * 10 + [recent_alert] * 90,
    )
    survival_df = estimate_triage_survival(alerts_df, NOON + HOUR)
    assert values(
        survival_df, "reached_count", "still_waiting_count", "triaged_pct"
    ) == [(100, 90, 100.0)]


def test_analyst_breach_ratio_adjusts_for_case_mix(spark):
    mostly_hard = make_alert_batch(20, 10, source_system="hard") + make_alert_batch(
        10, 1
    )
    mostly_easy = make_alert_batch(
        2, 1, source_system="hard", assigned_analyst="bo"
    ) + make_alert_batch(50, 5, assigned_analyst="bo")
    alerts_df = join_roster(
        make_assessed_alerts(spark, mostly_hard + mostly_easy), roster(spark)
    )
    assert values(compute_analyst_case_mix(alerts_df), "breach_ratio") == pytest.approx(
        [1, 1]
    )


def test_pure_mix_shift_has_zero_rate_effect(spark):
    second_week_fields = {"alert_timestamp": NOON + timedelta(weeks=1)}
    first_week = make_alert_batch(10, 5, source_system="hard") + make_alert_batch(30, 3)
    second_week = make_alert_batch(
        30, 15, source_system="hard", **second_week_fields
    ) + make_alert_batch(10, 1, **second_week_fields)
    effects_df = decompose_breach_rate_change(
        make_assessed_alerts(spark, first_week + second_week)
    )
    assert (
        values(effects_df, "mix_effect_pts", "rate_effect_pts", "overall_change_pts")
        == [(10.0, 0.0, 20.0)] * 2
    )


def test_effects_sum_to_overall_change_when_sources_are_added_or_removed(spark):
    second_week_fields = {"alert_timestamp": NOON + timedelta(weeks=1)}
    first_week = make_alert_batch(7, 6, source_system="old") + make_alert_batch(9, 2)
    second_week = make_alert_batch(5, 2, **second_week_fields) + make_alert_batch(
        3, 0, source_system=None, **second_week_fields
    )
    effects = decompose_breach_rate_change(
        make_assessed_alerts(spark, first_week + second_week)
    ).collect()
    assert [row.overall_change_pts for row in effects] == [-25.0] * 3
    assert sum(
        row.mix_effect_pts + row.rate_effect_pts for row in effects
    ) == pytest.approx(-25)
