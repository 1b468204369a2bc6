"""Test incident grouping, burst detection and rule tuning on inputs with known results."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from tests.builders import NOON, make_alert, make_assessed_alerts, values
from tests.compare import run_sql
from watchfloor.operators.bursts import (
    detect_hourly_volume_spikes,
    detect_rule_outbreaks,
)
from watchfloor.operators.campaigns import detect_alert_campaigns
from watchfloor.operators.components import connected_components
from watchfloor.operators.incidents import asset_incidents, cross_source_correlation
from watchfloor.operators.tuning import (
    find_noisy_asset_rules,
    detect_rule_drift,
    suppression_what_if,
)
from watchfloor.plans import noise
from watchfloor.plans.sql import IS_HIGH_SEVERITY, WITH_ALERTS


def make_alert_after(days=0, minutes=0, microseconds=0, **overrides):
    """Build an alert with a timestamp at the given offset from ``NOON``."""
    return make_alert(
        alert_timestamp=NOON
        + timedelta(days=days, minutes=minutes, microseconds=microseconds),
        **overrides,
    )


def test_incidents_split_only_when_gap_exceeds_thirty_minutes(spark):
    chain = [
        make_alert_after(minutes=30 * step, source_system=None, severity="Low")
        for step in range(100)
    ]
    alerts = [
        *chain,
        make_alert_after(minutes=45),
        make_alert_after(minutes=3000, microseconds=1, severity="Critical"),
    ]
    incidents = asset_incidents(make_assessed_alerts(spark, alerts)).orderBy(
        "started_at"
    )
    assert values(incidents, "alert_count", "source_count", "top_severity") == [
        (101, 1, "High"),
        (1, 1, "Critical"),
    ]


def test_simultaneous_alerts_form_one_incident_with_distinct_source_count(spark):
    sources = ("SIEM", "EDR", None, "EDR")
    alerts = [
        make_alert_after(minutes=minutes, source_system=source)
        for minutes in (0, 30, 90)
        for source in sources
    ]
    incidents = asset_incidents(make_assessed_alerts(spark, alerts)).orderBy(
        "started_at"
    )
    assert values(incidents, "alert_count", "source_count") == [(8, 2), (4, 2)]


@pytest.mark.parametrize("heavy_rows", [1000, 6, 0])
def test_correlation_counts_each_alert_once_with_inclusive_bounds(spark, heavy_rows):
    edr_alerts = [make_alert_after(minutes=40, source_system="EDR")] * 3
    offsets = [(10, -1), (10, 0), (40, 0), (40, 0), (40, 1)]
    siem_alerts = [
        make_alert_after(minutes=minutes, microseconds=micros)
        for minutes, micros in offsets
    ]
    alerts = make_assessed_alerts(
        spark,
        [*siem_alerts, *edr_alerts, make_alert_after(minutes=39, asset_id="db-1")],
    )
    pairs = cross_source_correlation(alerts, heavy_rows=heavy_rows)
    assert sorted(
        values(pairs, "source_system", "followed_count", "source_alerts")
    ) == [("EDR", 3, 3), ("SIEM", 3, 6)]


def test_noisy_asset_rule_threshold_is_inclusive(spark):
    asset_expr = "CASE WHEN id < 100 THEN 'at' WHEN id < 199 THEN 'below' ELSE string(id) END AS asset_id"
    alerts = spark.range(100_000).selectExpr(asset_expr, "'Odd login' AS alert_type")
    assert values(
        find_noisy_asset_rules(alerts), "asset_id", "alert_count", "total_alerts"
    ) == [("at", 100, 100_000)]


def test_spike_is_detected_in_hour_with_zero_baseline(spark):
    baseline = [make_alert_after(days=day) for day in range(8) for _ in range(50)]
    night_alerts = [make_alert_after(days=7, minutes=-540)] * 10 + [
        make_alert_after(days=7, minutes=-480)
    ] * 2
    spikes = detect_hourly_volume_spikes(
        make_assessed_alerts(spark, baseline + night_alerts)
    )
    assert values(spikes, "alert_hour", "alert_count", "baseline_mean") == [
        (3, 10, 0.0)
    ]


def test_outbreak_detection_flags_multi_asset_spread_but_not_single_asset_burst(spark):
    baseline = [make_alert_after(days=day, asset_id=f"pc-{day}") for day in range(30)]
    single_asset_burst = [make_alert_after(days=12, asset_id="pc-0")] * 200
    new_asset_alerts = [
        make_alert_after(days=28, asset_id=f"laptop-{i}") for i in range(9)
    ]
    outbreaks = detect_rule_outbreaks(
        make_assessed_alerts(spark, baseline + single_asset_burst + new_asset_alerts)
    )
    assert values(outbreaks, "alert_date", "new_assets") == [
        (NOON.date() + timedelta(days=28), 10)
    ]


def test_outbreak_is_detected_with_zero_new_asset_baseline(spark):
    baseline = [
        make_alert_after(days=day, asset_id=f"pc-{i}")
        for day in range(60)
        for i in range(3)
    ]
    new_asset_alerts = [
        make_alert_after(days=60, asset_id=f"laptop-{i}") for i in range(5000)
    ]
    outbreaks = detect_rule_outbreaks(
        make_assessed_alerts(
            spark,
            baseline
            + new_asset_alerts
            + [make_alert_after(days=30, asset_id="one more")],
        )
    )
    assert values(outbreaks, "new_assets", "baseline_mean", "z_score") == [
        (5000, 0.0, 5000.0)
    ]


def test_weekly_burst_is_flagged_only_when_volume_grows(spark):
    bursts = [
        make_alert_after(days=7 * week)
        for week, size in enumerate([80, 85, 78, 82, 80, 300])
        for _ in range(size)
    ]
    outlier = make_alert(source_system="EDR", alert_timestamp=datetime.min)
    spikes = detect_hourly_volume_spikes(
        make_assessed_alerts(spark, [*bursts, outlier, make_alert(source_system="EDR")])
    )
    assert values(spikes, "alert_count") == [300]


def test_campaigns_match_brute_force_pairwise_comparison(spark, small_dir):
    eligible_sql = f"{WITH_ALERTS} FROM valid WHERE {IS_HIGH_SEVERITY} AND asset_id IS NOT NULL AND false_positive IS NOT TRUE"
    alerts = run_sql(small_dir, eligible_sql).to_pylist()
    labels = list(range(len(alerts)))
    for (i, a), (j, b) in combinations(enumerate(alerts), 2):
        gap = abs(a["alert_timestamp"] - b["alert_timestamp"]) / timedelta(minutes=1)
        same_rule = all(
            a[name] is not None and a[name] == b[name]
            for name in ("source_system", "alert_type")
        )
        if (a["asset_id"] == b["asset_id"] and gap <= 30) or (same_rule and gap <= 5):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = defaultdict(list)
    for label, row in zip(labels, alerts, strict=True):
        groups[label].append((row["alert_timestamp"], row["asset_id"]))
    expected = [
        (*min(rows), max(rows)[0], len(rows))
        for rows in groups.values()
        if len({row[1] for row in rows}) > 1
    ]
    actual = values(
        noise.alert_campaigns(spark, small_dir),
        "started_at",
        "first_asset_id",
        "ended_at",
        "alert_count",
    )
    assert expected and sorted(actual) == sorted(expected)


def test_campaign_links_alerts_by_asset_or_rule_within_max_gap(spark):
    linked_alerts = [
        *[make_alert_after(asset_id="b")] * 2,
        make_alert_after(asset_id="a", false_positive=None),
        make_alert_after(minutes=30, asset_id="a", source_system=None),
        make_alert_after(
            minutes=60, asset_id="a", source_system="EDR", severity="Critical"
        ),
        make_alert_after(minutes=65, asset_id="c", source_system="EDR"),
    ]
    excluded_alerts = [
        make_alert_after(minutes=70, microseconds=1, asset_id="d", source_system="EDR"),
        make_alert_after(minutes=30, asset_id="e", source_system=None),
        make_alert_after(asset_id="f", false_positive=True),
        make_alert_after(asset_id="g", severity="Low"),
        make_alert_after(asset_id=None),
    ]
    campaigns = detect_alert_campaigns(
        make_assessed_alerts(spark, linked_alerts + excluded_alerts)
    )
    assert list(map(tuple, campaigns.collect())) == [
        (NOON, "a", NOON + timedelta(minutes=65), 6, 1, 3, 2)
    ]


def test_long_shuffled_path_is_one_connected_component(spark):
    edges = spark.range(1, 100).selectExpr(
        "id * 37 % 101 AS node", "(id + 1) * 37 % 101 AS other"
    )
    assert sorted(values(connected_components(edges), "node", "component")) == [
        (node, 1) for node in range(2, 101)
    ]


def test_rule_drift_requires_statistically_significant_rate_change(spark):
    def make_rule_alerts(rule, day, false_positives):
        return [
            make_alert_after(
                days=day, alert_type=rule, false_positive=i < false_positives
            )
            for i in range(100)
        ]

    baseline = make_rule_alerts("steady", -28, 30) + make_rule_alerts("broken", -28, 30)
    recent = (
        make_rule_alerts("steady", -27, 36)
        + make_rule_alerts("broken", 0, 70)
        + make_rule_alerts("new", 0, 90)
    )
    drift = detect_rule_drift(
        make_assessed_alerts(
            spark, baseline + recent + make_rule_alerts("steady", 1, 100)
        ),
        NOON.date(),
    )
    assert dict(values(drift, "alert_type", "has_drifted")) == {
        "steady": False,
        "broken": True,
        "new": False,
    }


def test_longer_suppression_window_reduces_tickets_and_mixes_verdicts(spark):
    alerts = [
        make_alert_after(minutes=minutes, false_positive=minutes < 15)
        for minutes in (0, 14, 15, 60)
    ]
    result = suppression_what_if(make_assessed_alerts(spark, alerts)).orderBy(
        "window_minutes"
    )
    assert values(result, "ticket_count", "mixed_tickets", "saved_pct") == [
        (3, 0, 25.0),
        (2, 1, 50.0),
        (1, 1, 75.0),
    ]


@pytest.mark.parametrize("windows", [(15, 60, 1440), (20, 45), (7,)])
def test_ticket_counts_match_separate_grouping_per_window_size(spark, windows):
    verdicts = (True, None, False, True, True)
    alert_specs = [
        (f"pc-{n % 3}", None if n % 4 else "EDR", n**3 % 3001, verdicts[n % 5])
        for n in range(900)
    ]
    alerts = [
        make_alert_after(
            minutes=minute - 720,
            asset_id=asset,
            source_system=source,
            false_positive=verdict,
        )
        for asset, source, minute, verdict in alert_specs
    ]
    tickets = defaultdict(lambda: defaultdict(list))
    for row, window_minutes in product(alerts, windows):
        window_index = (row["alert_timestamp"] - datetime.min) // timedelta(
            minutes=window_minutes
        )
        tickets[row["source_system"], window_minutes][
            row["asset_id"], window_index
        ].append(row["false_positive"])
    expected = {
        (
            *key,
            sum(map(len, group.values())),
            len(group),
            sum({True, False} <= set(ticket) for ticket in group.values()),
        )
        for key, group in tickets.items()
    }
    actual = (
        suppression_what_if(make_assessed_alerts(spark, alerts), windows)
        .drop("saved_pct")
        .collect()
    )
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected
