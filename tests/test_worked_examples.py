"""Tests for named queries on small inputs with hand-computed results. Each covers a boundary, tie or null case."""

from datetime import datetime, timedelta

import pytest

from tests.builders import MONDAY, NOON, make_alert, values, write_landing
from watchfloor.plans.catalog import QUERIES

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
TOP_TIER = "Tier 1 - Critical"
TEAM = [{"analyst_id": "ana", "shift": "Day"}, {"analyst_id": "bo", "shift": "Day"}]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns, sorted nulls first."""

    def run(name, columns, **tables):
        result = QUERIES[name](spark, write_landing(tmp_path, **tables))
        return sorted(
            values(result, *columns.split()),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run


def on_day(days, **changes):
    return make_alert(alert_timestamp=NOON + days * DAY, **changes)


def make_breached_alert(**changes):
    return make_alert(time_to_triage_minutes=9000.0, **changes)


def make_asset(asset_id, business_unit, tier=TOP_TIER):
    return {
        "asset_id": asset_id,
        "business_unit": business_unit,
        "asset_criticality": tier,
    }


def test_quarantine_recovery_distinguishes_redeliveries_from_id_collisions(answer):
    next_day = NOON + DAY
    invalid_alerts = [
        make_alert(alert_id=name, source_system=name, severity=None)
        for name in ("sent", "other", "early", "edit")
    ]
    alerts = [
        *invalid_alerts,
        make_alert(alert_id="sent", source_system="sent", received_at=next_day),
        make_alert(
            alert_id="other",
            source_system="other",
            received_at=next_day,
            asset_id="db-1",
        ),
        make_alert(alert_id="early", source_system="early"),
        make_alert(source_system="typo", severity="HIGH "),
        make_alert(source_system="waits", status="Open", time_to_triage_minutes=None),
        make_alert(source_system="closed", time_to_triage_minutes=None),
    ]
    revisions = [
        make_alert(
            alert_id="edit", source_system="edit", received_at=next_day, revision_id=1
        )
    ]
    assert dict(
        answer(
            "quarantine_recovery",
            "source_system outcome",
            alerts=alerts,
            alert_revisions=revisions,
        )
    ) == {
        "sent": "redelivered",
        "other": "lost",
        "early": "lost",
        "edit": "revised",
        "typo": "repairable",
        "waits": "awaiting_triage",
        "closed": "lost",
    }


def test_revision_changes_compares_latest_revision_with_first_delivery(answer):
    alerts = [
        make_alert(status="Open", false_positive=None),
        make_alert(severity="Critical", received_at=NOON + DAY),
    ]
    revisions = [
        make_alert(
            revision_id=2,
            severity="Critical",
            assigned_analyst=None,
            false_positive=True,
        ),
        make_alert(revision_id=1, severity="Low"),
        make_alert(revision_id=3, alert_id="never delivered"),
    ]
    columns = "revised_count unknown_count closed_count reassigned_count escalated_count overturned_count"
    assert answer(
        "revision_changes", columns, alerts=alerts, alert_revisions=revisions
    ) == [(2, 1, 1, 1, 1, 0)]


def test_inventory_export_diff_treats_empty_string_as_null(answer):
    records = [
        "asset_id,business_unit",
        "same,",
        "twice,A",
        "twice,A",
        "moved,A",
        "moved,B",
        "extra,A",
        ",A",
    ]
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(records, start=1)
    ]
    assets = [
        make_asset("same", "", None),
        *(
            make_asset(asset_id, "A", None)
            for asset_id in ("twice", "moved", "forgotten")
        ),
    ]
    assert answer(
        "inventory_export_diff",
        "asset_id problem record_count",
        assets=assets,
        asset_csv_lines=lines,
    ) == [
        (None, "not_listed", 1),
        ("extra", "not_listed", 1),
        ("forgotten", "not_exported", 0),
        ("moved", "differs", 2),
        ("twice", "repeated", 2),
    ]


def test_dimension_coverage_ignores_invalid_alerts(answer):
    alerts = [
        make_alert(),
        make_alert(),
        make_alert(asset_id=None),
        make_alert(assigned_analyst="bo", severity="Info"),
    ]
    assert answer(
        "dimension_coverage",
        "key_value problem alert_count",
        alerts=alerts,
        analysts=TEAM,
    ) == [
        (None, "missing_key", 1),
        ("bo", "unused", 0),
        ("web-1", "unlisted", 2),
    ]


def test_late_arrival_report_counts_calendar_days(answer):
    midnight = NOON + DAY / 2
    alerts = [
        make_alert(received_at=arrival)
        for arrival in (NOON - DAY, midnight - MINUTE, midnight, midnight)
    ]
    assert answer("late_arrival_report", "days_late arrived_pct", alerts=alerts) == [
        (-1, 25.0),
        (0, 50.0),
        (1, 100.0),
    ]


def test_rolling_period_kpis_exclude_alert_after_ninety_days(answer):
    rows = answer(
        "rolling_period_kpis",
        "period_end total_alerts sla_breach_rate_pct",
        alerts=[make_breached_alert(), on_day(91)],
    )
    assert [row[1:] for row in rows] == [(1, 100.0)] * 90 + [(0, None), (1, 0.0)]


def test_restate_daily_kpis_replaces_all_duplicates_when_alert_date_changes(answer):
    tables = {
        "alerts": [make_breached_alert(), make_breached_alert()],
        "alert_revisions": [on_day(1, revision_id=1, false_positive=True)],
    }
    columns = (
        "alert_date alerts_before alerts_after breached_before false_positives_after"
    )
    assert answer("restate_daily_kpis", columns, **tables) == [
        (MONDAY, 2, 0, 2, 0),
        (MONDAY + DAY, 0, 1, 0, 1),
    ]


def test_asset_volume_anomalies_require_eleven_days(answer):
    def make_spike_series(asset_id, baseline_days):
        return [
            on_day(min(day, baseline_days), asset_id=asset_id)
            for day in range(baseline_days + 12)
        ]

    alerts = (
        make_spike_series("eleven", 10)
        + make_spike_series("ten", 9)
        + make_spike_series(None, 10)
    )
    assert answer(
        "asset_volume_anomalies", "asset_id alert_count rolling_mean", alerts=alerts
    ) == [("eleven", 12, 2.0)]


def test_anomaly_drilldown_breaks_ties_by_name_with_nulls_last(answer):
    spike_alerts = [
        on_day(13, alert_type=rule, asset_id=None)
        for rule in [None, "a", "b", "c", "c"] * 4
    ]
    alerts = [*map(on_day, range(13)), *spike_alerts]
    assert answer(
        "anomaly_drilldown", "position alert_type share_pct asset_count", alerts=alerts
    ) == [
        (1, "c", 40.0, 0),
        (2, "a", 20.0, 0),
        (3, "b", 20.0, 0),
    ]


def test_detector_parameter_sweep_skips_zero_variance_windows(answer):
    # A single outlier in n otherwise equal days has z-score (n - 1) / sqrt(n): 2.27 for n = 7, 2.67 for n = 9.
    alerts = [on_day(min(day, 8)) for day in range(20)]
    rows = answer(
        "detector_parameter_sweep",
        "window_rows z_threshold scored_days flagged_days",
        alerts=alerts,
    )
    assert {row[2] for row in rows} == {1}
    assert [row[:2] for row in rows if row[3]] == [
        (7, 2.0),
        (14, 2.0),
        (14, 2.5),
        (28, 2.0),
        (28, 2.5),
    ]


def test_severity_mix_rounds_half_up(answer):
    alerts = [make_alert(severity="Critical")] + [make_alert(severity="Low")] * 15
    assert answer("severity_mix", "position share_pct total_alerts", alerts=alerts) == [
        (1, 6.3, 16),
        (4, 93.8, 16),
    ]


def test_source_summary_breaks_ties_with_null_source_last(answer):
    alerts = [make_alert()] * 8 + [
        make_alert(source_system=None, false_positive=None),
        make_breached_alert(source_system="Z"),
    ]
    assert answer(
        "source_summary",
        "position source_system fp_rate sla_breach relative_volume_pct",
        alerts=alerts,
    ) == [
        (1, "SIEM", 0.0, 0.0, 100),
        (2, "Z", 0.0, 100.0, 13),
        (3, None, None, 0.0, 13),
    ]


def test_business_unit_volume_aggregates_across_tiers_and_keeps_unmatched_assets(
    answer,
):
    assets = [
        make_asset("a", "Retail"),
        make_asset("b", "Retail", None),
        make_asset("c", None),
    ]
    alerts = [make_alert(asset_id=asset_id) for asset_id in ("a", "b", "c", "unlisted")]
    ranking = answer(
        "business_unit_volume",
        "position business_unit alert_count",
        alerts=alerts,
        assets=assets,
    )
    assert ranking == [(1, "Retail", 2), (2, None, 2)]


def test_critical_asset_risk_requires_exact_top_tier_match(answer):
    assets = [
        make_asset("a", "A"),
        make_asset("b", "B"),
        make_asset("c", "C", TOP_TIER.lower()),
    ]
    alerts = [make_alert(asset_id=asset_id) for asset_id in "abc"] + [
        make_alert(asset_id="b", severity="Low")
    ] * 2
    columns = "business_unit pct_high_or_critical relative_risk_pct"
    assert answer("critical_asset_risk", columns, alerts=alerts, assets=assets) == [
        ("A", 100.0, 100),
        ("B", 33.3, 33),
    ]


def test_scorecard_matrix_distinguishes_null_key_from_subtotal(answer):
    alerts = [make_alert(), make_alert(source_system=None)]
    rows = answer(
        "scorecard_matrix", "rolled_up source_system alert_count", alerts=alerts
    )
    assert len(rows) == 24
    assert [row for row in rows if row[0] in (7, 15)] == [
        (7, None, 1),
        (7, "SIEM", 1),
        (15, None, 2),
    ]


def test_weekly_shift_review_compares_only_consecutive_weeks(answer):
    alerts = [
        make_breached_alert(),
        make_alert(),
        make_alert(),
        on_day(6, assigned_analyst="bo"),
        on_day(7),
        on_day(21),
    ]
    columns = (
        "week_start alerts_per_analyst sla_breach_rate_pct previous_breach_rate_pct"
    )
    rows = answer("weekly_shift_review", columns, alerts=alerts, analysts=TEAM)
    assert [row[1:] for row in rows] == [
        (2.0, 25.0, None),
        (1.0, 0.0, 25.0),
        (1.0, 0.0, None),
    ]


def test_shift_coverage_by_hour_ends_business_hours_at_7pm(answer):
    business_hours_end = NOON + 420 * MINUTE
    alerts = [
        make_alert(alert_timestamp=business_hours_end - MINUTE),
        make_alert(alert_timestamp=business_hours_end, assigned_analyst="unlisted"),
    ]
    rows = answer(
        "shift_coverage_by_hour",
        "alert_hour analyst_shift is_business_hours",
        alerts=alerts,
        analysts=TEAM,
    )
    assert rows == [(18, "Day", True), (19, None, False)]


def test_sla_policy_what_if_does_not_breach_at_exact_target(answer):
    alerts = [
        make_alert(severity="Critical", time_to_triage_minutes=minutes)
        for minutes in (22.5, 45.25)
    ]
    assert answer(
        "sla_policy_what_if", "sla_target_minutes breached_count", alerts=alerts
    ) == [
        (15.0, 2),
        (22.5, 1),
        (30.0, 1),
        (45.0, 1),
        (60.0, 0),
    ]


def test_open_alert_aging_buckets_have_inclusive_lower_bounds(answer):
    as_of = datetime(2025, 5, 12)
    ages = [-MINUTE, DAY - MINUTE, DAY, 7 * DAY - MINUTE, 7 * DAY]
    alerts = [
        make_alert(
            alert_timestamp=as_of - age, status="Open", time_to_triage_minutes=None
        )
        for age in ages
    ]
    columns = "under_1_day under_7_days older untriaged_count oldest_age_minutes"
    assert answer("open_alert_aging", columns, alerts=[*alerts, make_alert()]) == [
        (1, 2, 1, 4, 10_080)
    ]


def test_rule_tuning_candidates_must_exceed_overall_false_positive_rate(answer):
    verdicts = [
        ("noisy", True),
        ("even", True),
        ("even", False),
        ("quiet", False),
        ("unjudged", None),
    ]
    alerts = [
        make_alert(alert_type=rule, severity="Low", false_positive=verdict)
        for rule, verdict in verdicts
    ]
    ranking = answer(
        "rule_tuning_candidates",
        "position alert_type is_candidate",
        alerts=[*alerts, make_alert()],
    )
    assert ranking == [
        (1, "even", False),
        (2, "noisy", True),
        (3, "quiet", False),
        (4, "unjudged", False),
    ]


def test_noisiest_assets_by_unit_share_denominator_includes_assets_outside_top_ten(
    answer,
):
    asset_ids = "abcdefghijk"
    alerts = [make_alert(asset_id=asset_id) for asset_id in asset_ids + "k" * 9] + [
        make_alert(asset_id="unlisted")
    ]
    tables = {
        "alerts": alerts,
        "assets": [make_asset(asset_id, None) for asset_id in asset_ids],
    }
    top_assets = answer(
        "noisiest_assets_by_unit", "position asset_id unit_share_pct", **tables
    )
    assert top_assets == [
        (1, "k", 50.0),
        *((rank, asset_id, 5.0) for rank, asset_id in enumerate("abcdefghi", start=2)),
    ]


def test_kpi_card_footers_use_thousands_separator_and_exclude_null_source(answer):
    alerts = [
        make_alert(time_to_triage_minutes=2409.0),
        make_alert(source_system=None, time_to_triage_minutes=0.0),
    ]
    footers = answer(
        "kpi_card_footers", "total_alerts_footer triage_footer", alerts=alerts
    )
    assert footers == [("Across 1 source systems", "1,204.5 min average")]
