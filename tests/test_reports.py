"""Test rounding, tie-breaking and null handling in summaries, leaderboards and scorecard panels."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MONDAY,
    make_alert,
    make_assessed_alerts,
    make_daily_volumes,
    make_df,
    roster,
    collect_rows,
    values,
)
from tests.compare import assert_same_rows
from watchfloor.functions.metrics import rate_pct, round_metric
from watchfloor.operators import findings, scorecard, summaries
from watchfloor.operators.anomalies import source_volume_anomalies, score_total_volume
from watchfloor.operators.enrich import join_roster
from watchfloor.operators.ordering import sort_by_metric
from watchfloor.plans import inputs
from watchfloor.schemas import CURATED_SCHEMAS

BREACH = {"time_to_triage_minutes": 500.0}


def test_null_verdicts_are_included_in_total_but_excluded_from_rate(spark):
    alerts = make_assessed_alerts(
        spark, (make_alert(false_positive=verdict) for verdict in (True, False, None))
    )
    assert values(
        summaries.kpi_summary(alerts), "total_alerts", "false_positive_rate_pct"
    ) == [(3, 50.0)]
    assert alerts.agg(rate_pct("false_positive")).first()[0] == 50.0


def test_rounding_defaults_to_half_up_and_supports_half_even(spark):
    alerts = join_roster(
        make_assessed_alerts(spark, [make_alert(**BREACH)] + [make_alert()] * 15),
        roster(spark, ana="Day"),
    )
    assert values(
        findings.rank_shifts_by_breach_rate(alerts), "sla_breach_rate_pct"
    ) == [6.3]
    assert values(
        findings.rank_shifts_by_breach_rate(alerts, "half_even"), "sla_breach_rate_pct"
    ) == [6.2]
    with pytest.raises(ValueError, match="rounding"):
        round_metric(F.lit(1.0), "down")


def test_analyst_missing_from_roster_has_metrics_and_null_shift(spark):
    alerts = join_roster(
        make_assessed_alerts(
            spark, [make_alert(), make_alert(assigned_analyst="guest")]
        ),
        roster(spark, ana="Day"),
    )
    assert values(summaries.analyst_performance(alerts), "analyst_shift") == [
        "Day",
        None,
    ]
    assert values(
        findings.rank_shifts_by_breach_rate(alerts), "analyst_shift", "alerts_triaged"
    ) == [("Day", 1)]


def test_single_pass_summaries_match_individual_summaries(spark, odd_dir):
    enriched = inputs.enriched(spark, odd_dir)
    for name, table in summaries.build_summary_tables(
        *summaries.build_summary_aggregates(enriched)
    ).items():
        assert table.schema.simpleString() == CURATED_SCHEMAS[name].simpleString()
        assert_same_rows(
            collect_rows(table), collect_rows(getattr(summaries, name)(enriched))
        )


def test_ties_are_broken_by_ascending_key_with_nulls_last(spark):
    rates = {"di": 44.0, None: 44.0, "cy": 44.0, "bo": 50.0, "al": None}
    rows = (
        {"assigned_analyst": analyst, "sla_breach_rate_pct": rate}
        for analyst, rate in rates.items()
    )
    performance = make_df(spark, "analyst_performance", rows)
    top_analysts = findings.get_top_breach_analysts(performance, 3)
    assert values(top_analysts, "position", "assigned_analyst") == [
        (1, "bo"),
        (2, "cy"),
        (3, "di"),
    ]
    ascending_df = sort_by_metric(
        performance, "sla_breach_rate_pct", "assigned_analyst", descending=False
    )
    assert values(ascending_df, "assigned_analyst") == ["cy", "di", None, "bo", "al"]


def test_top_false_positive_source_excludes_sources_without_verdicts(spark):
    sources = findings.rank_sources_by_false_positive_rate(
        make_assessed_alerts(spark, [make_alert(false_positive=None)])
    )
    assert findings.get_top_false_positive_source(sources).isEmpty()


def test_shift_status_is_warn_only_when_rounded_rate_exceeds_threshold(spark):
    day = [make_alert(**BREACH)] * 1101 + [make_alert()] * 1399
    night = [make_alert(assigned_analyst="bo", **BREACH)] * 441 + [
        make_alert(assigned_analyst="bo")
    ] * 559
    shifts = scorecard.summarize_shifts(
        join_roster(
            make_assessed_alerts(spark, day + night),
            roster(spark, ana="Day", bo="Night"),
        )
    )
    assert values(scorecard.shift_sla_status(shifts), "sla_breach", "sla_status") == [
        (44.0, "ok"),
        (44.1, "warn"),
    ]


def test_kpi_cards_use_thousands_separators_and_drop_trailing_zero(spark):
    metrics = dict(
        zip(
            CURATED_SCHEMAS["kpi_summary"].names,
            (1234567, 0.5, 750.0, 100.0),
            strict=True,
        )
    )
    cards = scorecard.build_kpi_cards(make_df(spark, "kpi_summary", [metrics]))
    assert values(cards, "value") == ["1,234,567", "0.5%", "12.5h", "100%"]


def test_simultaneous_source_spikes_mark_one_anomaly_day(spark):
    volumes = make_daily_volumes(spark, siem=[10] * 13 + [100], edr=[5] * 13 + [50])
    marked = scorecard.mark_anomaly_days(
        scorecard.daily_trend(volumes), source_volume_anomalies(volumes)
    )
    assert values(marked, "count", "flagged_sources") == [(15, 0)] * 13 + [(150, 2)]
    assert marked.first().date == MONDAY


def test_anomaly_digest_lists_spikes_in_date_order(spark):
    volumes = make_daily_volumes(spark, siem=[1000] * 13 + [9001] + [10] * 13 + [17])
    assert values(
        scorecard.build_anomaly_digest(score_total_volume(volumes)), "message"
    ) == [
        "2025-03-16 — 9001 alerts (vs. ~1572/day baseline) | 2025-03-30 — 17 alerts (vs. ~11/day baseline)"
        " — 2 volume spikes flagged this period"
    ]
