from datetime import datetime

import pytest

from tests.builders import (
    NOON,
    make_alert,
    make_assessed_alerts,
    make_df,
    roster,
    values,
)
from watchfloor.operators.enrich import (
    add_alert_age,
    add_sla_target,
    alerts_enriched,
    lookup_column,
)
from watchfloor.policy import DetectorConfig, Policy
from watchfloor.schemas import ENRICHED_ALERT_SCHEMA


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_business_hours_include_all_of_hour_18_in_any_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        NOON.replace(hour=hour, minute=minute)
        for hour, minute in [(7, 59), (8, 0), (18, 59), (19, 0)]
    ]
    alerts_df = make_assessed_alerts(
        spark, (make_alert(alert_timestamp=ts) for ts in timestamps)
    )
    assert values(alerts_df, "is_business_hours") == [False, True, True, False]
    assert set(values(alerts_df, "alert_date")) == {NOON.date()}


def test_triage_time_equal_to_sla_target_is_not_a_breach(spark):
    alerts_df = make_assessed_alerts(
        spark,
        (
            make_alert(severity="Critical", time_to_triage_minutes=minutes)
            for minutes in (30.0, 30.1)
        ),
    )
    assert values(alerts_df, "sla_breached_calc") == [False, True]


def test_unknown_severity_gets_the_default_target_or_none(spark):
    alerts_df = make_df(
        spark,
        "alerts",
        (make_alert(severity=severity) for severity in ("High", "high", None)),
    )
    assert values(add_sla_target(alerts_df), "sla_target_minutes") == [120, 1440, 1440]
    assert values(add_sla_target(alerts_df, default=None), "sla_target_minutes") == [
        120,
        None,
        None,
    ]
    assert (
        values(lookup_column(alerts_df, "severity", {}, "queue", "general"), "queue")
        == ["general"] * 3
    )


def test_alert_age_ignores_daylight_saving_and_truncates_toward_zero(spark):
    timestamps = [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 23, 58, 0, 1),
        datetime(2025, 3, 10, 0, 1, 59),
    ]
    alerts_df = make_df(
        spark, "alerts", (make_alert(alert_timestamp=ts) for ts in timestamps)
    )
    assert values(
        add_alert_age(alerts_df, datetime(2025, 3, 10)), "alert_age_minutes"
    ) == [1440, 1, -1]


def test_enrichment_keeps_unmatched_alerts_and_fans_out_on_duplicate_asset_ids(spark):
    alerts_df = make_df(
        spark,
        "alerts",
        [make_alert(), make_alert(asset_id=None, assigned_analyst="guest")],
    )
    asset_rows = [("web-1", "Retail"), ("web-1", "Claims"), (None, "Nobody")]
    assets_df = make_df(
        spark,
        "assets",
        (
            {"asset_id": asset_id, "business_unit": unit}
            for asset_id, unit in asset_rows
        ),
    )
    enriched_df = alerts_enriched(alerts_df, assets_df, roster(spark, ana="Day"))
    assert enriched_df.schema.simpleString() == ENRICHED_ALERT_SCHEMA.simpleString()
    assert sorted(values(enriched_df, "business_unit", "analyst_shift"), key=str) == [
        ("Claims", "Day"),
        ("Retail", "Day"),
        (None, None),
    ]


def test_json_policy_overrides_apply_to_derived_fields(spark):
    policy = Policy.from_json(
        '{"sla_targets": {"High": 5}, "last_business_hour": 11, "detector": {"window": 28}}'
    )
    enriched_df = alerts_enriched(
        make_df(spark, "alerts", [make_alert()]),
        make_df(spark, "assets"),
        roster(spark),
        policy,
    )
    assert values(
        enriched_df, "sla_target_minutes", "sla_breached_calc", "is_business_hours"
    ) == [(5, True, False)]
    assert policy.detector == DetectorConfig(window=28)
    assert policy.sla_targets["Critical"] == 30


@pytest.mark.parametrize(
    "settings",
    ['{"sla": {}}', '{"detector": {"window": 3}}', '{"sla_targets": {"Low": "1d"}}'],
)
def test_policy_rejects_unknown_keys_and_invalid_values(settings):
    with pytest.raises((TypeError, ValueError)):
        Policy.from_json(settings)
