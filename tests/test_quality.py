from datetime import datetime

import pytest

from tests.builders import make_alert, make_df, values
from watchfloor.operators.audits import duplicate_alert_audit, build_quality_rule_report
from watchfloor.operators.quality import (
    cast_alert_types,
    check_schema,
    evaluate_quality,
    quarantined_alerts,
    filter_valid_alerts,
)
from watchfloor.policy import QUALITY_RULES
from watchfloor.sources.line_archive import parse_archived_headers

VALIDATION_CASES = [
    ({}, []),
    ({"time_to_triage_minutes": 0.0, "alert_id": "", "false_positive": None}, []),
    ({"alert_id": None}, ["missing_id"]),
    ({"alert_timestamp": None}, ["missing_timestamp"]),
    ({"severity": "critical"}, ["bad_severity"]),
    ({"severity": "Medium "}, ["bad_severity"]),
    ({"severity": None}, ["bad_severity"]),
    ({"time_to_triage_minutes": -0.1}, ["bad_triage_time"]),
    ({"time_to_triage_minutes": None}, ["bad_triage_time"]),
    ({"severity": None, "alert_id": None}, ["missing_id", "bad_severity"]),
]


@pytest.fixture
def faulty(spark):
    return make_df(
        spark, "alerts", (make_alert(**overrides) for overrides, _ in VALIDATION_CASES)
    )


def test_all_failed_rules_are_listed_in_order(faulty):
    assert values(evaluate_quality(faulty), "dq_reasons") == [
        reasons for _, reasons in VALIDATION_CASES
    ]


def test_every_row_is_either_valid_or_quarantined(faulty):
    combined_df = filter_valid_alerts(faulty).unionByName(
        quarantined_alerts(faulty).drop("dq_reasons")
    )
    assert filter_valid_alerts(faulty).count() == 2
    assert (
        combined_df.exceptAll(faulty).isEmpty()
        and faulty.exceptAll(combined_df).isEmpty()
    )


def test_rows_failing_only_on_null_rule_results_can_be_excluded(faulty):
    excluded_df = quarantined_alerts(faulty).exceptAll(
        quarantined_alerts(faulty, keep_unknown=False)
    )
    assert set(values(excluded_df, "severity", "time_to_triage_minutes")) == {
        (None, 10.0),
        ("High", None),
    }


def test_custom_rule_is_enforced_and_reported(spark):
    rules = {
        **QUALITY_RULES,
        "test_asset": "asset_id NOT LIKE 'test-%' OR asset_id IS NULL",
    }
    alerts = make_df(
        spark,
        "alerts",
        [
            make_alert(),
            make_alert(asset_id="test-1"),
            make_alert(asset_id=None, alert_id=None),
        ],
    )
    assert values(quarantined_alerts(alerts, rules), "dq_reasons") == [
        ["test_asset"],
        ["missing_id"],
    ]
    assert values(
        build_quality_rule_report(alerts, rules), "valid_count", "test_asset_count"
    ) == [(1, 1)]


# The malformed values below are synthetic test data.
@pytest.mark.parametrize(
    ("column", "parsed"),
    [
        (
            "alert_timestamp",
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
                "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
                "2025-02-30 10:00:00": None,
                "2025-03-09 25:00:00": None,
                "1234": None,
                "now": None,
            },
        ),
        (
            "time_to_triage_minutes",
            {
                "12.5": 12.5,
                "-3": -3.0,
                ".5": 0.5,
                "1.0E7": 1e7,
                "12,5": None,
                "12d": None,
                "NaN": None,
                "n/a": None,
            },
        ),
        (
            "false_positive",
            {
                "True": True,
                "y": True,
                "1": True,
                "NO": False,
                "f": False,
                "0": False,
                "maybe": None,
            },
        ),
    ],
)
def test_strings_are_cast_and_malformed_values_become_null(spark, column, parsed):
    raw_df = make_df(
        spark, "alert_csv_lines", ({"line": text} for text in parsed)
    ).selectExpr(
        "line",
        "line AS alert_timestamp",
        "line AS time_to_triage_minutes",
        "line AS false_positive",
    )
    assert dict(values(cast_alert_types(raw_df), "line", column)) == parsed


def test_header_names_are_compared_exactly(spark):
    lines = make_df(
        spark,
        "roster_csv_lines",
        [{"file_name": "team.csv", "line_no": 1, "line": " shift,analyst_id"}],
    )
    findings = check_schema(parse_archived_headers(lines), ["analyst_id", "shift"])
    assert values(findings, "column_name", "finding", "header_position") == [
        ("analyst_id", "present", 2),
        ("shift", "missing", None),
        (" shift", "unexpected", 1),
    ]


def test_duplicate_audit_distinguishes_null_from_empty_string(spark):
    resent = [
        make_alert(alert_id="resent", status=None, received_at=datetime(2025, 3, day))
        for day in (4, 5)
    ]
    conflicting = [
        make_alert(alert_id="changed", status=status) for status in (None, "")
    ]
    audit = duplicate_alert_audit(
        make_df(spark, "alerts", [make_alert(), *resent, *conflicting])
    )
    assert dict(values(audit, "alert_id", "is_conflict")) == {
        "resent": False,
        "changed": True,
    }
