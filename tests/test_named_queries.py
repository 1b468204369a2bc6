"""Compare each named query with its reference SQL on typical data, edge cases and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from watchfloor.plans.catalog import QUERIES, get_reference_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result, empty_dir, get_reference_sql(name))
    else:
        assert result.isEmpty()


@pytest.mark.parametrize(
    ("name", "order"),
    [
        (
            "daily_volume_by_source",
            lambda row: (row.alert_date, row.source_system or ""),
        ),
        ("severity_by_source", lambda row: (row.source_system or "", row.severity)),
        ("analyst_performance", lambda row: -row.alerts_triaged),
        (
            "risk_by_business_unit",
            lambda row: (row.business_unit or "", row.asset_criticality or ""),
        ),
        ("source_volume_anomalies", lambda row: (row.source_system, row.alert_date)),
        ("mark_anomaly_days", lambda row: row.date),
        ("shift_sla_status", lambda row: row.analyst_shift),
        ("source_summary", lambda row: row.position),
    ],
)
def test_report_is_sorted(spark, small_dir, name, order):
    sort_keys = [order(row) for row in QUERIES[name](spark, small_dir).collect()]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
