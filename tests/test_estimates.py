"""Compare sketch-based approximate queries with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY
from tests.compare import run_sql
from watchfloor.operators.assets import estimate_affected_assets
from watchfloor.operators.percentiles import PERCENTILES, approx_triage_percentiles
from watchfloor.plans import noise, operations
from watchfloor.plans.sql import WITH_ALERTS


def test_percentile_rank_error_is_within_half_percent(spark, data_dir):
    sql = f"""{WITH_ALERTS}
    SELECT date_trunc('week', alert_date)::DATE, source_system, severity, list_sort(list(time_to_triage_minutes))
    FROM valid GROUP BY ALL"""
    exact = {
        tuple(key): minutes
        for *key, minutes in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }
    estimates = operations.approx_triage_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        minutes = exact[row.week_start, row.source_system, row.severity]
        assert row.alert_count == len(minutes)
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(minutes)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(minutes)) + 1, len(minutes)
            )
            assert minutes[min_rank - 1] <= row[name] <= minutes[max_rank - 1]


def test_percentile_sketches_stay_accurate_when_merged_across_partitions(spark):
    shuffled = spark.range(400_000, numPartitions=40).selectExpr(
        "double(id * 7919 % 400000) AS time_to_triage_minutes"
    )
    estimate = approx_triage_percentiles(shuffled, []).first()
    for name, quantile in PERCENTILES.items():
        assert estimate[name] / 400_000 == pytest.approx(quantile, abs=0.005)


def test_asset_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""{WITH_ALERTS}
    SELECT daily.*, count(DISTINCT asset_id) FILTER (valid.alert_date = daily.alert_date), count(DISTINCT asset_id)
    FROM daily JOIN valid ON valid.source_system IS NOT DISTINCT FROM daily.source_system
        AND valid.alert_date BETWEEN daily.alert_date - 89 AND daily.alert_date
    GROUP BY ALL"""
    exact = {
        (day, source): counts
        for day, source, *counts in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }
    estimates = noise.approx_affected_assets(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        alert_count, *asset_counts = exact[row.alert_date, row.source_system]
        assert row.alert_count == alert_count
        assert [row.assets_that_day, row.assets_90_days] == pytest.approx(
            asset_counts, rel=0.05, abs=2
        )


def test_recurring_asset_is_counted_once_per_rolling_window(spark):
    alerts = spark.range(400_000).select(
        F.date_add(F.lit(MONDAY), F.expr("int(id div 100000)")).alias("alert_date"),
        F.lit("EDR").alias("source_system"),
        F.expr("string(id - id div 100000 * 50000)").alias("asset_id"),
    )
    estimates = estimate_affected_assets(alerts, days=3).orderBy("alert_date").collect()
    assert [row.assets_3_days for row in estimates] == pytest.approx(
        [100_000, 150_000, 200_000, 200_000], rel=0.05
    )
