"""Evaluate the models on held-out alerts against simple baselines."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.builders import (
    MONDAY,
    make_alert,
    make_assessed_alerts,
    make_daily_volumes,
    make_df,
    collect_rows,
    values,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from watchfloor.functions.clock import timestamp_literal
from watchfloor.models.forecast import forecast_volume
from watchfloor.models.isolation_forest import FEATURES, fit_forest, score_asset_days
from watchfloor.models.isolation_trees import compute_anomaly_scores
from watchfloor.models.outcomes import FALSE_POSITIVE, SLA_BREACH, add_feature_vector
from watchfloor.operators.enrich import join_assets
from watchfloor.operators.series import fill_missing_dates
from watchfloor.plans import inputs, predictions
from watchfloor.plans.predictions import FORECAST_START, TRAINING_CUTOFF
from watchfloor.plans.sql import IS_HIGH_SEVERITY, WITH_ALERTS

# One entry per classifier: query, label column, probability column and grouping keys of the baseline to outperform.
CLASSIFIERS = [
    (
        predictions.false_positive_model,
        "false_positive",
        "fp_probability",
        ["alert_type", "severity"],
    ),
    (
        predictions.sla_breach_risk_model,
        "is_breached",
        "breach_probability",
        ["assigned_analyst"],
    ),
]
OUTCOMES_SQL = f"{WITH_ALERTS} SELECT *, sla_breached_calc AS is_breached FROM valid"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(("query", "outcome", "probability", "keys"), CLASSIFIERS)
def test_classifier_outperforms_historical_rate_baseline(
    spark, sample_dir, query, outcome, probability, keys
):
    train_sql = f"{OUTCOMES_SQL} WHERE alert_date < '{TRAINING_CUTOFF}' AND {outcome} IS NOT NULL"
    train_pdf = run_sql(sample_dir, train_sql).to_pandas()
    rates = (
        train_pdf.groupby(keys, dropna=False)[outcome]
        .mean()
        .reset_index(name="baseline")
    )
    scored = (
        query(spark, sample_dir)
        .dropna(subset=[outcome])
        .toArrow()
        .to_pandas()
        .merge(rates, "left", keys)
    )
    baseline = scored.baseline.fillna(train_pdf[outcome].mean())
    assert roc_auc(scored[outcome], scored[probability]) > roc_auc(
        scored[outcome], baseline
    )
    assert scored[probability].mean() == pytest.approx(scored[outcome].mean(), abs=0.03)


@pytest.mark.parametrize(
    ("query", "probability"),
    [(query, probability) for query, _, probability, _ in CLASSIFIERS],
)
def test_classifier_scores_all_holdout_alerts_including_edge_cases(
    spark, odd_dir, query, probability
):
    scored = query(spark, odd_dir)
    assert all(0 < value < 1 for value in values(scored, probability))
    alerts = scored.drop(probability)
    holdout_sql = f"SELECT {', '.join(alerts.columns)} FROM ({OUTCOMES_SQL}) WHERE alert_date >= '{TRAINING_CUTOFF}'"
    assert_matches_sql(alerts, odd_dir, holdout_sql)


@pytest.mark.parametrize(
    "outcome", [FALSE_POSITIVE, SLA_BREACH], ids=lambda outcome: outcome.label
)
def test_predictions_have_no_target_leakage(spark, small_dir, outcome):
    alerts = inputs.enriched(spark, small_dir)
    is_before_cutoff = F.col("alert_timestamp") < timestamp_literal(TRAINING_CUTOFF)
    outcome_columns = (
        "false_positive",
        "status",
        "time_to_triage_minutes",
        "sla_breached_calc",
    )
    masked = alerts.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_columns}
    )
    expected, actual = (
        values(outcome.backtest(df, TRAINING_CUTOFF), outcome.probability)
        for df in (alerts, masked)
    )
    assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-4)


def test_predictions_match_mllib(spark, odd_dir):
    alerts = inputs.enriched(spark, odd_dir)
    model = SLA_BREACH.fit(alerts)
    scored = model.transform(
        add_feature_vector(
            SLA_BREACH.predict(model, alerts).select("*", SLA_BREACH.tokens())
        )
    )
    for probability, vector in values(scored, "breach_probability", "probability"):
        assert probability == pytest.approx(vector[1], abs=1e-12)


def test_model_trained_on_single_class_can_be_saved_and_loaded(spark, tmp_path):
    train_df = join_assets(
        make_df(spark, "alerts", [make_alert(false_positive=True)] * 20),
        make_df(spark, "assets"),
    )
    FALSE_POSITIVE.fit(train_df).save(str(tmp_path / "model"))
    scored = FALSE_POSITIVE.predict(
        LogisticRegressionModel.load(str(tmp_path / "model")), train_df
    )
    assert 0.8 < scored.first().fp_probability < 1


def test_fit_raises_when_not_converged(spark, small_dir):
    train_df = inputs.enriched(spark, small_dir)
    iterations = FALSE_POSITIVE.fit(train_df).summary.totalIterations
    assert 2 < iterations < 200
    with pytest.raises(RuntimeError, match="did not converge"):
        FALSE_POSITIVE.fit(train_df, max_iterations=2)


def test_forest_counts_all_points_and_scores_outlier_highest(spark):
    points = np.vstack([np.random.default_rng(1).normal(size=(255, 3)), [[0, 9, 0]]])
    profiles = pa.table({**dict(zip("xyz", points.T)), "count": [10**6] * 255 + [1]})
    forest = fit_forest(
        spark.createDataFrame(profiles).repartition(3), "xyz", trees=50, depth=8, seed=1
    )
    assert compute_anomaly_scores(forest, points).argmax() == 255
    assert ((forest.size * (forest.feature < 0)).sum(axis=1) == 255 * 10**6 + 1).all()


def test_asset_days_are_complete_and_flagged_by_rank(spark, data_dir):
    scored = predictions.isolation_forest_asset_days(spark, data_dir)
    features_sql = f"""{WITH_ALERTS}
    SELECT asset_id, alert_date, count(*) AS alert_count, count(*) FILTER ({IS_HIGH_SEVERITY}) AS high_severity_count,
        count(*) FILTER (NOT is_business_hours) AS off_hours_count, count(DISTINCT source_system) AS source_count
    FROM valid WHERE asset_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        scored.drop("anomaly_score", "is_anomaly"), data_dir, features_sql
    )
    pdf = scored.toArrow().to_pandas()
    assert pdf.anomaly_score.between(0, 1).all()
    assert (pdf.groupby(list(FEATURES)).anomaly_score.nunique() == 1).all()
    assert pdf.is_anomaly.equals(
        pdf.anomaly_score.rank(method="max", ascending=False) * 100 <= len(pdf)
    )
    highest_volume = pdf.nlargest(len(pdf) // 1000 + 1, "alert_count")
    assert highest_volume.anomaly_score.mean() > pdf.anomaly_score.quantile(0.95)


def test_forest_scores_are_independent_of_partitioning(spark, small_dir, configure):
    alerts = inputs.load_alerts_with_sla(spark, small_dir)
    expected = collect_rows(score_asset_days(alerts))
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(collect_rows(score_asset_days(alerts.repartition(5))), expected)


def test_single_asset_day_is_not_anomalous(spark):
    alerts = make_assessed_alerts(spark, [make_alert()])
    assert values(score_asset_days(alerts), "anomaly_score", "is_anomaly") == [
        (0.5, False)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_forecast_outperforms_flat_baseline(spark, request, folder):
    pdf = (
        predictions.volume_forecast(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    assert (pdf.forecast_count - pdf.actual_count).abs().sum() < (
        pdf.baseline_count - pdf.actual_count
    ).abs().sum()


def test_forecast_covers_all_known_sources_without_lookahead(spark, data_dir):
    forecast = predictions.volume_forecast(spark, data_dir)
    start = f"DATE '{FORECAST_START}'"
    expected_sql = f"""{WITH_ALERTS}, tools AS (
        SELECT source_system, sum(if(alert_date >= {start} - 28, alert_count, 0)) / 28 AS baseline_count
        FROM tool_days WHERE alert_date < {start} GROUP BY ALL
    )
    SELECT source_system, alert_date, coalesce(alert_count, 0) AS actual_count, baseline_count
    FROM (SELECT *, {start} + unnest(range(14))::INT AS alert_date FROM tools)
    LEFT JOIN tool_days USING (source_system, alert_date)"""
    assert_matches_sql(forecast.drop("forecast_count"), data_dir, expected_sql)
    assert min(values(forecast, "forecast_count")) >= 0
    history_only = forecast_volume(
        inputs.load_daily_counts(spark, data_dir).filter(f"alert_date < {start}"),
        FORECAST_START,
    )
    assert_same_rows(
        collect_rows(history_only.drop("actual_count")),
        collect_rows(forecast.drop("actual_count")),
    )


def test_forecast_captures_weekly_seasonality_and_ignores_spike(spark):
    weekly_pattern = [1000] * 5 + [300] * 2
    with_spike = weekly_pattern * 7 + [1000, 1000, 1000, 90_000, 1000, 300, 300]
    volumes = make_daily_volumes(
        spark,
        stormy=with_spike,
        weekly=[0, 7000, 0, 0, 0, 0, 0] * 8,
        retired=weekly_pattern * 2,
    )
    forecast = (
        forecast_volume(volumes, MONDAY + timedelta(weeks=8), 7)
        .orderBy("alert_date")
        .toArrow()
        .to_pandas()
    )
    by_source = forecast.groupby("source_system").forecast_count.agg(list)
    assert by_source["stormy"] == pytest.approx(weekly_pattern, rel=0.1)
    assert by_source["weekly"] == pytest.approx(
        [0, 7000, 0, 0, 0, 0, 0], rel=0.01, abs=10
    )
    assert max(by_source["retired"]) < 50


def test_forecast_adapts_to_level_shift(spark):
    volumes = make_daily_volumes(
        spark, grown=[1000] * 63 + [3000] * 21, just_retired=[1000] * 63
    )
    forecast = forecast_volume(volumes, MONDAY + timedelta(weeks=12), 1)
    by_source = dict(values(forecast, "source_system", "forecast_count"))
    assert by_source["grown"] > 2400 and by_source["just_retired"] < 300


def test_outlier_date_is_preserved_and_gap_filling_is_bounded(spark):
    outlier = {"alert_date": date.min, "source_system": "SIEM", "alert_count": 1}
    volumes = make_daily_volumes(spark, SIEM=[100] * 140).union(
        make_df(spark, "daily_volume_by_source", [outlier])
    )
    filled = fill_missing_dates(
        volumes, ["source_system"], ["alert_count"], gap_weeks=52
    )
    assert filled.count() < 520 and sum(values(filled, "alert_count")) == 14_001
    forecast = forecast_volume(volumes, MONDAY + timedelta(weeks=20), 1)
    assert values(forecast, "forecast_count") == pytest.approx([100], rel=0.02)
