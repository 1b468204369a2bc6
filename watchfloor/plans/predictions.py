"""Queries that train a model on valid alerts and return its predictions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchfloor.models import forecast
from watchfloor.models.isolation_forest import score_asset_days
from watchfloor.models.outcomes import FALSE_POSITIVE, SLA_BREACH
from watchfloor.operators.enrich import alerts_enriched, join_assets
from watchfloor.plans import inputs
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_inputs, read_landing

TRAINING_CUTOFF = date(2025, 4, 14)
FORECAST_START = date(2025, 4, 28)


def false_positive_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on labeled alerts before ``cutoff`` and predict false-positive probability for alerts on or after it."""
    enrich = partial(join_assets, assets=read_landing(spark, data_dir, "assets"))
    return FALSE_POSITIVE.backtest(
        inputs.valid(spark, data_dir, policy), cutoff, enrich
    ).select(
        "alert_id",
        "alert_timestamp",
        "alert_type",
        "severity",
        "false_positive",
        "fp_probability",
    )


def sla_breach_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on alerts before ``cutoff`` and predict SLA breach probability for alerts on or after it."""
    _, assets, roster = read_inputs(spark, data_dir)
    enrich = partial(alerts_enriched, assets=assets, roster=roster, policy=policy)
    return SLA_BREACH.backtest(
        inputs.valid(spark, data_dir, policy), cutoff, enrich
    ).selectExpr(
        "alert_id",
        "alert_timestamp",
        "severity",
        "assigned_analyst",
        "sla_breached_calc AS is_breached",
        "breach_probability",
    )


def isolation_forest_asset_days(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score each asset-day with an isolation forest using volume, severity, source system and off-hours features."""
    return score_asset_days(inputs.load_alerts_with_sla(spark, data_dir, policy))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast two weeks of daily alert volume per source system, alongside actual counts and a constant baseline."""
    return forecast.forecast_volume(
        inputs.load_daily_counts(spark, data_dir, policy), start
    )
