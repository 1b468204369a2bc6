"""End-to-end daily batch job."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.concurrency import run_concurrently
from watchfloor.jobs.analysis import publish_scorecard
from watchfloor.jobs.curate import curate
from watchfloor.jobs.incremental import filter_by_arrival
from watchfloor.operators.anomalies import (
    select_anomalies,
    source_volume_anomalies,
    detect_total_volume_anomalies,
)
from watchfloor.operators.enrich import add_calendar_fields
from watchfloor.operators.periods import period_start, filter_reporting_period
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import DATE, LONG, table
from watchfloor.sources.stores import ParquetStore

RUN_LOG = table(
    run_date=DATE,
    period_start=DATE,
    total_alerts=LONG,
    late_alerts=LONG,
    breached_count=LONG,
    quarantined_count=LONG,
    anomaly_count=LONG,
)


def daily_refresh(
    alerts: DataFrame,
    assets: DataFrame,
    roster: DataFrame,
    run_date: date,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Rebuild the curated tables, anomalies and scorecard for the period ending the day before ``run_date``.

    Only alerts received before ``run_date`` are processed, so reruns are idempotent and the next run
    picks up late-arriving alerts. The scorecard is written last, so a new scorecard indicates that
    all other outputs are complete.
    """
    store = ParquetStore(alerts.sparkSession, output_dir)
    received_alerts = filter_by_arrival(alerts, None, run_date)
    tables = curate(
        received_alerts,
        assets,
        roster,
        store,
        policy,
        period_end=run_date - timedelta(days=1),
    )
    daily_volume = tables["daily_volume_by_source"]
    volume_anomalies = detect_total_volume_anomalies(daily_volume, policy.detector)
    run_concurrently(
        store.spark,
        lambda: store.write(
            "detected_anomalies",
            select_anomalies(source_volume_anomalies(daily_volume, policy.detector)),
        ),
        lambda: store.write("total_volume_anomalies", volume_anomalies),
        lambda: store.write(
            f"run_log/run_date={run_date}",
            _build_run_log_entry(
                received_alerts, tables, volume_anomalies, run_date, policy
            ),
        ),
    )
    publish_scorecard(tables, output_dir, policy)


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the run log, with one row per run date.

    ``late_alerts`` counts alerts that arrived on the period's last day but fired on an earlier one.
    """
    return ParquetStore(spark, output_dir).read("run_log", RUN_LOG)


def _build_run_log_entry(
    received_alerts: DataFrame,
    tables: Mapping[str, DataFrame],
    anomalies: DataFrame,
    run_date: date,
    policy: Policy,
) -> DataFrame:
    period_end = run_date - timedelta(days=1)
    new_alerts = filter_valid_alerts(
        filter_by_arrival(received_alerts, period_end, run_date), policy.quality_rules
    )
    period_alerts = filter_reporting_period(
        add_calendar_fields(new_alerts), period_end, policy.period_days
    )
    count_sources = {
        "late_alerts": period_alerts.filter(F.col("alert_date") < period_end),
        "quarantined_count": tables["quarantine"],
        "anomaly_count": anomalies,
    }
    totals = tables["alerts_enriched"].select(
        F.lit(period_start(period_end, policy.period_days)).alias("period_start"),
        F.count("*").alias("total_alerts"),
        F.count_if("sla_breached_calc").alias("breached_count"),
    )
    return totals.withColumns(
        {name: df.select(F.count("*")).scalar() for name, df in count_sources.items()}
    )
