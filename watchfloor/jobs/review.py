"""Evaluate a policy against alerts to preview its rejections, SLA breaches, anomalies and warnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.anomalies import select_anomalies, source_volume_anomalies
from watchfloor.operators.enrich import add_derived_fields, aggregate_by_analyst
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.operators.scorecard import shift_sla_status, summarize_shifts
from watchfloor.operators.summaries import count_daily_alerts
from watchfloor.operators.tally import aggregate_alerts
from watchfloor.policy import Policy
from watchfloor.sources.scratch import checkpoint
from watchfloor.sources.stores import TableStore


def review_policy(
    alerts: DataFrame, roster: DataFrame, store: TableStore, policy: Policy
) -> DataFrame:
    """Overwrite ``quarantine``, ``detected_anomalies`` and ``shift_sla_status``, and return a one-row summary."""
    valid_alerts = add_derived_fields(
        filter_valid_alerts(alerts, policy.quality_rules), policy
    )
    aggregates = checkpoint(
        aggregate_by_analyst(valid_alerts, roster, "alert_date", "source_system")
    )
    scored_volumes = source_volume_anomalies(
        count_daily_alerts(aggregates, "source_system"), policy.detector
    )
    tables = store.write_all(
        {
            "quarantine": quarantined_alerts(alerts, policy.quality_rules),
            "detected_anomalies": select_anomalies(scored_volumes),
            "shift_sla_status": shift_sla_status(
                summarize_shifts(aggregates), policy.warn_above_pct
            ),
        }
    )
    warn_shifts = (
        tables["shift_sla_status"]
        .filter("sla_status = 'warn'")
        .agg(F.sort_array(F.collect_list("analyst_shift")))
    )
    return aggregate_alerts(aggregates).select(
        F.col("alert_count").alias("valid_count"),
        tables["quarantine"].agg(F.count("*")).scalar().alias("quarantined_count"),
        "breached_count",
        tables["detected_anomalies"].agg(F.count("*")).scalar().alias("anomaly_count"),
        warn_shifts.scalar().alias("warn_shifts"),
    )
