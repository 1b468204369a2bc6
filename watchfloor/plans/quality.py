"""Data quality queries for the alert landing tables."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import audits, quality, revisions
from watchfloor.plans import inputs
from watchfloor.plans.sql import (
    IS_VALID,
    LATEST_REVISIONS,
    SLA_TARGET,
    SOURCE_COLUMNS,
    WITH_ALERTS,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import ALERT_SCHEMA
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.scratch import new_scratch_path
from watchfloor.sources.stores import ParquetStore

_FAULTS = """
SELECT *,
    alert_id IS NULL AS missing_id,
    alert_timestamp IS NULL AS missing_timestamp,
    severity IS NULL OR severity NOT IN ('Critical', 'High', 'Medium', 'Low') AS bad_severity,
    time_to_triage_minutes IS NULL OR time_to_triage_minutes < 0 AS bad_triage_time
FROM alerts"""


def valid_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts with an ID, a timestamp, a valid severity and a non-negative triage time."""
    return inputs.valid(spark, data_dir, policy).selectExpr(*ALERT_SCHEMA.names)


VALID_ALERTS_SQL = f"SELECT {SOURCE_COLUMNS} FROM alerts WHERE {IS_VALID}"


def quarantined_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write invalid alerts and their failed rules to a quarantine table and return its contents."""
    invalid_df = quality.quarantined_alerts(
        read_landing(spark, data_dir, "alerts"), policy.quality_rules
    )
    return ParquetStore(spark, new_scratch_path(spark, "audit")).write(
        "quarantine", invalid_df.hint("rebalance")
    )


QUARANTINED_ALERTS_SQL = f"""
SELECT {SOURCE_COLUMNS}, received_at, list_where(
    ['missing_id', 'missing_timestamp', 'bad_severity', 'bad_triage_time'],
    [missing_id, missing_timestamp, bad_severity, bad_triage_time]
) AS dq_reasons
FROM ({_FAULTS}) WHERE len(dq_reasons) > 0"""


def quality_rule_report(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count failures of each quality rule by arrival date and source system to identify broken feeds."""
    return audits.build_quality_rule_report(
        read_landing(spark, data_dir, "alerts"), policy.quality_rules
    )


QUALITY_RULE_REPORT_SQL = f"""
SELECT received_at::DATE AS received_date, source_system,
    count(*) AS row_count,
    count(*) FILTER ({IS_VALID}) AS valid_count,
    row_count - valid_count AS quarantined_count,
    count(*) FILTER (missing_id) AS missing_id_count,
    count(*) FILTER (missing_timestamp) AS missing_timestamp_count,
    count(*) FILTER (bad_severity) AS bad_severity_count,
    count(*) FILTER (bad_triage_time) AS bad_triage_time_count
FROM ({_FAULTS}) GROUP BY 1, 2"""


def quarantine_recovery(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rejected alerts by source and outcome: redelivered, revised, repairable, awaiting triage or lost."""
    alerts, alert_revisions = (
        read_landing(spark, data_dir, name) for name in ("alerts", "alert_revisions")
    )
    return audits.quarantine_recovery(alerts, alert_revisions, policy.quality_rules)


_LATER_VERSION = f"""AS later WHERE {IS_VALID} AND later.alert_id = rejected.alert_id
    AND later.source_system IS NOT DISTINCT FROM rejected.source_system
    AND later.asset_id IS NOT DISTINCT FROM rejected.asset_id AND later.received_at > rejected.received_at"""

QUARANTINE_RECOVERY_SQL = f"""
SELECT source_system,
    CASE WHEN EXISTS (FROM alerts {_LATER_VERSION}) THEN 'redelivered'
         WHEN EXISTS (FROM alert_revisions {_LATER_VERSION}) THEN 'revised'
         WHEN is_sound AND NOT bad_triage_time THEN 'repairable'
         WHEN is_sound AND time_to_triage_minutes IS NULL AND status IN ('Open', 'In Progress') THEN 'awaiting_triage'
         ELSE 'lost' END AS outcome,
    count(*) AS rejected_count
FROM (
    SELECT *, NOT (missing_id OR missing_timestamp)
        AND lower(trim(severity)) IN ('critical', 'high', 'medium', 'low') AS is_sound
    FROM ({_FAULTS}) WHERE ({IS_VALID}) IS NOT TRUE
) AS rejected GROUP BY 1, 2"""


def duplicate_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs across valid and invalid alerts, distinguishing conflicts from exact duplicates."""
    return audits.duplicate_alert_audit(read_landing(spark, data_dir, "alerts"))


DUPLICATE_ALERT_AUDIT_SQL = f"""
SELECT alert_id, count(*) AS delivery_count, count(DISTINCT row({SOURCE_COLUMNS})) AS version_count,
    version_count > 1 AS is_conflict, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM alerts WHERE alert_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def dimension_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report null or unmatched asset and analyst keys in valid alerts, and unreferenced dimension rows."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    return audits.dimension_coverage(
        quality.filter_valid_alerts(alerts, policy.quality_rules), assets, roster
    )


DIMENSION_COVERAGE_SQL = f"""{WITH_ALERTS}, named AS (
    SELECT 'asset' AS dimension, asset_id AS key_value, count(*) AS alert_count FROM valid GROUP BY ALL
    UNION ALL SELECT 'analyst', assigned_analyst, count(*) FROM valid GROUP BY ALL
), listed AS (
    SELECT 'asset' AS dimension, asset_id AS key_value FROM assets UNION ALL SELECT 'analyst', analyst_id FROM analysts
)
SELECT dimension, key_value, if(key_value IS NULL, 'missing_key', 'unlisted') AS problem, alert_count
FROM named ANTI JOIN listed USING (dimension, key_value)
UNION ALL SELECT *, 'unused', 0 FROM listed ANTI JOIN named USING (dimension, key_value)"""


def late_arrival_report(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the arrival delay of valid alerts in days per source system, to size the refresh lookback window."""
    return audits.late_arrival_report(inputs.valid(spark, data_dir, policy))


LATE_ARRIVAL_REPORT_SQL = f"""{WITH_ALERTS}
SELECT *, 100 * sum(alert_count) OVER (PARTITION BY source_system ORDER BY days_late)
    / sum(alert_count) OVER (PARTITION BY source_system) AS arrived_pct
FROM (
    SELECT source_system, (received_at::DATE - alert_date)::INT AS days_late, count(*) AS alert_count
    FROM valid GROUP BY ALL
)"""


def revision_changes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count revised alerts per source that were closed or changed analyst, severity, verdict or timestamp."""
    valid_revisions = quality.filter_valid_alerts(
        read_landing(spark, data_dir, "alert_revisions"), policy.quality_rules
    )
    return revisions.revision_changes(
        inputs.valid(spark, data_dir, policy), valid_revisions
    )


REVISION_CHANGES_SQL = f"""{WITH_ALERTS}, latest AS (
    SELECT *, {SLA_TARGET} AS sla_target_minutes FROM ({LATEST_REVISIONS})
), was AS (
    SELECT * FROM valid QUALIFY 1 = row_number() OVER (
        PARTITION BY alert_id ORDER BY received_at, alert_timestamp, severity,
            assigned_analyst NULLS FIRST, status NULLS FIRST, false_positive NULLS FIRST
    )
)
SELECT latest.source_system, count(*) AS revised_count, count(*) - count(was.alert_id) AS unknown_count,
    count(*) FILTER (was.status IN ('Open', 'In Progress') AND latest.status = 'Closed') AS closed_count,
    count(was.alert_id) FILTER (was.assigned_analyst IS DISTINCT FROM latest.assigned_analyst) AS reassigned_count,
    count(*) FILTER (latest.sla_target_minutes < was.sla_target_minutes) AS escalated_count,
    count(*) FILTER (latest.sla_target_minutes > was.sla_target_minutes) AS downgraded_count,
    count(*) FILTER (latest.false_positive != was.false_positive) AS overturned_count,
    count(*) FILTER (latest.alert_timestamp != was.alert_timestamp) AS redated_count
FROM latest LEFT JOIN was ON was.alert_id = latest.alert_id GROUP BY 1"""
