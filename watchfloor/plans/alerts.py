"""Queries that return one row per alert."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import enrich
from watchfloor.operators.ordering import number_rows
from watchfloor.plans import inputs
from watchfloor.plans.inputs import AS_OF
from watchfloor.plans.sql import SLA_TARGET, WITH_ALERTS
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import ENRICHED_ALERT_SCHEMA
from watchfloor.sources.landing import read_inputs


def alerts_enriched(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the wide table: valid alerts with asset and shift attributes, calendar fields and the SLA breach flag."""
    return inputs.enriched(spark, data_dir, policy)


ALERTS_ENRICHED_SQL = (
    f"{WITH_ALERTS} SELECT {', '.join(ENRICHED_ALERT_SCHEMA.names)} FROM enriched"
)


def lookup_sla_policy(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all alerts, valid or not, with shift and SLA target. Unknown severities get a null target and no breach."""
    alerts, _, roster = read_inputs(spark, data_dir)
    alerts_with_targets = enrich.add_sla_target(
        enrich.join_roster(alerts, roster), policy.sla_targets, default=None
    )
    return enrich.flag_sla_breach(alerts_with_targets).selectExpr(
        "alert_id",
        "assigned_analyst",
        "severity",
        "time_to_triage_minutes",
        "analyst_shift",
        "sla_target_minutes",
        "sla_breached_calc IS TRUE AS sla_breached",
    )


LOOKUP_SLA_POLICY_SQL = f"""
SELECT alert_id, assigned_analyst, severity, time_to_triage_minutes, shift AS analyst_shift,
    {SLA_TARGET} AS sla_target_minutes, coalesce(time_to_triage_minutes > sla_target_minutes, false) AS sla_breached
FROM alerts LEFT JOIN analysts ON assigned_analyst = analyst_id"""


def alert_timeline(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, to all valid alerts ordered by timestamp and ID."""
    sort_keys = ("alert_timestamp", "alert_id")
    return number_rows(
        inputs.valid(spark, data_dir, policy).select(*sort_keys), *sort_keys
    )


ALERT_TIMELINE_SQL = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY alert_timestamp, alert_id) AS position, alert_timestamp, alert_id FROM valid"""


def add_alert_age(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each valid alert's age in whole minutes at ``as_of``."""
    alerts = inputs.valid(spark, data_dir, policy).select(
        "alert_id", "alert_timestamp", "status"
    )
    return enrich.add_alert_age(alerts, as_of)


ADD_ALERT_AGE_SQL = f"""{WITH_ALERTS}
SELECT alert_id, alert_timestamp, status,
    (epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(alert_timestamp)) // 60000000 AS alert_age_minutes
FROM valid"""
