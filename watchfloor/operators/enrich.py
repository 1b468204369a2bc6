"""Enrich alerts with asset attributes, analyst shifts, calendar fields and SLA fields."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.clock import minutes_between, timestamp_literal
from watchfloor.operators.joins import (
    make_broadcast_joiner,
    make_lookup_joiner,
    salted_join_by_date,
)
from watchfloor.operators.tally import aggregate_alerts
from watchfloor.policy import (
    DEFAULT_POLICY,
    FALLBACK_SLA_MINUTES,
    FIRST_BUSINESS_HOUR,
    HIGH_SEVERITIES,
    LAST_BUSINESS_HOUR,
    SLA_TARGET_MINUTES,
    Policy,
)
from watchfloor.schemas import ASSET_SCHEMA, ENRICHED_ALERT_SCHEMA
from watchfloor.sources.partitioned import rebalance_by_date

Enricher = Callable[[DataFrame], DataFrame]


def add_calendar_fields(alerts: DataFrame) -> DataFrame:
    """Add ``alert_date`` and ``alert_hour`` (0 to 23) from the alert's wall-clock timestamp."""
    return alerts.withColumns(
        {
            "alert_date": F.to_date("alert_timestamp"),
            "alert_hour": F.hour("alert_timestamp"),
        }
    )


def flag_business_hours(
    alerts: DataFrame, first: int = FIRST_BUSINESS_HOUR, last: int = LAST_BUSINESS_HOUR
) -> DataFrame:
    """Add ``is_business_hours``, true when ``alert_hour`` is between ``first`` and ``last`` inclusive."""
    return alerts.withColumn(
        "is_business_hours", F.expr(f"alert_hour BETWEEN {first:d} AND {last:d}")
    )


def lookup_column(
    df: DataFrame,
    key: str,
    mapping: Mapping,
    output_column: str,
    default: object = None,
) -> DataFrame:
    """Add ``output_column`` with the mapped value of ``key``, or ``default`` if the key is unmapped or null."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    lookup_exprs = [F.try_element_at(lookup_map, key)] if mapping else []
    return df.withColumn(output_column, F.coalesce(*lookup_exprs, F.lit(default)))


def add_sla_target(
    alerts: DataFrame,
    targets: Mapping[str, int] = SLA_TARGET_MINUTES,
    default: int | None = FALLBACK_SLA_MINUTES,
) -> DataFrame:
    """Add ``sla_target_minutes`` by severity."""
    return lookup_column(alerts, "severity", targets, "sla_target_minutes", default)


def flag_sla_breach(alerts: DataFrame) -> DataFrame:
    """Add ``sla_breached_calc``, true when triage time exceeds the target. Meeting it exactly is not a breach."""
    return alerts.withColumn(
        "sla_breached_calc", F.expr("time_to_triage_minutes > sla_target_minutes")
    )


def flag_high_severity(
    alerts: DataFrame, severities: tuple[str, ...] = HIGH_SEVERITIES
) -> DataFrame:
    """Add ``is_high_severity``."""
    return alerts.withColumn("is_high_severity", F.col("severity").isin(*severities))


def add_alert_age(alerts: DataFrame, as_of: date) -> DataFrame:
    """Add ``alert_age_minutes``, the whole minutes from the alert timestamp to ``as_of`` (negative for later alerts)."""
    return alerts.withColumn(
        "alert_age_minutes",
        minutes_between(F.col("alert_timestamp"), timestamp_literal(as_of)),
    )


def add_derived_fields(alerts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the columns that require no join: calendar fields, the SLA target and the SLA breach flag."""
    return (
        alerts.transform(add_calendar_fields)
        .transform(
            flag_business_hours, policy.first_business_hour, policy.last_business_hour
        )
        .transform(add_sla_target, policy.sla_targets, policy.fallback_sla_minutes)
        .transform(flag_sla_breach)
    )


def select_roster_shifts(roster: DataFrame) -> DataFrame:
    """Select the roster's analyst and shift columns, renamed to match the alert columns."""
    return roster.selectExpr("analyst_id AS assigned_analyst", "shift AS analyst_shift")


def join_assets(alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the asset's criticality, business unit and region, or nulls if the asset is not in the inventory.

    Duplicate asset IDs in the inventory duplicate the matching alerts. Use ``audits.with_key_count`` to find them.
    """
    return _make_asset_joiner(assets)(alerts)


def join_roster(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``analyst_shift``, or null if the analyst is not in the roster."""
    return _make_roster_joiner(roster)(alerts)


def alerts_enriched(
    valid: DataFrame,
    assets: DataFrame,
    roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by_date: bool = False,
) -> DataFrame:
    """Enrich valid alerts with asset and shift attributes, calendar fields and the SLA breach flag.

    If ``by_date`` is set, use ``enricher_by_date`` to cluster the rows for a date-partitioned write.
    """
    enrich = (enricher_by_date if by_date else enricher)(assets, roster, policy)
    return enrich(valid).selectExpr(*ENRICHED_ALERT_SCHEMA.names)


def enricher(
    assets: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Enricher:
    """Return a function that adds the ``alerts_enriched`` columns to each batch. Both static tables are sized only once."""
    roster_joiner = _make_roster_joiner(roster)
    asset_joiner = _make_asset_joiner(assets)
    return lambda valid: add_derived_fields(asset_joiner(roster_joiner(valid)), policy)


def enricher_by_date(
    assets: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Enricher:
    """Return an ``enricher`` that also clusters each date's rows into a few partitions for a date-partitioned write.

    If the inventory is too large to broadcast, the join and the clustering share a single shuffle of the alerts.
    """
    inventory = assets.select(*ASSET_SCHEMA.names)
    roster_joiner = _make_roster_joiner(roster)
    asset_joiner = make_broadcast_joiner(inventory, ["asset_id"])

    def enrich(valid: DataFrame) -> DataFrame:
        if asset_joiner:
            return rebalance_by_date(
                add_derived_fields(asset_joiner(roster_joiner(valid)), policy)
            )
        joined = salted_join_by_date(
            roster_joiner(valid), inventory, ["asset_id"], F.to_date("alert_timestamp")
        )
        return add_derived_fields(joined, policy)

    return enrich


def aggregate_by_asset(
    alerts: DataFrame, assets: DataFrame, how: str = "left"
) -> DataFrame:
    """Aggregate alerts by asset and join the inventory attributes.

    Aggregating first reduces every asset to one row, so hot keys cannot skew the join.
    """
    return aggregate_alerts(alerts, "asset_id").join(
        assets.select(*ASSET_SCHEMA.names), "asset_id", how
    )


def aggregate_by_analyst(
    alerts: DataFrame, roster: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate alerts by analyst and any additional keys, then join the analyst's shift."""
    return aggregate_alerts(alerts, "assigned_analyst", *keys).join(
        select_roster_shifts(roster), "assigned_analyst", "left"
    )


def _make_asset_joiner(assets: DataFrame) -> Enricher:
    return make_lookup_joiner(assets.select(*ASSET_SCHEMA.names), ["asset_id"])


def _make_roster_joiner(roster: DataFrame) -> Enricher:
    return make_lookup_joiner(select_roster_shifts(roster), ["assigned_analyst"])
