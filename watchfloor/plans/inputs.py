"""Shared input loaders for the named queries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchfloor.concurrency import run_concurrently
from watchfloor.operators.enrich import (
    add_derived_fields,
    alerts_enriched,
    aggregate_by_analyst,
    aggregate_by_asset,
)
from watchfloor.operators.joins import with_file_split
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.operators.summaries import count_daily_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.line_archive import get_archived_file_names, restore_files
from watchfloor.sources.scratch import new_scratch_path

# Default reporting dates; no query depends on the system clock.
# Where a timestamp is needed, a date is interpreted as midnight at the start of that day.
HISTORY_START = date(2025, 1, 6)
PERIOD_END = date(2025, 5, 11)
AS_OF = date(2025, 5, 12)

# Maps each kind of raw export to the landing table that archives it.
LINE_ARCHIVES = {
    "alerts": "alert_csv_lines",
    "assets": "asset_csv_lines",
    "roster": "roster_csv_lines",
}


def valid(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the alerts that pass the data quality rules."""
    return filter_valid_alerts(
        read_landing(spark, data_dir, "alerts"), policy.quality_rules
    )


def load_alerts_with_sla(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load valid alerts with calendar columns and the SLA breach flag, which is sufficient for most queries."""
    return add_derived_fields(valid(spark, data_dir, policy), policy)


def enriched(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the enriched alert table. Filters are pushed down to the alert scan regardless of inventory size."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    return alerts_enriched(
        filter_valid_alerts(with_file_split(alerts), policy.quality_rules),
        assets,
        roster,
        policy,
    )


def load_daily_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count valid alerts per day and source system."""
    return count_daily_alerts(
        load_alerts_with_sla(spark, data_dir, policy), "source_system"
    )


def load_analyst_aggregates(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *group_cols: str,
) -> DataFrame:
    """Aggregate valid alerts by analyst and ``group_cols``, and join each analyst's shift."""
    return aggregate_by_analyst(
        load_alerts_with_sla(spark, data_dir, policy),
        read_landing(spark, data_dir, "analysts"),
        *group_cols,
    )


def load_asset_aggregates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate valid alerts by asset and join the inventory attributes."""
    return aggregate_by_asset(
        load_alerts_with_sla(spark, data_dir, policy),
        read_landing(spark, data_dir, "assets"),
    )


def load_export_names(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the original names of the files written by ``restore_exports``, keyed by export kind."""
    return {
        kind: get_archived_file_names(read_landing(spark, data_dir, table))
        for kind, table in LINE_ARCHIVES.items()
    }


def restore_exports(spark: SparkSession, data_dir: str, *kinds: str) -> str:
    """Restore archived CSV exports to a new directory, with one subdirectory per given kind, and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    archives = {
        kind: read_landing(spark, data_dir, LINE_ARCHIVES[kind]) for kind in kinds
    }
    run_concurrently(
        spark,
        *(
            partial(restore_files, lines, f"{raw_dir}/{kind}")
            for kind, lines in archives.items()
        ),
    )
    return raw_dir
