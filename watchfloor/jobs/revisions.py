"""Upsert revisions into the alerts table and publish the alert version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.concurrency import run_concurrently
from watchfloor.operators.enrich import add_calendar_fields
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.operators.revisions import get_latest_revisions, build_version_history
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    ALERT_SCHEMA,
    LONG,
    REJECTED_REVISION_SCHEMA,
    REVISED_ALERT_SCHEMA,
    table,
)
from watchfloor.sources.files import list_folder
from watchfloor.sources.partitioned import (
    BatchTable,
    collect_distinct_dates,
    filter_by_dates,
)
from watchfloor.sources.publication import AtomicPartitionedTable
from watchfloor.sources.scratch import materialize, staged
from watchfloor.sources.stores import TableStore

_REVISION = table(*ALERT_SCHEMA, revision_id=LONG)


class RevisedAlerts:
    """A date-partitioned, merge-on-read ``alerts`` table with its ``revision_log`` and ``revision_quarantine``.

    An alert's latest revision replaces all its existing rows, unless one of them is at least as recent.
    Batches are idempotent and can be applied in any order. Revisions are visible to ``read`` as soon
    as they are logged, so compaction into the date partitions can be deferred.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.rules = policy.quality_rules
        self.table = AtomicPartitionedTable(
            spark, f"{output_dir}/alerts", REVISED_ALERT_SCHEMA
        )
        self.quarantine = BatchTable(
            spark, f"{output_dir}/revision_quarantine", REJECTED_REVISION_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the current alerts with the ten source columns and ``revision_id`` (null if never revised)."""
        alerts = self.table.read()
        if self.pending_batches():
            alerts = _upsert_revisions(
                materialize(
                    _get_pending_revisions(materialize(self._newest_pending()), alerts)
                ),
                alerts,
            )
        return alerts.drop("alert_date")

    def load(self, alerts: DataFrame) -> None:
        """Overwrite the table with the valid rows of ``alerts``."""
        valid_alerts = add_calendar_fields(filter_valid_alerts(alerts, self.rules))
        self.table.replace_dates(
            None,
            valid_alerts.withColumn("revision_id", F.lit(None).cast("long")),
            collect_distinct_dates(valid_alerts),
        )

    def merge(self, revisions: DataFrame, batch_id: int) -> None:
        """Append a batch to the revision log and compact it immediately."""
        self.append(revisions, batch_id)
        self.fold()

    def append(self, revisions: DataFrame, batch_id: int) -> None:
        """Log each alert's latest valid revision and quarantine invalid revisions, without reading existing rows.

        A given ``batch_id`` must always identify the same revisions.
        """
        valid_revisions = filter_valid_alerts(revisions, self.rules).select(
            *_REVISION.names
        )
        run_concurrently(
            self.spark,
            lambda: self._pending().write(
                batch_id, get_latest_revisions(valid_revisions)
            ),
            lambda: self.quarantine.write(
                batch_id, quarantined_alerts(revisions, self.rules)
            ),
        )

    def pending_batches(self) -> int:
        """Return the number of logged batches awaiting compaction."""
        return len(list_folder(self.spark, self._pending().path))

    def fold(self) -> None:
        """Compact the revision log into the table.

        Revised alerts are located with a two-column scan, and only their old and new date partitions are rewritten.
        """
        existing_alerts = self.table.read()
        with staged(self._newest_pending()) as latest_revisions, staged(
            _get_pending_revisions(latest_revisions, existing_alerts)
        ) as updates:
            affected_dates = collect_distinct_dates(
                updates.selectExpr("explode(old_dates) AS alert_date").union(
                    updates.select("alert_date")
                )
            )
            merged_alerts = _upsert_revisions(
                updates, filter_by_dates(existing_alerts, affected_dates)
            )
            self.table.replace_dates(
                affected_dates, merged_alerts, collect_distinct_dates(merged_alerts)
            )

    def _pending(self) -> BatchTable:
        """Return the revision log. Each table version has its own, so committing a compaction also retires its log."""
        version = self.table.manifest.version()
        return BatchTable(
            self.spark,
            f"{self.output_dir}/revision_log/after_version={version}",
            _REVISION,
        )

    def _newest_pending(self) -> DataFrame:
        return add_calendar_fields(
            get_latest_revisions(self._pending().read().drop("batch_id"))
        )


def publish_version_history(
    alerts: DataFrame,
    revisions: DataFrame,
    store: TableStore,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite ``alert_versions`` and the quarantine tables for both inputs, and return the stored history.

    Use ``operators.revisions.get_alerts_as_of`` for point-in-time queries on the result.
    """
    rules = policy.quality_rules
    tables = {
        "alert_versions": build_version_history(
            filter_valid_alerts(alerts, rules), filter_valid_alerts(revisions, rules)
        ),
        "quarantine": quarantined_alerts(alerts, rules),
        "revision_quarantine": quarantined_alerts(revisions, rules),
    }
    return store.write_all(tables)["alert_versions"]


def _get_pending_revisions(
    latest_revisions: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Return revisions newer than the stored version, with each alert's current partitions in ``old_dates``."""
    stored_versions = (
        lookup_join(
            existing_alerts,
            latest_revisions.select("alert_id"),
            ["alert_id"],
            "left_semi",
        )
        .groupBy("alert_id")
        .agg(
            F.max("revision_id").alias("stored_revision"),
            F.collect_set("alert_date").alias("old_dates"),
        )
    )
    return latest_revisions.join(stored_versions, "alert_id", "left").filter(
        "stored_revision IS NULL OR revision_id > stored_revision"
    )


def _upsert_revisions(updates: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    unchanged_alerts = lookup_join(
        existing_alerts, updates.select("alert_id"), ["alert_id"], "left_anti"
    )
    return unchanged_alerts.unionByName(updates.select(*REVISED_ALERT_SCHEMA.names))
