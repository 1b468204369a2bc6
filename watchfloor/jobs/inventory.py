"""SCD Type 2 history of the asset inventory, for point-in-time lookups of each alert's unit and tier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.clock import timestamp_literal
from watchfloor.operators.enrich import add_calendar_fields
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import ASSET_SCHEMA, TIMESTAMP_NTZ, table
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.stores import ParquetStore

ASSET_VERSION = table(*ASSET_SCHEMA, valid_from=TIMESTAMP_NTZ, valid_to=TIMESTAMP_NTZ)

_ATTRIBUTES = [name for name in ASSET_SCHEMA.names if name != "asset_id"]
_SNAPSHOT = table(taken_at=TIMESTAMP_NTZ)


def get_latest_asset_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate ``parse_archived_records`` output to the latest record per asset, by file name and line number."""
    sortable_record = F.struct("file_name", "line_no", *_ATTRIBUTES)
    latest_df = (
        records_df.filter("asset_id IS NOT NULL")
        .groupBy("asset_id")
        .agg(F.max(sortable_record).alias("last"))
    )
    return latest_df.select("asset_id", *(f"last.{name}" for name in _ATTRIBUTES))


class InventoryHistory:
    """Stored asset history. Each version is valid over ``[valid_from, valid_to)``; a null bound means unbounded."""

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.publication = AtomicTableSet(spark, f"{output_dir}/inventory")
        self.store = ParquetStore(spark, output_dir)
        self.rules = policy.quality_rules

    def versions(self) -> DataFrame:
        """Return one row per asset version."""
        return self.publication.read("asset_versions", ASSET_VERSION)

    def submit(self, snapshot_df: DataFrame, taken_at: date) -> None:
        """Merge a full inventory snapshot with unique asset IDs. The first snapshot gets a null ``valid_from``.

        Closes the current versions of changed and removed assets, and inserts versions for changed and new
        ones. Resubmitting a ``taken_at`` is a no-op; any other out-of-order snapshot raises ``ValueError``.
        """
        snapshot_ts = timestamp_literal(taken_at)
        log_df = self.publication.read("snapshots", _SNAPSHOT)
        is_duplicate, is_out_of_order = log_df.select(
            F.bool_or(log_df.taken_at == snapshot_ts),
            F.bool_or(log_df.taken_at > snapshot_ts),
        ).first()
        if is_duplicate:
            return
        if is_out_of_order:
            raise ValueError(
                f"A snapshot later than {taken_at} has already been merged"
            )
        versions_df = self.versions()
        attributes = F.struct(*_ATTRIBUTES)
        current_df = versions_df.filter("valid_to IS NULL").select(
            "asset_id", "valid_from", attributes.alias("old")
        )
        incoming_df = snapshot_df.filter("asset_id IS NOT NULL").select(
            "asset_id", attributes.alias("new")
        )
        timestamp_cols = {
            "moment": snapshot_ts,
            "start": F.when(F.lit(self.publication.version() > 0), snapshot_ts),
        }
        candidates_df = (
            current_df.join(incoming_df, "asset_id", "full")
            .withColumns(timestamp_cols)
            .selectExpr(
                "asset_id",
                """stack(2,
                old, valid_from, if(old <=> new, NULL, moment),
                if(old <=> new, NULL, new), start, NULL
            ) AS (attributes, valid_from, valid_to)""",
            )
        )
        merged_df = candidates_df.filter("attributes IS NOT NULL").select(
            "asset_id", "attributes.*", "valid_from", "valid_to"
        )
        with self.publication.publish() as store:
            store.write(
                "asset_versions",
                union_sources(versions_df.filter("valid_to IS NOT NULL"), merged_df),
            )
            store.write(
                "snapshots",
                log_df.union(store.spark.range(1).select(snapshot_ts)).coalesce(1),
            )

    def attribute(self, alerts: DataFrame) -> DataFrame:
        """Overwrite ``quarantine`` and ``alerts_with_inventory``, and return the stored ``alerts_with_inventory``.

        Each valid alert gets the attributes and ``valid_from`` of the asset version in effect at its
        ``alert_timestamp``. ``was_listed`` indicates whether a version matched.
        """
        # The collected array is bounded: an asset has at most one version per snapshot.
        history_df = (
            self.versions()
            .groupBy("asset_id")
            .agg(F.collect_list(F.struct("*")).alias("spans"))
        )
        out_of_range_sql = (
            "alert_timestamp < span.valid_from OR alert_timestamp >= span.valid_to"
        )
        matching_versions = F.expr(
            f"filter(spans, span -> ({out_of_range_sql}) IS NOT TRUE)"
        )
        valid_df = add_calendar_fields(filter_valid_alerts(alerts, self.rules))
        joined_df = lookup_join(valid_df, history_df, ["asset_id"]).withColumn(
            "version", F.get(matching_versions, 0)
        )
        version_cols = [f"version.{name}" for name in (*_ATTRIBUTES, "valid_from")]
        self.store.write("quarantine", quarantined_alerts(alerts, self.rules))
        enriched_df = joined_df.selectExpr(
            *valid_df.columns, *version_cols, "version IS NOT NULL AS was_listed"
        )
        return self.store.write("alerts_with_inventory", enriched_df, by_date=True)


def count_alerts_per_version(
    versions_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Add ``alert_count`` to each asset version, counting the alerts ``InventoryHistory.attribute`` matched to it."""
    version_key = F.struct("asset_id", "valid_from").alias("version")
    counts_df = enriched_df.filter("was_listed").groupBy(version_key).count()
    joined_df = versions_df.select("*", version_key).join(counts_df, "version", "left")
    return joined_df.selectExpr(
        *versions_df.columns, "coalesce(count, 0) AS alert_count"
    )
