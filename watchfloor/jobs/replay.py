"""Repair quarantined alerts and replay them into the curated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators.enrich import add_calendar_fields, alerts_enriched
from watchfloor.operators.quality import (
    quarantined_alerts,
    normalize_severity,
    filter_valid_alerts,
)
from watchfloor.operators.summaries import (
    build_summary_tables,
    build_summary_aggregates,
)
from watchfloor.operators.tally import MEASURES, aggregate_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    ENRICHED_ALERT_SCHEMA,
    LANDING_SCHEMAS,
    REJECTED_ALERT_SCHEMA,
    STRING,
    table,
)
from watchfloor.sources.partitioned import BatchTable, collect_distinct_dates
from watchfloor.sources.publication import AtomicTableSet

READMITTED_ALERT = table(*LANDING_SCHEMAS["alerts"], original_severity=STRING)

_QUARANTINED = table(*REJECTED_ALERT_SCHEMA, original_severity=STRING)
_COUNT_TABLES = ("tally_by_origin", "tally_by_owner")


class ReplayableLoad:
    """Curated tables that support incremental replay of quarantined alerts without a full reload.

    Each replay appends one batch to ``alerts_enriched`` and the ``readmitted`` audit table. The quarantine,
    the five summaries and their underlying aggregates are published atomically as the last step. Retrying
    an interrupted replay therefore reads the same quarantine and overwrites the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        assets: DataFrame,
        roster: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.assets = assets
        self.roster = roster
        self.policy = policy
        self.enriched = BatchTable(
            spark, f"{output_dir}/alerts_enriched", ENRICHED_ALERT_SCHEMA
        )
        self.readmitted = BatchTable(
            spark, f"{output_dir}/readmitted", READMITTED_ALERT
        )
        self.publication = AtomicTableSet(spark, f"{output_dir}/published")

    def quarantine(self) -> DataFrame:
        """Return the rows that still fail validation, with their remaining rejection reasons."""
        return self.publication.read("quarantine", _QUARANTINED)

    def load(self, alerts: DataFrame) -> None:
        """Run the initial load. This is a no-op if a version has already been published."""
        if not self.publication.version():
            self._admit(alerts.withColumn("original_severity", F.col("severity")))

    def replay(self) -> None:
        """Normalize severities in the quarantine and move rows that now pass validation to the curated tables."""
        normalized_alerts = normalize_severity(self.quarantine())
        valid_alerts = filter_valid_alerts(normalized_alerts, self.policy.quality_rules)
        if not (
            valid_alerts.isEmpty()
            and normalized_alerts.exceptAll(self.quarantine()).isEmpty()
        ):
            self.readmitted.write(self.publication.version(), valid_alerts)
            self._admit(normalized_alerts)

    def daily_report(self) -> DataFrame:
        """Count total, readmitted and SLA-breached alerts by date, source system and severity."""
        return (
            self.enriched.read()
            .groupBy("alert_date", "source_system", "severity")
            .agg(
                F.count("*").alias("alert_count"),
                F.count_if(F.col("batch_id") > 0).alias("readmitted_count"),
                F.count_if("sla_breached_calc").alias("breached_count"),
            )
        )

    def _admit(self, alerts: DataFrame) -> None:
        batch_id = self.publication.version()
        rules = self.policy.quality_rules
        valid_alerts = filter_valid_alerts(alerts, rules)
        enriched_batch = alerts_enriched(
            valid_alerts, self.assets, self.roster, self.policy, by_date=True
        )
        self.enriched.write(batch_id, enriched_batch, gathered=True)
        stored_batch = self.enriched.read(
            collect_distinct_dates(add_calendar_fields(valid_alerts))
        ).filter(F.col("batch_id") == batch_id)
        aggregates = self._add_to_stored(build_summary_aggregates(stored_batch))
        quarantine = quarantined_alerts(alerts, rules)
        with self.publication.publish() as store:
            store.write_all(
                {
                    "quarantine": quarantine,
                    **aggregates,
                    **build_summary_tables(*aggregates.values()),
                }
            )

    def _add_to_stored(
        self, batch_aggregates: Sequence[DataFrame]
    ) -> dict[str, DataFrame]:
        return {
            name: aggregate_alerts(
                df.union(self.publication.read(name, df.schema)),
                *df.drop(*MEASURES).columns,
            )
            for name, df in zip(_COUNT_TABLES, batch_aggregates, strict=True)
        }
