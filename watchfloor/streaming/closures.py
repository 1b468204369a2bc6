"""Match unresolved alerts with the revisions that close them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.clock import minutes_between
from watchfloor.operators.joins import union_sources
from watchfloor.operators.quality import filter_valid_alerts, filter_valid_pre_triage
from watchfloor.policy import DEFAULT_POLICY, UNRESOLVED_STATUSES, Policy
from watchfloor.schemas import LONG, STRING, TIMESTAMP_NTZ, table
from watchfloor.sources.partitioned import BatchTable
from watchfloor.streaming.job import StreamJob

_CLOSURE_STATE_SCHEMA = table(
    alert_id=STRING,
    fired_at=TIMESTAMP_NTZ,
    closed_at=TIMESTAMP_NTZ,
    first_closing=LONG,
    last_unfinished=LONG,
)


class ClosureStream(StreamJob):
    """Tracks each unresolved alert's time to close, and whether it was reopened, in the ``closures`` table.

    Per-alert state consists of four min/max aggregates that can be merged in any order, so each
    micro-batch appends its partial aggregates and neither stream has to wait for the other.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, output_dir, policy)
        self.progress = BatchTable(
            spark, f"{output_dir}/closures", _CLOSURE_STATE_SCHEMA
        )

    def combine(self, alerts: DataFrame, revisions: DataFrame) -> DataFrame:
        """Union the alert and revision streams into the single input stream for ``run``."""
        rules = self.policy.quality_rules
        is_unresolved = f"status IN {UNRESOLVED_STATUSES}"
        unresolved_alerts = filter_valid_pre_triage(alerts, rules).filter(is_unresolved)
        status_updates = filter_valid_alerts(revisions, rules).selectExpr(
            "alert_id",
            "if(status = 'Closed', received_at, NULL) AS closed_at",
            "if(status = 'Closed', revision_id, NULL) AS first_closing",
            f"if({is_unresolved}, revision_id, NULL) AS last_unfinished",
        )
        return union_sources(
            unresolved_alerts.selectExpr("alert_id", "alert_timestamp AS fired_at"),
            status_updates,
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.progress.write(batch_id, _merge_closure_state(batch_df))

    def result(self) -> DataFrame:
        """Return one row per alert that was ever delivered with an unresolved status."""
        return (
            _merge_closure_state(self.progress.read())
            .filter("fired_at IS NOT NULL")
            .select(
                "alert_id",
                "fired_at",
                "closed_at",
                minutes_between(F.col("fired_at"), F.col("closed_at")).alias(
                    "minutes_to_close"
                ),
                F.expr("(last_unfinished > first_closing) IS TRUE AS was_reopened"),
            )
        )


def _merge_closure_state(state_df: DataFrame) -> DataFrame:
    return state_df.groupBy("alert_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("fired_at", "closed_at", "first_closing")
        ),
        F.max("last_unfinished").alias("last_unfinished"),
    )
