"""Jobs that build the analysis reports and the scorecard from the curated tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchfloor.operators import findings
from watchfloor.operators.anomalies import select_anomalies, source_volume_anomalies
from watchfloor.operators.scorecard import build_scorecard_payload
from watchfloor.operators.summaries import dataset_span
from watchfloor.operators.tally import aggregate_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.scratch import checkpoint
from watchfloor.sources.stores import TableStore


def analyse(
    curated: Mapping[str, DataFrame],
    report_store: TableStore,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Detect spikes, rank shifts, analysts and source systems, and publish the reports with a ``findings`` summary.

    The wide table is scanned once, for metrics the summary tables cannot provide. Returns the stored reports.
    """
    aggregates_df = checkpoint(
        aggregate_alerts(
            curated["alerts_enriched"], "alert_date", "source_system", "analyst_shift"
        )
    )
    scored_df = source_volume_anomalies(
        curated["daily_volume_by_source"], policy.detector
    )
    ranked_sources_df = findings.rank_sources_by_false_positive_rate(aggregates_df)
    ranked_shifts_df = findings.rank_shifts_by_breach_rate(aggregates_df)
    return report_store.write_all(
        {
            "dataset_span": dataset_span(aggregates_df),
            "detected_anomalies": select_anomalies(scored_df),
            "shift_performance": ranked_shifts_df,
            "top_breach_analysts": findings.get_top_breach_analysts(
                curated["analyst_performance"], policy.top_analysts
            ),
            "false_positives_by_source": ranked_sources_df,
            "findings": findings.summarize_findings(
                curated["kpi_summary"], scored_df, ranked_sources_df, ranked_shifts_df
            ),
        }
    )


def publish_scorecard(
    curated: Mapping[str, DataFrame], output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the single JSON file in the ``scorecard`` subdirectory and return its stored contents."""
    path = f"{output_dir}/scorecard"
    # Checkpoint before overwriting, so the previous scorecard stays available while the computation runs or if it fails.
    payload_df = checkpoint(build_scorecard_payload(curated, policy))
    payload_df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return payload_df.sparkSession.read.schema(payload_df.schema).json(path)
