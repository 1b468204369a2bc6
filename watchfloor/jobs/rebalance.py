"""Job that plans reassignments to balance unfinished alerts within each shift."""

from pyspark.sql import DataFrame

from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.operators.workload import workload_moves, workload_targets
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.stores import ParquetStore


def plan_rebalance(
    alerts: DataFrame,
    roster: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Overwrite ``workload_targets`` (per analyst) and ``workload_moves`` (per alert), and return the stored tables."""
    store = ParquetStore(alerts.sparkSession, output_dir)
    valid_df = filter_valid_alerts(alerts, policy.quality_rules)
    targets_df = store.write("workload_targets", workload_targets(valid_df, roster))
    reassignments_df = store.write(
        "workload_moves", workload_moves(valid_df, targets_df)
    )
    return {"workload_targets": targets_df, "workload_moves": reassignments_df}
