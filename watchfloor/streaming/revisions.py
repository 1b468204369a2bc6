"""Maintain the latest version of each alert from a stream of revisions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.jobs.revisions import RevisedAlerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.streaming.job import StreamJob


class RevisionStream(StreamJob):
    """Upserts each micro-batch into the output directory's ``RevisedAlerts``, which may start empty or preloaded.

    Each micro-batch appends only its own rows. Compaction reads the stored history once per ``fold_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: Policy = DEFAULT_POLICY,
        fold_every: int = 100,
    ):
        super().__init__(spark, output_dir, policy)
        self.alerts = RevisedAlerts(spark, output_dir, policy)
        self.fold_every = fold_every

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch, batch_id)
        if self.alerts.pending_batches() >= self.fold_every:
            self.alerts.fold()

    def result(self) -> DataFrame:
        return self.alerts.read()
