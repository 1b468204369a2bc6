"""Base class for streaming jobs: output directory, checkpointing and query lifecycle."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchfloor.policy import DEFAULT_POLICY, Policy


class StreamJob(ABC):
    """A streaming job that maintains tables in ``output_dir`` and resumes from checkpoints stored there.

    Spark replays the in-flight micro-batch after a restart, so ``store_batch`` must be idempotent.
    """

    # Number of state store partitions. Defaults to the session's shuffle partition count.
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.policy = policy

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {"batches": stream.writeStream.foreachBatch(self.store_batch)}

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Process all available data and return the result.

        With an interval such as ``trigger_interval="5 minutes"``, the job runs until it is stopped or fails.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        if self.state_partitions:
            stream = _with_shuffle_partitions(stream, self.state_partitions)
        queries: list[StreamingQuery] = []
        try:
            for name, writer in self.writers(stream).items():
                checkpoint_dir = f"{self.output_dir}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()


def _with_shuffle_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind the stream to an isolated session so its shuffle partition count does not affect other threads' plans."""
    shared_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for key, value in (
        shared_session.conf.getAll | {"spark.sql.shuffle.partitions": num_partitions}
    ).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
