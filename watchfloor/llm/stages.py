"""Run corpus pipeline stages with checkpointing so that interrupted runs can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchfloor.llm.tables import read_table
from watchfloor.sources.files import exists, list_folder, touch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SUCCESS_MARKER = "_finished"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Apply the stages to ``documents`` in order and return their Parquet output paths by stage name.

    Stages already completed in ``output_dir`` are skipped, so use a separate directory for each corpus
    and stage list. Each attempt writes to a new subdirectory; output from failed attempts is ignored
    but not deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    output_paths = {}
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"{output_dir}/{stage_number}_{name}"
        attempts = [
            f"{stage_dir}/{attempt}" for attempt in list_folder(spark, stage_dir)
        ]
        path = next(
            (
                attempt
                for attempt in attempts
                if exists(spark, f"{attempt}/{_SUCCESS_MARKER}")
            ),
            None,
        )
        if path is None:
            path = f"{stage_dir}/attempt_{len(attempts) + 1}"
            stage(spark, docs, data_dir).write.parquet(path)
            touch(spark, f"{path}/{_SUCCESS_MARKER}")
        docs, output_paths[name] = spark.read.parquet(path), path
    return output_paths
