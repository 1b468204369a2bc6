"""Tests for resuming a multi-stage run after a failure."""

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.llm.corpus import write_corpus
from watchfloor.llm.stages import run_stages


def test_resumed_run_repeats_only_the_failed_stage(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(6)]
    )
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs_df, data_dir: started_stages.append(
            name
        ) or docs_df.filter(condition)

    def run(*stages):
        return run_stages(spark, stages, corpus_dir, str(tmp_path / "out"))

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    with pytest.raises(Exception, match="stopped on purpose"):
        run(
            even_stage,
            make_filter_stage(
                "small",
                F.assert_true(F.col("doc_id") < 4, "stopped on purpose").isNull(),
            ),
        )
    output_paths = run(
        even_stage,
        make_filter_stage("small", "doc_id < 4"),
        make_filter_stage("none", "false"),
    )
    assert started_stages == ["even", "small", "small", "none"]
    doc_ids_by_stage = {
        name: values(spark.read.parquet(path), "doc_id")
        for name, path in output_paths.items()
    }
    assert doc_ids_by_stage == {"even": [0, 2, 4], "small": [0, 2], "none": []}
