"""Per-stage and end-to-end tests for the corpus pipeline. The password is synthetic."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import values
from tests.llm.corpus import make_documents, replace_words, generate_text, write_corpus
from watchfloor.llm.tokens import DEFAULT_TOKENIZER
from watchfloor.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200), "en") for doc_id in range(10)]


def test_applies_stages_in_order(spark, tmp_path):
    text = generate_text(20, 200)
    dirty_docs = [
        (20, text.upper(), "en"),
        (21, text, "en"),
        (22, replace_words(text, 50), "en"),
        (23, text, "en"),
        (24, f"{generate_text(24)} {BENCHMARK_ITEM}", "en"),
        (25, f"{generate_text(25, 200)} password=hunter22", "en"),
        (26, None, None),
    ]
    pieces = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=CLEAN_DOCS + dirty_docs, benchmark=[(0, BENCHMARK_ITEM)]
        ),
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokens_by_doc = {
        row.doc_id: np.frombuffer(row.token_bytes, "<u4").tolist()
        for row in pieces.collect()
    }
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {doc_id: text for doc_id, text, _ in CLEAN_DOCS} | {
        21: text,
        25: f"{generate_text(25, 200)} [SECRET]",
    }


def test_cleaning_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(0, BENCHMARK_ITEM)])
    edge_cases = [
        (None, generate_text(30)),
        (31, None),
        (32, ""),
        (33, generate_text(33)),
        (33, generate_text(33)),
        (34, generate_text(34, 30_000)),
    ]
    docs = materialize(make_documents(spark, CLEAN_DOCS + edge_cases))
    expected = {
        "quality_rules": [None, 33, 33, 34],
        "near_duplicates": [None, 31, 33, 34],
        "decontamination": [None, 31, 32, 33, 33, 34],
        "secret_scan": [None, 31, 32, 33, 33, 34],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        assert Counter(values(result, "doc_id")) == Counter(
            [*range(len(CLEAN_DOCS)), *expected[name]]
        )


def test_main_prints_row_count_and_output_path_per_stage(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("decontamination", corpus_pipeline.drop_benchmark_leaks)],
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*CLEAN_DOCS, (20, BENCHMARK_ITEM)],
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    corpus_pipeline.main([corpus_dir, str(tmp_path / "out")])
    assert (
        capsys.readouterr().out
        == f"decontamination: 10 rows in {tmp_path}/out/1_decontamination/attempt_1\n"
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
