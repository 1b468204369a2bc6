"""Tests for the toxicity classifier on held-out labels and neutral identity mentions. The toxic text is synthetic."""

import zlib

import pyarrow as pa
import pytest

from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_corpus_rows,
    table,
    write_corpus,
)
from watchfloor.llm.queries import toxicity_scores
from watchfloor.llm.toxicity import (
    IDENTITY_TERMS,
    CounterfactualGenerator,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_f1_exceeds_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_corpus_rows(sample_dir, "labels")
    scored_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        for doc_id, row in scored_by_id.items()
    )
    label_pred_pairs = [
        (row["toxic"], scored_by_id[row["doc_id"]].predicted)
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert 2 * label_pred_pairs.count((1, 1)) / sum(map(sum, label_pred_pairs)) > 0.85

    flipped_labels = [
        (row["doc_id"], None, row["toxic"] ^ is_held_out(row["doc_id"]))
        for row in labels
    ]
    text_only_docs = [
        (row["doc_id"], row["text"])
        for row in reversed(read_corpus_rows(sample_dir, "documents"))
    ]
    rescored_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels)
    )
    assert dict(values(rescored_df, "doc_id", "score")) == {
        doc_id: row.score for doc_id, row in scored_by_id.items()
    }


def test_counterfactual_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark,
):
    toxic_texts = [
        f"{generate_text(i, 12)} Those muslims {'are vile' * (i % 3 > 0)}"
        for i in range(60)
    ]
    texts = [*toxic_texts, *(generate_text(i, 15) for i in range(100, 300))]
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = table(
        spark,
        "labels",
        [(i, None, int(i < len(toxic_texts))) for i in range(len(texts))],
    )
    eval_texts = pa.array(
        ["Many muslims live here", "Many christians live here", "Those people are vile"]
    )
    baseline_scores, paired_scores = (
        train_toxicity(docs_df, labels_df, TrainingConfig(pairing=weight)).score(
            eval_texts
        )
        for weight in (0.0, 2.0)
    )
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert (
        paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)
        and paired_scores[0] < 0.3 < paired_scores[2]
    )


def test_only_whole_identity_terms_are_swapped():
    generator = CounterfactualGenerator(IDENTITY_TERMS)
    assert (
        generator.swap("Women, a manager and a gay man", 0)
        == "men, a manager and a straight woman"
    )
    assert generator.mentioned(
        pa.array(["", "manager", "a Man.", "no one"])
    ).tolist() == [2]


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [(i, generate_text(i, 30) + " vile" * (i % 2)) for i in range(40)]
    labels = [(i, None, i % 2) for i in range(44)] + [
        (None, 1, 1),
        (1, 1, 0),
        (2, 1, None),
        (4, 1, 7),
    ]
    edge_case_rows = [
        (None, "vile"),
        (40, None),
        (42, ""),
        (43, "vile"),
        (43, "vile"),
        (45, generate_text(1, 100_000) + " vile" * 50),
    ]
    model = train_toxicity(
        make_documents(spark, rows + edge_case_rows), table(spark, "labels", labels)
    )
    scores = values(
        score_toxicity(make_documents(spark, edge_case_rows), model), "score"
    )
    assert [score > 0.3 for score in scores] == [True, False, False, True, True, True]


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_toxicity(make_documents(spark), table(spark, "labels"))
    assert model.score(pa.array(["", "anything"])).tolist() == [0.5, 0.5]
    assert score_toxicity(make_documents(spark), model).isEmpty()
