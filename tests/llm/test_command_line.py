"""Tests for the corpus query CLI."""

import pytest

from tests.llm.corpus import write_corpus
from watchfloor.llm.__main__ import QUERIES, main


def test_query_writes_all_result_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(30)]
    )
    main(["secret_spans", corpus_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out/secret_spans")).count() == 30


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        len(QUERIES) == 10
        and all(f"{name}: " in help_text for name in QUERIES)
        and "None" not in help_text
    )
