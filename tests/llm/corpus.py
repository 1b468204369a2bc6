"""Builders for small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.llm.tables import SCHEMAS

FUNCTION_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und das von zu mit ist".split(),
}

# Column names that the operators use internally and that may also appear in a caller's table.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "quality",
    "spans",
    "pool",
    "node",
    "start",
    "toxic",
    "_bucket",
    "_piece",
    "a.b",
)


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of which are function words of ``lang``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(
            rng.choice("bdfglmnrstv") + rng.choice("aeiou") for _ in range(3)
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, n_words, 12)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def word_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def rows_to_arrow(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a corpus table from tuples of leading column values. The remaining columns are null."""
    return spark.createDataFrame(
        rows_to_arrow(SCHEMAS[name], rows), SCHEMAS[name]
    ).coalesce(2)


def make_documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang])`` tuples, with extra columns to expose name collisions."""
    return table(spark, "documents", rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            rows_to_arrow(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_corpus_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_corpus(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB over views of the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()
