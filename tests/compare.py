"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from watchfloor.schemas import LANDING_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over views of the landing tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in LANDING_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _sort_key(row: dict) -> tuple:
    """Build a sort key with floats last, so rounding errors cannot reorder rows that differ in other columns."""
    exact_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    return repr(exact_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
