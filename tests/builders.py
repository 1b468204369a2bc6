"""Builders for small test inputs. All alerts, assets and analysts are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from watchfloor.operators.enrich import add_derived_fields
from watchfloor.schemas import CURATED_SCHEMAS, LANDING_SCHEMAS

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12)


def make_alert(**overrides: object) -> dict:
    """Build a valid alert row. Keyword arguments override or add columns."""
    return {
        "alert_id": "A1",
        "alert_timestamp": NOON,
        "source_system": "SIEM",
        "alert_type": "Odd login",
        "severity": "High",
        "assigned_analyst": "ana",
        "asset_id": "web-1",
        "status": "Closed",
        "time_to_triage_minutes": 10.0,
        "false_positive": False,
        "received_at": NOON + timedelta(hours=1),
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named landing or curated schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema({**LANDING_SCHEMAS, **CURATED_SCHEMAS}[name])
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), {**LANDING_SCHEMAS, **CURATED_SCHEMAS}[name]
    )


def make_assessed_alerts(spark: SparkSession, alerts: Iterable[dict]) -> DataFrame:
    """Build an alerts DataFrame with the derived calendar and SLA fields."""
    return add_derived_fields(make_df(spark, "alerts", alerts))


def roster(spark: SparkSession, **shifts: str | None) -> DataFrame:
    return make_df(
        spark,
        "analysts",
        ({"analyst_id": analyst, "shift": shift} for analyst, shift in shifts.items()),
    )


def make_daily_volumes(spark: SparkSession, **counts: Iterable[int]) -> DataFrame:
    """Build daily alert volumes per source system, starting on ``MONDAY``. Days with a count of 0 are omitted."""
    rows = (
        {
            "alert_date": MONDAY + timedelta(days=day),
            "source_system": source,
            "alert_count": count,
        }
        for source, series in counts.items()
        for day, count in enumerate(series)
        if count
    )
    return make_df(spark, "daily_volume_by_source", rows)


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def write_landing(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name in LANDING_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for one column or tuples for several."""
    rows = [tuple(row[name] for name in columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows
