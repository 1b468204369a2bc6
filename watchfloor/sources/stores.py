"""Storage backends for named tables: a Parquet directory, a CSV directory or a catalog database.

Writes overwrite the entire table, so rerunning a job leaves no stale partitions or duplicate rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from watchfloor.concurrency import run_concurrently
from watchfloor.schemas import CURATED_SCHEMAS
from watchfloor.sources.csv_tables import read_csv, write_csv
from watchfloor.sources.partitioned import rebalance_by_date, writer_by_date


@dataclass(frozen=True)
class TableStore(ABC):
    """Base class for stores that keep each named table in its own subdirectory of ``folder``."""

    spark: SparkSession
    folder: str

    can_partition: ClassVar[bool] = True

    def path(self, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, by_date: bool = False, gathered: bool = False
    ) -> DataFrame:
        """Overwrite a table and read it back. ``by_date`` partitions it by ``alert_date`` if the store supports it.

        Partitioning requires a shuffle, unless ``gathered`` indicates that the rows are already clustered by date.
        """
        self._save(
            name,
            (
                rebalance_by_date(df)
                if by_date and self.can_partition and not gathered
                else df
            ),
            by_date,
        )
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs, strict=True))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, selecting the columns of ``schema`` in order."""
        return self._load(name, schema).selectExpr(*schema.names)

    def read_curated(self) -> dict[str, DataFrame]:
        """Read the six curated tables with their declared schemas."""
        return {
            name: self.read(name, schema) for name, schema in CURATED_SCHEMAS.items()
        }

    @abstractmethod
    def _save(self, name: str, df: DataFrame, by_date: bool) -> None: ...

    @abstractmethod
    def _load(self, name: str, schema: StructType) -> DataFrame: ...


@dataclass(frozen=True)
class FileStore(TableStore):
    """Stores tables as directories in any self-describing format that Spark can write, such as ORC."""

    table_format: str

    def _save(self, name: str, df: DataFrame, by_date: bool) -> None:
        _overwrite_writer(df, by_date).save(self.path(name), self.table_format)

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(self.path(name), self.table_format, schema)


@dataclass(frozen=True)
class ParquetStore(FileStore):
    """Stores tables as directories of Parquet files."""

    table_format: str = field(default="parquet", init=False)


class CsvStore(TableStore):
    """Stores tables as directories of CSV files. Tables are never partitioned, so that every file has all columns."""

    can_partition = False

    def _save(self, name: str, df: DataFrame, by_date: bool) -> None:
        write_csv(df, self.path(name))

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return read_csv(self.spark, self.path(name), schema)


@dataclass(frozen=True)
class CatalogStore(TableStore):
    """Registers tables in a catalog database, creating it if needed, and reads them by name."""

    database: str
    table_format: str = "parquet"

    def _save(self, name: str, df: DataFrame, by_date: bool) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
            {"database": self.database, "folder": self.folder},
        )
        _overwrite_writer(df, by_date).saveAsTable(
            f"{self.database}.{name}", self.table_format, path=self.path(name)
        )

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def create_table_store(
    spark: SparkSession, folder: str, table_format: str
) -> TableStore:
    """Create a store for ``table_format`` tables under ``folder``."""
    return (
        CsvStore(spark, folder)
        if table_format == "csv"
        else FileStore(spark, folder, table_format)
    )


def _overwrite_writer(df: DataFrame, by_date: bool) -> DataFrameWriter:
    return writer_by_date(df, "static") if by_date else df.write.mode("overwrite")
