"""Atomic table publishing using double buffering.

Each table has two copies. A writer overwrites the inactive copy, then commits by creating a marker file
that switches new readers to it. A failure before the commit leaves the last published version intact,
and the next attempt overwrites the partial output, so orphaned files do not accumulate. An in-flight read
of version N is safe until the write of version N + 2 begins. Only one writer at a time is supported.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.functions.literals import array_literal
from watchfloor.operators.joins import union_sources
from watchfloor.schemas import DATE, INT, table
from watchfloor.sources.files import exists, touch
from watchfloor.sources.partitioned import (
    DatePartitionedTable,
    rebalance_by_date,
    filter_by_dates,
)
from watchfloor.sources.stores import TableStore, create_table_store

_COPIES = (0, 1)
_MANIFEST = table(alert_date=DATE, copy=INT)


@dataclass(frozen=True)
class AtomicTableSet:
    """A set of named tables in ``folder`` that is replaced atomically."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"

    def version(self) -> int:
        """Return the latest committed version, or 0 if none. Markers are consecutive, which allows a binary search."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, f"{self.folder}/_versions/{version}")

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def current(self) -> TableStore:
        """Return the store for the latest committed version. Its tables form a consistent snapshot."""
        if not (version := self.version()):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self._copy(version)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table from the latest committed version. The result is empty before the first commit."""
        return (
            self.current().read(name, schema)
            if self.version()
            else self.spark.read.schema(schema).parquet()
        )

    def draft(self) -> TableStore:
        """Return the staging store for the next version. Writes to it are invisible to readers until committed."""
        return self._copy(self.version() + 1)

    @contextmanager
    def publish(self) -> Iterator[TableStore]:
        """Yield the staging store and commit it atomically if the block succeeds. The caller must write every table."""
        version = self.version() + 1
        yield self.draft()
        touch(self.spark, f"{self.folder}/_versions/{version}")

    def _copy(self, version: int) -> TableStore:
        return create_table_store(
            self.spark,
            f"{self.folder}/copy-{version % len(_COPIES)}",
            self.table_format,
        )


@dataclass(frozen=True)
class AtomicPartitionedTable:
    """A table partitioned by ``alert_date`` that supports atomically replacing any set of partitions.

    Each partition has two copies, and a published manifest records which one is active.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def manifest(self) -> AtomicTableSet:
        """The manifest of stored dates. Its version increments on every table update."""
        return AtomicTableSet(self.spark, f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read the active copy of each partition. The result is empty before the first write."""
        active_copies = self._copies_in_use()
        return union_sources(
            *(
                self._copy(copy).read(_get_dates_in_copy(active_copies, copy))
                for copy in _COPIES
            )
        )

    def replace_dates(
        self,
        dates: Collection[date] | None,
        df: DataFrame,
        incoming_dates: Collection[date],
    ) -> None:
        """Replace ``dates`` (the entire table if ``None``) with ``df``, whose dates are listed in ``incoming_dates``.

        ``df`` may be derived from this table. Its rows are written once, and other partitions are left untouched.
        """
        active_copies = self._copies_in_use()
        target_copies = {day: 1 - active_copies.get(day, 1) for day in incoming_dates}
        for copy in set(target_copies.values()):
            self._copy(copy).overwrite_dates(
                rebalance_by_date(
                    filter_by_dates(df, _get_dates_in_copy(target_copies, copy))
                )
            )
        retained_copies = (
            {}
            if dates is None
            else {day: copy for day, copy in active_copies.items() if day not in dates}
        )
        new_manifest = retained_copies | target_copies
        manifest_entries = F.arrays_zip(
            array_literal(new_manifest, "date"),
            array_literal(new_manifest.values(), "int"),
        )
        with self.manifest.publish() as store:
            store.write(
                "dates", self.spark.tvf.inline(manifest_entries).toDF(*_MANIFEST.names)
            )

    def _copies_in_use(self) -> dict[date, int]:
        return dict(self.manifest.read("dates", _MANIFEST).collect())

    def _copy(self, copy: int) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.path}/copy-{copy}", self.schema)


def _get_dates_in_copy(copy_by_date: dict[date, int], copy: int) -> list[date]:
    return [day for day, assigned_copy in copy_by_date.items() if assigned_copy == copy]
