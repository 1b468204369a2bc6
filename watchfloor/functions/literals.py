"""Literals for lists too large for ``F.lit``, which makes several JVM calls per element."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array of numbers or dates from a single string literal that Spark parses during query planning."""
    serialized = F.lit(",".join(map(str, values)))
    return F.array_remove(F.split(serialized, ","), "").cast(f"array<{element_type}>")
