"""Column expressions that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 128


def text_or_empty() -> Column:
    """The ``text`` column, with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """The SHA-256 of ``text_or_empty``, as bytes."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and a ``text`` that is never null, so that no other column can clash with an operator's."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    A column that is used inside an array function may be inlined there and computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, kind: str = "long") -> Column:
    """The sum of an array; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, value: total + value)


def index_array(count: Column) -> Column:
    """The array 0, 1, ..., ``count - 1``; empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(values: Column) -> Column:
    """The inclusive prefix sums of an array of integers, summed in blocks so that long arrays stay cheap."""

    def within(block: Column, before: Column) -> Column:
        return F.transform(
            block, lambda _, i: before + array_sum(F.slice(block, 1, i + 1))
        )

    def across(blocks: Column, totals: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: bind(
                array_sum(F.slice(totals, 1, i)), lambda before: within(block, before)
            ),
        )

    def cut(items: Column) -> Column:
        starts = index_array(F.ceil(F.size(items) / _SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda i: F.slice(items, i * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE)
        )

    def summed(blocks: Column) -> Column:
        return bind(
            F.transform(blocks, lambda block: array_sum(block)),
            lambda totals: across(blocks, totals),
        )

    return F.flatten(bind(bind(values, cut), summed))
