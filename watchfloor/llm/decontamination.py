"""Detect benchmark contamination in training documents with size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the item is copied
verbatim. Instead, only the item is sketched, using its k smallest shingle hashes. Each hash occurs in a
document with probability equal to the item's containment, regardless of document length. Items are
partitioned by size, and each partition uses the shortest sketch that meets the configured miss rate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.batches import (
    split_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from watchfloor.llm.columns import text_digest, text_or_empty, select_id_and_text
from watchfloor.llm.shingles import (
    HASH_BATCH_BYTES,
    HashBatch,
    distinct_shingles,
    shingles,
)
from watchfloor.llm.tables import exclude_by_digest
from watchfloor.sources.scratch import materialize, materialize_narrow

_MATCH_SCHEMA = "item_id long, shared_shingles long, item_shingles long"
_SKETCH_SCHEMA = "item_id long, shingles array<long>, sketch array<long>, hits long"
_ROW_BYTES = 64
_MAX_FILTER_BITS = 26


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. An item is leaked if a document contains at least ``threshold`` of its distinct shingles.

    ``miss_rate`` bounds the false-negative probability of the sketches. A candidate needs ``min_hits``
    matching sketch hashes, so a single common phrase is not enough. The benchmark is indexed and
    broadcast in blocks of about ``block_bytes`` of text, and the corpus is scanned once per block. Only one
    block is in memory at a time, regardless of benchmark size.
    """

    shingle_words: int = 5
    threshold: float = 0.6
    miss_rate: float = 1e-9
    min_hits: int = 2
    block_bytes: int = 32 * 1024 * 1024

    def tune(self, size_partition: int) -> tuple[int, int]:
        """Return the sketch length and required hits for items with ``2**size_partition`` to twice as many shingles."""
        size = 2 ** (size_partition + 1)
        hits = min(self.min_hits, math.ceil(self.threshold * size / 2))
        n_shared = max(hits, math.floor(self.threshold * size))

        def miss_probability(length: int) -> float:
            n_misses = sum(
                math.comb(n_shared, k) * math.comb(size - n_shared, length - k)
                for k in range(hits)
            )
            return n_misses / math.comb(size, length)

        return (
            next(
                length
                for length in range(hits, size + 1)
                if miss_probability(length) <= self.miss_rate
            ),
            hits,
        )


class ItemIndex:
    """Inverted index over the sketches of one benchmark block, with full shingle sets for verification."""

    def __init__(
        self, arrays: dict[str, np.ndarray], settings: ContainmentConfig
    ) -> None:
        self._settings = settings
        self._items = HashBatch(arrays["shingles"], arrays["bounds"])
        self._sketches = arrays["sketches"]
        self._owners = arrays["owners"]
        self._hits = arrays["hits"]
        # A bitmap prefilter rejects nearly all of a document's shingles faster than a binary search would.
        self._filter = np.zeros(
            2 ** min(len(self._sketches).bit_length() + 6, _MAX_FILTER_BITS), bool
        )
        self._mask = np.uint64(len(self._filter) - 1)
        self._filter[self._sketches & self._mask] = True

    @staticmethod
    def build(items: pa.Table) -> dict[str, np.ndarray]:
        """Build the index arrays from a table of sketched items."""
        (values, sizes), (sketches, lengths) = _flatten_list_array(
            items["shingles"]
        ), _flatten_list_array(items["sketch"])
        order = np.argsort(sketches)
        return {
            "shingles": values,
            "bounds": lengths_to_offsets(sizes),
            "sketches": sketches[order],
            "owners": np.repeat(np.arange(len(sizes)), lengths)[order],
            "hits": items["hits"].to_numpy(),
        }

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index, shared shingle count and item shingle count for each leak."""
        hashes = shingles(texts, self._settings.shingle_words)
        hit_indices = np.flatnonzero(
            self._filter.take((hashes.values & self._mask).view(np.int64))
        )
        positions = np.searchsorted(self._sketches, hashes.values[hit_indices])
        hit_indices = hit_indices[
            self._sketches.take(positions, mode="clip") == hashes.values[hit_indices]
        ]
        matches = HashBatch(
            hashes.values[hit_indices], np.searchsorted(hit_indices, hashes.bounds)
        )
        for text_idx in np.flatnonzero(np.diff(matches.bounds)):
            doc_hashes = np.sort(hashes.of(text_idx))
            for item_idx in self._candidates(np.unique(matches.of(text_idx))):
                item_hashes = self._items.of(item_idx)
                n_shared = np.count_nonzero(
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if n_shared / len(item_hashes) >= self._settings.threshold:
                    yield text_idx, item_idx, n_shared, len(item_hashes)

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._sketches, hashes)
        ends = np.searchsorted(self._sketches, hashes, side="right")
        items, hits = np.unique(
            self._owners[concat_ranges(starts, ends - starts)], return_counts=True
        )
        return items[hits >= self._hits[items]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each item found in a document.

    ``docs`` has ``doc_id, text`` and is not shuffled; ``benchmark`` has ``item_id, text``. Documents are
    searched in full, ignoring case, punctuation and whitespace. Null texts and texts without words never
    match, on either side. An item shorter than one shingle would match everywhere, so it only matches
    documents consisting of exactly its words. Benchmark rows are deduplicated, but each row of ``docs`` is
    reported, even with a null or duplicate id. Other columns are ignored; empty input returns no rows.
    """
    leaks = _search_blocks(
        select_id_and_text(docs), _partition_benchmark(benchmark, settings), settings
    )
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows are filtered by text, so a clean row is kept even if it shares an id (including null) with
    a contaminated row. The last benchmark block, usually the only one, is applied as a map-side
    filter. Leaks from any other blocks are materialized as digests and removed with a join.
    """
    *other_blocks, last_block = _partition_benchmark(benchmark, settings)
    if other_blocks:
        keyed_texts = docs.select(
            text_digest().alias("digest"), text_or_empty().alias("text")
        )
        leaks = _search_blocks(keyed_texts, other_blocks, settings)
        docs = exclude_by_digest(
            docs, materialize_narrow(leaks.select("digest").distinct())
        )
    return docs.filter(_is_clean(_broadcast_index(last_block, settings), settings))


def _partition_benchmark(
    benchmark: DataFrame, settings: ContainmentConfig
) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _build_sketches(items: DataFrame, settings: ContainmentConfig) -> DataFrame:
    """Compute each item's shingle hashes, plus the sketch and required hit count for its size partition."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune = cache(settings.tune)
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            hashes = distinct_shingles(batch["text"], settings.shingle_words)[0]
            sizes = np.diff(hashes.bounds)
            size_partitions = np.log2(np.maximum(sizes, 1)).astype(int)
            sketch_params = np.array(
                [tune(partition) for partition in range(size_partitions.max() + 1)]
            )
            lengths = np.minimum(sketch_params[size_partitions, 0], sizes)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "shingles": _to_list_array(hashes.values, sizes),
                    "sketch": _to_list_array(
                        hashes.values[concat_ranges(hashes.bounds[:-1], lengths)],
                        lengths,
                    ),
                    "hits": sketch_params[size_partitions, 1],
                }
            )

    return items.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _to_list_array(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), hashes.view(np.int64)
    )


def _flatten_list_array(list_array: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes and the length of each list. Inverse of ``_to_list_array``."""
    return (
        pc.list_flatten(list_array).to_numpy().view(np.uint64),
        pc.list_value_length(list_array).to_numpy(),
    )


def _broadcast_index(block: DataFrame, settings: ContainmentConfig) -> Broadcast:
    """Broadcast one block's item ids and index arrays. Texts are hashed before being collected to the driver."""
    items = _build_sketches(block, settings).toArrow()
    index = items["item_id"].combine_chunks(), ItemIndex.build(items)
    return block.sparkSession.sparkContext.broadcast(index)


def _is_clean(index_broadcast: Broadcast, settings: ContainmentConfig) -> Column:
    def flag_clean_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(index_broadcast.value[1], settings)
        for batch in split_batches_by_size(
            (pa.record_batch({"text": column}) for column in columns), HASH_BATCH_BYTES
        ):
            clean_mask = np.ones(batch.num_rows, bool)
            clean_mask[[text_idx for text_idx, *_ in index.search(batch["text"])]] = (
                False
            )
            yield pa.array(clean_mask)

    return F.arrow_udf(flag_clean_texts, "boolean")(text_or_empty())


def _search_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], settings: ContainmentConfig
) -> DataFrame:
    return reduce(
        DataFrame.union, [_search_block(docs, block, settings) for block in blocks]
    )


def _search_block(
    docs: DataFrame, block: DataFrame, settings: ContainmentConfig
) -> DataFrame:
    """Return one block's leaks, keyed by the first column of ``docs`` and materialized so the index can be freed."""
    key, key_type = docs.dtypes[0]
    index_broadcast = _broadcast_index(block, settings)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, arrays = index_broadcast.value
        index = ItemIndex(arrays, settings)
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            text_idx, item_idx, n_shared, n_total = (
                np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 4).T
            )
            ids = {key: batch[key].take(text_idx), "item_id": item_ids.take(item_idx)}
            yield pa.record_batch(
                ids | {"shared_shingles": n_shared, "item_shingles": n_total}
            )

    try:
        return materialize(
            docs.mapInArrow(search_batches, f"{key} {key_type}, {_MATCH_SCHEMA}").hint(
                "rebalance"
            )
        )
    finally:
        index_broadcast.destroy()
