"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., ICML 2024)."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.concurrency import get_shuffle_partitions
from watchfloor.llm.batches import split_batches_by_size
from watchfloor.llm.columns import select_id_and_text
from watchfloor.llm.tokens import ENCODE_BATCH_BYTES, Encoder, distribute_encoder
from watchfloor.operators.joins import key_bucket, union_sources

CONTEXT_WINDOW = 1024
POOL_BYTES = 6 * 1024 * 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_bytes binary, sequence_id long, offset long"
_ID_BYTES = 4
_ROW_BYTES = 64
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous chunk of one document's token ids, packed as a unit."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_bytes: bytes


class CapacityTree:
    """Segment tree of open bins (context windows), indexed by remaining capacity.

    Each node stores the largest available capacity in its subtree, so finding the best fit takes
    one root-to-leaf traversal, regardless of the number of open bins.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, capacity: int) -> None:
        """Register bin ``bin_id`` with its remaining ``capacity``."""
        self._windows[capacity].append(bin_id)
        self._refresh(capacity)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the smallest capacity that fits ``length`` and return its id and capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        bin_id = self._windows[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._windows[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Return the bin id and offset for each length. Equal lengths are placed in input order."""
    tree, n_bins = CapacityTree(window), 0
    placements = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_id, capacity = tree.take(lengths[i]) or (n_bins, window)
        n_bins = max(n_bins, bin_id + 1)
        placements[i] = bin_id, window - capacity
        if capacity > lengths[i]:
            tree.add(bin_id, capacity - lengths[i])
    return placements


def pack_documents(
    docs: DataFrame,
    window: int = CONTEXT_WINDOW,
    eos_id: int = 0,
    tokenizer: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack it into sequences of at most ``window`` tokens, one row per piece.

    The output has ``doc_id``, the piece's ``start`` and ``length``, the document's token count ``doc_tokens``,
    ``token_bytes`` (32-bit little-endian token ids), ``sequence_id`` and the ``offset`` in that sequence.
    Only documents longer than the window are split, into full windows plus a remainder.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which are packed independently.
    This mixes sources and makes the result independent of input order and partitioning.
    A row with more duplicates than fit in one pool is spread across several. Sequence ids are
    unique but not consecutive.

    Null or empty text produces only ``eos_id``. Every row is packed, even if its ``doc_id`` is null
    or duplicated. Pieces of equal length are ordered by ``doc_id``. Other columns are ignored;
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_sequence_id = key[0].as_py() << _SEQUENCE_BITS
        for pieces in _tokenize_and_split(
            batches, get_encoder(), window, eos_id, 4 * pool_bytes
        ):
            pieces.sort(key=lambda piece: (piece.doc_id is None, piece))
            bin_ids, offsets = zip(
                *best_fit_decreasing([piece.length for piece in pieces], window)
            )
            columns = dict(zip(Piece._fields, zip(*pieces)))
            columns |= {
                "sequence_id": [first_sequence_id + bin_id for bin_id in bin_ids],
                "offset": offsets,
            }
            yield pa.record_batch(
                columns | {"doc_id": pa.array(columns["doc_id"], pa.int64())}
            )
            first_sequence_id += max(bin_ids) + 1

    # Pools are evenly sized, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_docs = _assign_pools(
        select_id_and_text(docs), pool_bytes
    ).repartitionById(get_shuffle_partitions(docs), "pool")
    return partitioned_docs.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its pieces' ``doc_ids`` and ``lengths``, and ``token_bytes``.

    Sequences are padded to ``window`` unless their length is a power of two, as those can be batched as is.
    """
    piece = F.struct("offset", "doc_id", "length", "token_bytes")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("filled"),
    )
    token_bytes = F.aggregate(
        "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(
            token_bytes,
            padded_length * _ID_BYTES,
            F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
        ).alias("token_bytes"),
    )


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Return ``doc_id, text, copies, pool``, where each row represents ``copies`` identical input rows.

    Identical rows have the same hash, so heavy duplication shows up as skew across a fixed number of buckets.
    Only rows in skewed buckets are pre-aggregated, and their copies are salted into pool-sized chunks.
    """
    keys = ["doc_id", "text"]
    row_bytes = F.octet_length("text").cast("long") + _ROW_BYTES
    bucket_sizes = dict(docs.groupBy(key_bucket(keys)).agg(F.sum(row_bytes)).collect())
    skew_threshold = 2 * statistics.median_low([0, *bucket_sizes.values()]) + pool_bytes
    is_skewed = key_bucket(keys).isin(
        [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold]
    )

    skewed_counts = (
        docs.filter(is_skewed).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    salted_docs = (
        skewed_counts.withColumn("lot_size", F.ceil(pool_bytes / row_bytes))
        .withColumn("first_copy", F.expr("explode(sequence(0, n_rows - 1, lot_size))"))
        .selectExpr(
            *keys, "first_copy", "least(lot_size, n_rows - first_copy) AS copies"
        )
    )
    unskewed_docs = docs.filter(~is_skewed).withColumn("copies", F.lit(1))
    pool_id = F.pmod(
        F.xxhash64(*keys, "first_copy"),
        F.lit(math.ceil(sum(bucket_sizes.values()) / pool_bytes) or 1),
    )
    return union_sources(unskewed_docs, salted_docs).select(
        *keys, "copies", pool_id.cast("int").alias("pool")
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    window: int,
    eos_id: int,
    max_bytes: int,
) -> Iterator[list[Piece]]:
    """Yield a pool's pieces as one list, or as several if hash skew pushes the pool over ``max_bytes``."""
    pieces, buffered_bytes = [], 0
    for batch in split_batches_by_size(batches, ENCODE_BATCH_BYTES):
        token_ids, bounds = encoder.encode(batch["text"], eos_id)
        doc_ids = batch["doc_id"].to_pylist()
        copies = batch["copies"].to_numpy()
        for doc_id, n_copies, doc_start, doc_end in zip(
            doc_ids, copies.tolist(), bounds.tolist(), bounds[1:].tolist()
        ):
            for start in range(doc_start, doc_end, window):
                chunk = token_ids[start : min(start + window, doc_end)].astype("<u4")
                pieces += [
                    Piece(
                        doc_id,
                        start - doc_start,
                        len(chunk),
                        doc_end - doc_start,
                        chunk.tobytes(),
                    )
                ] * n_copies
        buffered_bytes += copies @ (
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        if buffered_bytes > max_bytes:
            yield pieces
            pieces, buffered_bytes = [], 0
    if pieces:
        yield pieces
