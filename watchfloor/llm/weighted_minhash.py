"""TF-IDF vectors of word shingles, weighted MinHash signatures and exact weighted Jaccard similarity."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from watchfloor.llm.batches import (
    split_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from watchfloor.llm.shingles import HASH_BATCH_BYTES, distinct_shingles, mix64

IDF_BUCKETS = 2**20

_IDF_SLICES = 256
_SAMPLE_CHUNK = 300
_TOLERANCE = 1e-9

# Slightly below 2**-32, so scaling a 32-bit integer to a uniform variate never rounds up to 1.
_UNIT = np.float32(2**-32 - 2**-55)


class ShingleVector(NamedTuple):
    """A text's distinct shingles in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


class TfidfVectorizer(NamedTuple):
    """Converts texts to TF-IDF vectors of ``width``-word shingles. ``idf`` holds one weight per hash bucket."""

    width: int
    idf: Broadcast

    def vectors(self, texts: pa.Array) -> list[ShingleVector]:
        """Vectorize a batch of texts. Term frequencies are log-scaled so that repeated lines do not dominate."""
        shingles, counts = distinct_shingles(texts, self.width)
        weights = (1 + np.log(counts)) * self.idf.value[_bucket(shingles.values)]
        return [
            ShingleVector(shingles.values[start:end], weights[start:end])
            for start, end in pairwise(shingles.bounds.tolist())
        ]

    def rarest(
        self, shingles: np.ndarray, weights: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return enough of the rarest shingles that vectors meeting ``threshold`` must share one (prefix filtering)."""
        order = np.argsort(-self.idf.value[_bucket(shingles)], kind="stable")
        preceding_weight = np.cumsum(weights[order]) - weights[order]
        return shingles[
            order[preceding_weight <= (1 - threshold + _TOLERANCE) * weights.sum()]
        ]


def fit_tfidf(docs: DataFrame, shingle_size: int, idf_offset: float) -> TfidfVectorizer:
    """Fit IDF weights on the ``text`` column as ``idf_offset + ln((1 + n_docs) / (1 + document frequency))``.

    Frequencies are counted per hash bucket, as in ``HashingTF``, so the IDF table has a fixed size of a
    few megabytes. At any corpus size, a shingle is distinguishable from a unique one once the fraction
    of documents containing it exceeds the mean document length divided by ``IDF_BUCKETS``.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(IDF_BUCKETS, np.uint32)
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            np.add.at(
                counts,
                _bucket(distinct_shingles(batch["text"], shingle_size)[0].values),
                np.uint32(1),
            )
        if counts.any():
            slices = [part.tobytes() for part in np.split(counts, _IDF_SLICES)]
            yield pa.record_batch({"slice": np.arange(_IDF_SLICES), "counts": slices})

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(part, np.uint32)
            for batch in batches
            for part in batch["counts"].to_pylist()
        )
        total = sum(partial_counts, np.zeros(IDF_BUCKETS // _IDF_SLICES, np.int64))
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    doc_frequencies = np.zeros((_IDF_SLICES, IDF_BUCKETS // _IDF_SLICES))
    for row in (
        docs.select("text")
        .mapInArrow(count_buckets, schema)
        .groupBy("slice")
        .applyInArrow(sum_counts, schema)
        .collect()
    ):
        doc_frequencies[row.slice] = np.frombuffer(row.counts, np.int64)
    n_docs = docs.count()
    idf = idf_offset + np.log(
        (1 + n_docs) / (1 + np.minimum(doc_frequencies.ravel(), n_docs))
    )
    return TfidfVectorizer(shingle_size, docs.sparkSession.sparkContext.broadcast(idf))


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    The probability that two vectors produce the same sample equals their weighted Jaccard similarity.
    For this to hold at any vector length, no two shingles may share random variates, so the variates
    are derived from the full shingle hash using separate seeded multipliers for each sample.
    """

    def __init__(self, n_bands: int, samples_per_band: int, seed: int) -> None:
        self._bands = n_bands
        self._samples = np.arange(n_bands * samples_per_band)
        shape = (2, 5, len(self._samples), 1)
        self._factors = np.random.default_rng(seed).integers(
            0, 2**32, shape, np.uint32
        ) | np.uint32(1)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a non-empty vector's signature. Each sample hashes the selected shingle and its quantized weight."""
        hashes = mix64(shingles)
        log_weights = np.log(weights).astype(np.float32)
        sample_indices = self._samples
        min_costs = np.full(len(sample_indices), np.inf, np.float32)
        best_indices = np.zeros(len(sample_indices), np.intp)
        best_levels = np.zeros(len(sample_indices), np.float32)
        for start in range(0, len(hashes), _SAMPLE_CHUNK):
            chunk = slice(start, start + _SAMPLE_CHUNK)
            step, scale, phase = self._variates(hashes[chunk])
            levels = np.floor(log_weights[chunk] / step + phase)
            costs = np.log(scale) - step * (levels - phase + 1)
            chunk_argmin = costs.argmin(axis=1)
            chunk_min_costs = costs[sample_indices, chunk_argmin]
            is_new_min = chunk_min_costs < min_costs
            min_costs = np.minimum(min_costs, chunk_min_costs)
            best_indices = np.where(is_new_min, start + chunk_argmin, best_indices)
            best_levels = np.where(
                is_new_min, levels[sample_indices, chunk_argmin], best_levels
            )
        return shingles[best_indices] + best_levels.astype(np.int64).view(np.uint64)

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or no keys for an empty vector."""
        if not len(shingles):
            return np.empty(0, np.int64)
        signature = self.sample(shingles, weights)
        positional_hashes = mix64(
            signature ^ (np.arange(len(signature), dtype=np.uint64) << np.uint64(48))
        )
        return positional_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def _variates(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return two Gamma(2, 1) arrays and one uniform array, each of shape ``(n_samples, n_hashes)``."""
        bits = self._factors[0] * hashes.astype(np.uint32)
        bits ^= self._factors[1] * (hashes >> np.uint64(32)).astype(np.uint32)
        bits |= np.uint32(1)
        uniforms = bits.astype(np.float32)
        uniforms *= _UNIT
        gammas = uniforms[:2]
        gammas *= uniforms[2:4]
        np.negative(np.log(gammas, out=gammas), out=gammas)
        return gammas[0], gammas[1], uniforms[4]


def merge_similar_clusters(
    vectors: Sequence[ShingleVector], cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each vector's cluster id after merging all pairs with weighted Jaccard similarity >= ``threshold``.

    A merged cluster takes the smallest of its ids. The result is exact, although two kinds of pairs are
    skipped: those already in the same cluster, and those with too little weight in shared shingles to match.
    """
    cluster_ids, threshold = cluster_ids.copy(), threshold - _TOLERANCE
    shingles, weights = map(np.concatenate, zip(*vectors))
    rows = np.repeat(
        np.arange(len(cluster_ids)), [len(vector.shingles) for vector in vectors]
    )
    total_weights = np.bincount(rows, weights, len(cluster_ids))
    _, columns, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[columns] > 1
    rows = rows[is_shared]
    columns = columns[is_shared]
    weights = weights[is_shared]
    sizes = np.bincount(rows, minlength=len(cluster_ids))
    shared_weights = np.bincount(rows, weights, len(cluster_ids))
    offsets = lengths_to_offsets(sizes)
    dense = np.zeros(len(doc_frequencies))

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= threshold * (
            total_weights[row] + total_weights[candidates] - overlap
        )

    eligible_rows = np.flatnonzero(
        (shared_weights > 0) & (shared_weights >= threshold * total_weights)
    )
    for i, row in enumerate(eligible_rows):
        candidates = eligible_rows[i + 1 :]
        candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_weights[row], shared_weights[candidates]),
                row,
                candidates,
            )
        ]
        if not len(candidates):
            continue
        row_entries = slice(offsets[row], offsets[row + 1])
        candidate_entries = concat_ranges(offsets[candidates], sizes[candidates])
        dense[columns[row_entries]] = weights[row_entries]
        overlap = np.add.reduceat(
            np.minimum(dense[columns[candidate_entries]], weights[candidate_entries]),
            lengths_to_offsets(sizes[candidates])[:-1],
        )
        dense[columns[row_entries]] = 0
        merged_ids = np.append(
            cluster_ids[candidates[meets_threshold(overlap, row, candidates)]],
            cluster_ids[row],
        )
        cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
    return cluster_ids


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (IDF_BUCKETS - 1)
