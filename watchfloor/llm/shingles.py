"""64-bit hashing of words and word shingles for batches of texts.

A word is a lowercased run of letters, marks and digits, so the hashes ignore differences in case,
punctuation and whitespace.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.batches import lengths_to_offsets, concat_ranges, texts_to_buffer

HASH_BATCH_BYTES = 512 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class HashBatch(NamedTuple):
    """A flat array of hashes for a batch of texts, with offsets delimiting each text."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return a view of the hashes for the text at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]


class WordBatch:
    """A batch of texts split into words, with constant-time hashing of any word or word prefix."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = texts_to_buffer(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        in_word = np.concatenate([[False], _IS_WORD_BYTE.take(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        # Polynomial hash prefix sums modulo 2**64. Scaling shifts each word's terms to start at the first power.
        powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * data, out=self._sums[1:])
        self._scales = powers[len(data) - 1 - self.starts] * np.uint64(
            pow(_HASH_BASE, -len(data), 2**64)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        return mix64(
            (self._sums[self.starts + lengths] - self._sums[self.starts]) * self._scales
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: pa.Array, width: int) -> HashBatch:
    """Hash each ``width``-word shingle in order. Shorter texts yield one shingle, or none if they have no words."""
    words = WordBatch(texts)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * np.uint64(_HASH_BASE)
            + padded[offset : offset + len(window_hashes)]
        )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(n_words))
    return HashBatch(
        mix64(window_hashes[concat_ranges(starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def distinct_shingles(texts: pa.Array, width: int) -> tuple[HashBatch, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with their occurrence counts."""
    hashes = shingles(texts, width)
    for index in range(len(texts)):
        hashes.of(index).sort()
    is_run_start = np.ones(len(hashes.values) + 1, bool)
    is_run_start[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_run_start[hashes.bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    return HashBatch(
        hashes.values[run_offsets[:-1]], np.searchsorted(run_offsets, hashes.bounds)
    ), np.diff(run_offsets)
