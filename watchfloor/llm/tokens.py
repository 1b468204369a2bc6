"""Batch text encoding using a Hugging Face ``tokenizers`` file."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from watchfloor.llm.batches import lengths_to_offsets, buffer_to_texts, texts_to_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_BYTES = 4 * 1024 * 1024

_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 128

# Character classes that can be determined from a single UTF-8 byte. Classes >= _VISIBLE are never whitespace.
_UNSURE, _SPACE, _VISIBLE, _LETTER, _SIGN = range(5)
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_KINDS = bytes(
    (
        dict.fromkeys(range(128), _UNSURE)
        | dict.fromkeys(range(128, 256), _VISIBLE)
        | dict.fromkeys(_UNICODE_SPACE_LEAD_BYTES, _UNSURE)
        | dict.fromkeys(b" \t\n\r", _SPACE)
        | dict.fromkeys(string.ascii_letters.encode(), _LETTER)
        | dict.fromkeys((string.digits + string.punctuation).encode(), _SIGN)
    ).values()
)


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder.

    Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse the broadcast value across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across word boundaries, so texts are split into words and only those
    missing from the worker's cache are tokenized. Other tokenizer types receive the full text.
    Special token strings are encoded as plain text, so a document cannot inject a boundary token.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, np.int32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_buffer(texts)
        is_boundary = _find_word_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffer_to_texts(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Build the hash table from the batch's words and probe it with the cache, which is much larger.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        """Encode words in chunks and cache them, using token byte lengths to split the ids by word."""
        data, word_offsets = texts_to_buffer(words)
        is_chunk_start = ~_find_word_boundaries(data, word_offsets)[word_offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(buffer_to_texts(data, word_offsets[is_chunk_start]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions no token spans: before a word's leading whitespace and after a run of letters."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] >= _VISIBLE)
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _SIGN)
    return is_boundary


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            definition["model"].get(setting)
            for setting in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
