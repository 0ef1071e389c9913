"""Tokenize text using a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wayledger.llm.arrays import to_binary_column, lengths_to_offsets, to_ragged_bytes

TOKEN_BATCH_BYTES = 6 << 20
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    id_count: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Broadcast a driver-local tokenizer file, whose size is independent of the corpus."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged id array, appending ``end_id`` as the only special token."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These occur between a letter and a punctuation mark, and before a space or newline that
    follows a non-whitespace character.
    """
    separators = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last = data[separators - 1]
    second_last = data[separators - 2]
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_space = (last > 0x7F) & np.isin(second_last, [0x80, 0x81, 0x9A, 0xA0, 0xC2])
    punctuation = (
        np.flatnonzero(np.any([data[1:] == byte for byte in b".,!"], axis=0)) + 1
    )
    lowercased = data[punctuation - 1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return np.concatenate(
        [separators[(last > 0x20) & ~maybe_space], punctuation[after_letter]]
    )


def _can_split_at_words(definition: dict) -> bool:
    """Return whether splitting at ``_find_word_boundaries`` preserves this tokenizer's output."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,!")
            for token in definition.get("added_tokens", [])
        )
    )


class _CachingEncoder:
    """A tokenizer with a bounded per-worker cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_at_words(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_column(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batch_starts = range(0, len(uncached), _WORDS_PER_CALL)
        encoded = [
            self._tokenize(uncached[i : i + _WORDS_PER_CALL]) for i in batch_starts
        ]
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoded.ids, ID_TYPE))


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
