"""Split batches of text into words on ASCII whitespace, and hash words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wayledger.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: a ragged array of ``ids`` that index the batch's distinct words.

    String operations run once on ``vocabulary`` and are mapped back to the texts through ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = ids != pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary,
        ids[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(fingerprints: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of every ``n`` consecutive fingerprints, indexed by start position."""
    num_ngrams = max(len(fingerprints) - n + 1, 0)
    hashes = fingerprints[:num_ngrams]
    for offset in range(1, n):
        hashes = mix64(
            hashes * GOLDEN_RATIO_64 + fingerprints[offset : offset + num_ngrams]
        )
    return hashes
