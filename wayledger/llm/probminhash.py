"""Weighted word shingling, probability Jaccard similarity, and ProbMinHash signatures.

Signatures follow Ertl, "ProbMinHash - a class of locality-sensitive hash algorithms for the
(probability) Jaccard similarity" (2020). With equal weights, the measure reduces to standard Jaccard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from wayledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
    get_parent_indices,
    concat_ranges,
    mix64,
    sum_segments,
)
from wayledger.llm.words import hash_strings, split_words, hash_ngrams

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """Sorted hashes and occurrence counts of each text's distinct shingles."""

    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.keys[segment], self.counts[segment]

    def probabilities(self) -> np.ndarray:
        return self.counts / np.repeat(
            sum_segments(self.counts, self.bounds), np.diff(self.bounds)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's shingles and their counts."""
        return [
            xxh3_128_digest(b"".join(self.of(text_idx)))
            for text_idx in range(len(self))
        ]


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words. A shorter or empty text yields one shingle."""
    words = split_words(texts)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = vocab_hashes[
        words.ids
    ]
    offsets = lengths_to_offsets(np.diff(padded_offsets) - width + 1)
    keys = hash_ngrams(word_hashes, width)[
        concat_ranges(padded_offsets[:-1], np.diff(offsets))
    ]
    for start, stop in zip(offsets, offsets[1:]):
        keys[start:stop].sort()
    is_group_start = is_run_start(keys)
    is_group_start[offsets[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    return Shingles(
        keys[group_starts],
        np.diff(group_starts, append=len(keys)),
        group_starts.searchsorted(offsets),
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_registers`` registers for each text.

    Two texts match in any given register with probability equal to their similarity.

    Each shingle drives a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival is assigned to a random register, which keeps the shingle with the earliest arrival. A
    shingle stops once its arrival time exceeds that of every register of its text. For ``n``
    shingles and ``m`` registers, this takes about ``n + m * log(m)`` arrivals instead of ``n * m``.
    """
    min_arrivals = np.full((len(shingles), num_registers), np.inf)
    signatures = np.zeros(min_arrivals.shape, np.uint64)
    text_idx, keys, rates = (
        get_parent_indices(shingles.bounds),
        shingles.keys,
        shingles.counts,
    )
    # Texts with few shingles draw several arrivals per round, so all need a similar number of rounds.
    num_draws = -(-2 * num_registers // np.diff(shingles.bounds))[text_idx]
    elapsed, round_idx = np.zeros(len(keys)), 0
    while len(keys):
        draw_offsets = lengths_to_offsets(num_draws)
        shingle_idx = get_parent_indices(draw_offsets)
        random_bits = mix64(
            keys[shingle_idx]
            + concat_ranges(round_idx * num_draws + 1, num_draws).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        cumulative_waits = np.concatenate(
            [[0], np.cumsum(-np.log(((random_bits >> 32) + 0.5) / 2**32))]
        )
        arrivals = (
            (elapsed - cumulative_waits[draw_offsets[:-1]])[shingle_idx]
            + cumulative_waits[1:]
        ) / rates[shingle_idx]
        register_idx = text_idx[shingle_idx] * num_registers + (
            (random_bits & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_arrivals.ravel(), register_idx, arrivals)
        is_earliest = arrivals == min_arrivals.ravel()[register_idx]
        signatures.ravel()[register_idx[is_earliest]] = keys[shingle_idx[is_earliest]]

        elapsed, round_idx = (
            elapsed + np.diff(cumulative_waits[draw_offsets]),
            round_idx + 1,
        )
        is_active = elapsed / rates < min_arrivals.max(axis=1)[text_idx]
        text_idx, keys, rates, num_draws, elapsed = (
            a[is_active] for a in (text_idx, keys, rates, num_draws, elapsed)
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key, seeded by band number to keep bands separate."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def similarity(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Return the exact probability Jaccard similarity of two texts.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.
    """
    (x_keys, x_counts), (y_keys, y_counts) = shingles.of(left_idx), shingles.of(
        right_idx
    )
    _, x_idx, y_idx = np.intersect1d(
        x_keys, y_keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_counts[x_idx] / y_counts[y_idx])
    x = x_counts[x_idx][order]
    y = y_counts[y_idx][order]
    # When sorted by x / y, the maximum is the y term for j <= i and the x term for j > i.
    x_sums = x_counts.sum() - np.cumsum(x)
    y_sums = y_counts.sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_sums / x + y_sums / y)).sum())


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return pairwise upper bounds on ``similarity``, which are exact when no shingle repeats.

    If the shared shingles make up a fraction ``a`` of one text's weight and ``b`` of the other's,
    the bound is ``1 / (1/a + 1/b - 1)``. Matrix products compute these fractions for all pairs.
    """
    _, column_idx, doc_freq = np.unique(
        shingles.keys, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(doc_freq[column_idx] > 1)
    column_idx = (np.cumsum(doc_freq > 1) - 1)[column_idx[shared_idx]]
    text_idx = get_parent_indices(shingles.bounds)[shared_idx]
    weights = shingles.probabilities()[shared_idx]
    num_columns = int((doc_freq > 1).sum())
    block_size = max(_MAX_MATRIX_CELLS // len(shingles), 1)
    overlap = np.zeros((len(shingles), len(shingles)), np.float32)
    for start in range(0, num_columns, block_size):
        in_block = (column_idx >= start) & (column_idx < start + block_size)
        matrix = np.zeros(
            (len(shingles), min(block_size, num_columns - start)), np.float32
        )
        matrix[text_idx[in_block], column_idx[in_block] - start] = weights[in_block]
        overlap += matrix @ np.sign(matrix).T
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(overlap + overlap.T - overlap_product, 1e-30)
