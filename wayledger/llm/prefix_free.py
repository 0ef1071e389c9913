"""Suffix array construction using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a window
whose rolling hash is at or below a threshold. A *phrase* spans from one trigger through the next,
so consecutive phrases overlap by one window. The *dictionary* holds the distinct phrases, and the
*parse* encodes the texts as phrase sequences. On repetitive text both are far smaller than the input.
"""

from dataclasses import dataclass

import numpy as np

from wayledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    is_run_start,
    concat_ranges,
    mix64,
    is_singleton_run,
)

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


@dataclass(frozen=True)
class ParsingConfig:
    """Parser settings: triggers are ``window`` bytes long and occur about every ``spacing`` windows."""

    window: int = 24
    spacing: int = 48

    def is_trigger(self, hashes: np.ndarray) -> np.ndarray:
        return hashes <= np.uint64((2**64 - 1) // self.spacing)


def rolling_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window, indexed by start position."""
    num_windows = max(len(data) - window + 1, 0)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(data)))
    np.cumsum(_BYTE_HASHES.take(data) * powers, out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * np.cumprod(
        np.broadcast_to(_HASH_BASE_INVERSE, num_windows)
    )


def compute_suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of multiple strings. Equal suffixes share a rank.

    Uses prefix doubling, re-sorting only the suffixes whose rank is still unresolved.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // symbol_bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    sort_key = np.zeros(size, np.int64)
    for step in range(depth):
        sort_key = sort_key << symbol_bits | padded[step : step + size] * (
            suffix_lengths > step
        )

    ranks = np.zeros(size + 1, np.int64)
    unresolved = np.arange(size)
    sorted_positions = np.arange(1, size + 1)
    while len(unresolved):
        order = np.argsort(sort_key)
        unresolved = unresolved[order]
        is_group_start = is_run_start(sort_key[order])
        ranks[unresolved] = np.maximum.accumulate(sorted_positions * is_group_start)
        is_unresolved = ~is_singleton_run(is_group_start) & (
            suffix_lengths[unresolved] >= depth
        )
        unresolved = unresolved[is_unresolved]
        sorted_positions = sorted_positions[is_unresolved]
        next_suffixes = np.where(
            suffix_lengths[unresolved] > depth, unresolved + depth, size
        )
        sort_key = ranks[unresolved] * (size + 1) + ranks[next_suffixes]
        depth = 2 * depth
    return ranks[:size]


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, config: ParsingConfig
) -> np.ndarray:
    """Build the generalized suffix array of the texts. Suffixes stop at text boundaries.

    A phrase suffix longer than one window ends with a trigger, so it cannot be a proper prefix of
    another. Suffixes are therefore ordered by the dictionary's suffix array. If two are equal to the
    end of their phrases, the parse's suffix array breaks the tie using the subsequent phrases.
    """
    triggers = np.flatnonzero(config.is_trigger(rolling_hashes(data, config.window)))
    is_within_text = (
        triggers + config.window
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    )
    boundaries = np.union1d(triggers[is_within_text], offsets)
    starts = boundaries[:-1]
    strides = np.diff(boundaries)
    is_last_phrase = np.isin(boundaries[1:], offsets)
    lengths = strides + config.window * ~is_last_phrase
    phrases = to_binary_column(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()

    symbols, dict_offsets = to_ragged_bytes(phrases.dictionary)
    dict_ranks = compute_suffix_ranks(symbols, dict_offsets)
    entry_starts = dict_offsets[phrases.indices.to_numpy()]
    parse_ranks = compute_suffix_ranks(
        dict_ranks[entry_starts], np.searchsorted(boundaries, offsets)
    )
    next_parse_ranks = np.repeat(np.roll(parse_ranks, -1) * ~is_last_phrase, strides)
    return np.argsort(
        dict_ranks[concat_ranges(entry_starts, strides)] * (len(starts) + 1)
        + next_parse_ranks
    )
