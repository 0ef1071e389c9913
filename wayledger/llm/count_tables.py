"""Count tables with 64-bit keys: an exact table and a log-frequency Bloom filter.

Both are range-partitioned into independently built shards. Concatenated shards also form a valid
table, so the same code handles a single shard in a task and the full table in a broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from wayledger.llm.arrays import GOLDEN_RATIO_64, is_run_start, mix64

KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u8")])

_BITS_PER_PROBE = 5
_MERGE_RECORDS = 1 << 20


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) * num_shards >> 32).astype(np.int64)


def count_keys(keys: np.ndarray) -> np.ndarray:
    unique_keys, counts = np.unique(keys, return_counts=True)
    records = np.empty(len(unique_keys), KEY_COUNT_DTYPE)
    records["key"], records["count"] = unique_keys, counts
    return records


def merge_counts(partial_counts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum partial counts by key. Memory use scales with distinct keys rather than input size."""

    def sum_by_key(arrays: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(arrays)
        records = records.take(np.argsort(records["key"]))
        run_starts = np.flatnonzero(is_run_start(records["key"]))
        totals = records.take(run_starts)
        totals["count"] = np.add.reduceat(records["count"], run_starts)
        return totals

    buffer = [np.empty(0, KEY_COUNT_DTYPE)]
    num_pending = 0
    for batch in partial_counts:
        buffer.append(batch)
        if (num_pending := num_pending + len(batch)) >= _MERGE_RECORDS:
            buffer, num_pending = [sum_by_key(buffer)], 0
    return sum_by_key(buffer)


@dataclass(frozen=True)
class _Shards:
    """The 64-bit cells of all shards as a ragged array. A shard without keys has no cells."""

    cells: np.ndarray
    bounds: np.ndarray


class ExactCounts(_Shards):
    """Exact counts. Shard layout: number of singletons, singleton keys, other keys, their counts.

    Most distinct words occur once, so omitting their counts reduces the size by a third.
    """

    @staticmethod
    def build(records: np.ndarray) -> np.ndarray:
        is_singleton = records["count"] == 1
        repeated = records[~is_singleton]
        header = np.array([is_singleton.sum()], np.uint64)
        return np.concatenate(
            [header, records["key"][is_singleton], repeated["key"], repeated["count"]]
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is missing. ``keys`` must be sorted."""
        num_shards = len(self.bounds) - 1
        key_offsets = np.searchsorted(
            assign_shards(keys, num_shards), np.arange(num_shards + 1)
        )
        result = np.zeros(len(keys))
        for shard in np.flatnonzero(
            (np.diff(key_offsets) > 0) & (np.diff(self.bounds) > 0)
        ):
            cells = self.cells[self.bounds[shard] : self.bounds[shard + 1]]
            singletons, repeated = np.split(cells[1:], [int(cells[0])])
            key_slice = slice(key_offsets[shard], key_offsets[shard + 1])
            for stored_keys, counts in (
                (singletons, np.broadcast_to(1, singletons.shape)),
                np.split(repeated, 2),
            ):
                if len(stored_keys):
                    positions = np.searchsorted(stored_keys, keys[key_slice]) % len(
                        stored_keys
                    )
                    result[key_slice] += (
                        stored_keys[positions] == keys[key_slice]
                    ) * counts[positions]
        return result


class LogFrequencyFilter(_Shards):
    """Approximate counts, quantized to powers of two and unary-encoded in a Bloom filter.

    Based on Talbot and Osborne, "Smoothed Bloom filter language models" (2007). A key with count
    ``c`` is inserted once for each level below ``1 + floor(log2 c)``, and a lookup probes
    successive levels until the first miss. The quantized count is never underestimated. Each extra
    level requires a false positive, with probability about 2% at ten bits per entry. All bits of
    an entry are in one cell, so a probe is a single memory access.
    """

    @staticmethod
    def build(records: np.ndarray, bits_per_entry: int) -> np.ndarray:
        levels = np.frexp(records["count"])[1]
        cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
        keys = records["key"]
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            cell_ids, mask = _compute_probe_positions(
                keys, level, np.uint64(len(cells))
            )
            np.bitwise_or.at(cells, cell_ids, mask)
        return cells

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its quantization bin, or 0 if not found."""
        levels = np.zeros(len(keys))
        for hits in self._present_by_level(keys):
            levels[hits] += 1
        return np.where(levels > 0, 0.75 * np.exp2(levels) - 0.5, 0)

    def _present_by_level(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        shard_sizes = np.diff(self.bounds).astype(np.uint64)
        hits = np.flatnonzero(shard_sizes[shard_ids])
        for level in range(64):
            cell_ids, mask = _compute_probe_positions(
                keys[hits], level, shard_sizes[shard_ids[hits]]
            )
            hits = hits[
                self.cells[self.bounds[shard_ids[hits]] + cell_ids] & mask == mask
            ]
            if not len(hits):
                return
            yield hits


def _compute_probe_positions(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local cell index and bitmask for each key at the given level."""
    hashes = mix64(keys + np.uint64((level + 1) * int(GOLDEN_RATIO_64) % 2**64))
    mask = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * shard_sizes >> 32).astype(np.int64), mask
