"""NumPy helpers for the ragged arrays that tasks work on.

A ragged array is one flat array and its ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i+1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each item, 0 for an empty one."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=totals.dtype)
    return totals


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def is_singleton_run(opens: np.ndarray) -> np.ndarray:
    """Whether each row is a run by itself, given ``opens_run``."""
    return opens & np.roll(opens, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit integers under which related inputs look random."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column without nulls as a ragged array of bytes, which aren't copied."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each item of a ragged array."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
