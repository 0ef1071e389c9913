"""Constant-time lookups in an array column.

Spark's maps and ``array_position`` search linearly, so looking up every element of a long array is
quadratic. This module partitions the keys into small hash buckets, so a lookup scans only one.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayledger.functions.arrays import bind

_KEYS_PER_BUCKET = 16
_UPPER_HALF = 1 << 32
_BINARY_SEARCH_STEPS = (
    f"array({', '.join(str(2**power) for power in range(30, -1, -1))})"
)


class ArrayIndex:
    """Hash index from keys to array positions. Each bucket stores keys in reverse array order."""

    def __init__(self, buckets: Column) -> None:
        self._buckets = buckets

    def last(self, key: Column) -> Column:
        """Return the key's last 0-based index, or null if the key is missing or null."""
        bucket = self._bucket(key)
        return F.get(
            bucket["places"], F.array_position(bucket["keys"], key).cast("int") - 1
        )

    def _bucket(self, key: Column) -> Column:
        return F.get(self._buckets, F.pmod(F.hash(key), F.size(self._buckets)))


def with_index(keys: Column, func: Callable[[ArrayIndex], Column]) -> Column:
    """Build an index over an array of keys once and pass it to ``func``."""
    return bind(bind(keys, _buckets), lambda buckets: func(ArrayIndex(buckets)))


def _buckets(keys: Column) -> Column:
    """Pack each key's bucket id (high 32 bits) and index (low 32), sort, and split by bucket."""
    num_buckets = (F.array_size(keys) / _KEYS_PER_BUCKET).cast("int") + 1

    def build_bucket(entries: Column) -> Column:
        return bind(
            F.transform(
                F.reverse(entries), lambda entry: (entry % _UPPER_HALF).cast("int")
            ),
            lambda positions: F.struct(
                positions.alias("places"),
                F.transform(positions, lambda i: keys[i]).alias("keys"),
            ),
        )

    def split_into_buckets(entries: Column) -> Column:
        bucket_ids = F.sequence(F.lit(0), num_buckets)
        starts = F.transform(
            bucket_ids, lambda i: _count_below(entries, i * _UPPER_HALF)
        )
        return bind(
            starts,
            lambda offsets: F.transform(
                F.slice(offsets, 2, num_buckets),
                lambda end, i: build_bucket(
                    F.slice(entries, offsets[i] + 1, end - offsets[i])
                ),
            ),
        )

    packed_entries = F.transform(
        keys, lambda key, i: F.pmod(F.hash(key), num_buckets) * _UPPER_HALF + i
    )
    return bind(F.sort_array(packed_entries), split_into_buckets)


def _count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements less than ``bound`` in an ascending array, using binary search."""
    num_steps = F.log2(F.size(sorted_values) + 1).cast("int") + 1

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step
        return F.when(
            F.try_element_at(sorted_values, candidate) < bound, candidate
        ).otherwise(count)

    return F.aggregate(
        F.slice(F.expr(_BINARY_SEARCH_STEPS), -num_steps, num_steps), F.lit(0), advance
    )
