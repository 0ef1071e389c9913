"""Joins that broadcast only inputs known to be small and otherwise salt hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_one_split,
    get_shuffle_partitions,
)

HOT_KEY_SHARE = 0.002

# Salts are hash-partitioned, so balancing even a few partitions requires many more salt values.
_MIN_SALT_BUCKETS = 256

_MAX_LISTED_FILES = 5_000
_MAX_LISTED_KEYS = 2_000

# Each id takes about 130 bytes in a broadcast hash table, regardless of its size on disk.
_MAX_BROADCAST_KEYS = 1_000_000

# Bloom filter size, in 64-bit words.
_FILTER_WORDS = 1 << 20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension many-to-one (left, inner, semi or anti), handling key skew.

    A small dimension is broadcast. Otherwise, facts with a hot key (including null) are salted
    across all shuffle partitions by a hash of ``spread_by``, and only those keys' dimension rows
    are replicated. The salt is deterministic per row, so task retries are safe.

    Hot keys are detected in one pass over the key column of ``key_source``, which defaults to
    ``facts``. Pass the underlying raw table if the facts are expensive to compute.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)

    hot_hashes = _find_hot_key_hashes(facts if key_source is None else key_source, key)
    is_hot = (
        f"xxhash64(`{key}`) IN ({', '.join(f'{h}L' for h in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    num_salts = F.expr(
        f"if({is_hot}, {max(get_shuffle_partitions(facts), _MIN_SALT_BUCKETS)}, 1)"
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    """Return up to ``1 / HOT_KEY_SHARE`` hashes, covering every key above that share of rows."""
    hashes = rows.select(F.xxhash64(key).alias("hash"))
    return hashes.freqItems(["hash"], HOT_KEY_SHARE).first()[0]


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` (unique by key) whose key appears in ``batch``.

    A small batch's keys are broadcast, so the table is scanned but not shuffled. For a large
    table and only a few keys, an IN predicate is pushed down to the scan to enable data skipping.
    """
    keys = batch.select(key)
    if not fits_broadcast(keys):
        return table.join(keys.distinct(), key, "left_semi")
    if not fits_one_split(table):
        key_values = [value for (value,) in keys.distinct().take(_MAX_LISTED_KEYS + 1)]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return table.filter(
                F.col(key).isin([value for value in key_values if value is not None])
            )
    return table.join(F.broadcast(keys), key, "left_semi")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a table before a join to a superset of ``filter_by_keys``, without shuffling it.

    Uses a fixed-size Bloom filter when the keys are too large to broadcast. The false positive
    rate grows with the number of keys, but there are no false negatives.
    """
    keys = batch.select(key)
    # Equal keys of different types may hash differently.
    if fits_broadcast(keys) or keys.schema[key].dataType != table.schema[key].dataType:
        return filter_by_keys(table, batch, key)
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS)).alias("_word")
    bit_positions = [
        f"int(shiftright(xxhash64(`{key}`), {shift}) & 63)" for shift in (40, 46, 52)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed = table.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def fetch_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply ``filter_by_keys`` with file pruning, for a file-based table with large rows.

    For a large table, only the key column is scanned at first. If the matches are in a small
    number of files, as they are for a recent batch, only those files are read in full.
    """
    if not fits_one_split(table) and (path_col := _file_path_column(table)) is not None:
        matched_files = filter_by_keys(
            table.select(key, path_col.alias("file")), batch, key
        ).select("file")
        paths = [
            path for (path,) in matched_files.distinct().take(_MAX_LISTED_FILES + 1)
        ]
        if len(paths) <= _MAX_LISTED_FILES:
            table = table.filter(path_col.isin(paths))
    return filter_by_keys(table, batch, key)


def _file_path_column(table: DataFrame) -> Column | None:
    try:
        return table.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None


def can_broadcast_keys(rows: DataFrame, key: str) -> bool:
    """Return whether the key column is small enough to broadcast, on disk and as a hash table.

    Ids compress very well, so the rows are also counted, unless the count would be within the
    limit even at one bit per id.
    """
    keys = rows.select(key)
    if not fits_broadcast(keys):
        return False
    return (
        estimate_size_bytes(keys) * 8 <= _MAX_BROADCAST_KEYS
        or keys.count() <= _MAX_BROADCAST_KEYS
    )


def get_existing_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return keys from ``table`` (unique by key), including at least those also in ``batch``.

    A large table is filtered to a small batch's keys so the result can be broadcast. In other
    cases, filtering would only add a redundant join before the caller's own.
    """
    keys = table.select(key)
    if can_broadcast_keys(table, key):
        return keys
    if can_broadcast_keys(batch, key):
        return F.broadcast(filter_by_keys(keys, batch, key))
    # Force a sort-merge join where Spark would auto-broadcast based on the compressed size.
    return keys.hint("merge") if fits_broadcast(keys) else keys


def anti_join(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``table``. Both must be unique by key."""
    return batch.join(get_existing_keys(table, batch, key), key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
