"""DataFrame size estimates and size-based planning helpers. None of them triggers a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows being sorted are many times larger in memory than in compressed, dictionary-encoded files.
_MEMORY_EXPANSION_FACTOR = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, based on file sizes. An unknown size is treated as huge."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's input sources, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_split(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.files.maxPartitionBytes``."""
    return (
        estimate_size_bytes(rows) <= rows.sparkSession._jconf.filesMaxPartitionBytes()
    )


def fits_single_task_sort(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size is within the size of one file split."""
    in_memory_bytes = estimate_size_bytes(rows) * _MEMORY_EXPANSION_FACTOR
    return in_memory_bytes <= rows.sparkSession._jconf.filesMaxPartitionBytes()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether each shuffle partition is within the broadcast threshold, assuming no skew."""
    partition_bytes = estimate_size_bytes(rows) // get_shuffle_partitions(rows)
    return partition_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input that fits one file split across all cores for expensive per-row work.

    The key must be unique. A larger input already runs in parallel and is not shuffled.
    """
    if not fits_one_split(rows):
        return rows
    # Hash the key, or Spark would treat this as a repeat of an earlier shuffle and eliminate it.
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(key)
    )


def range_sort_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by key so that selective lookups skip most files and pages."""
    partitioned = (
        rows.coalesce(1)
        if fits_single_task_sort(rows)
        else rows.repartitionByRange(key)
    )
    return partitioned.sortWithinPartitions(key)
