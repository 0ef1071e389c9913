"""Limit task size by scaling the number of tasks with the input size.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. A task that sorts its rows several times needs about 15 times that size in memory.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wayledger.operators.sizing import source_bytes
from wayledger.session import settings

# Target compressed input size per task, from files or a shuffle.
TASK_BYTES = 16 << 20

# Shuffle data is compressed in row format, so it is larger than its source files.
_SHUFFLE_EXPANSION_FACTOR = 4

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 1 << 15

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit tasks over these inputs to about ``TASK_BYTES`` while the context is active.

    Query plans are unchanged, so hot keys are still reduced before a shuffle. The limits are
    config overrides on the first input's session; stricter existing settings are preserved.
    Contexts may overlap, even across threads. The original config is restored when the last exits.
    """
    spark = inputs[0].sparkSession
    size = sum(map(source_bytes, inputs))
    if size <= _target_task_bytes(spark):
        yield
        return
    try:
        with _lock:
            _active_context_counts[spark] += 1
            _conf_restore_stacks[spark].enter_context(
                settings(spark, _compute_conf_overrides(spark, size))
            )
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_restore_stacks.pop(spark).close()


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by an evenly distributed key, scaling the partition count with the input size.

    Use before per-key work to limit task size for lazy results evaluated outside ``bounded_tasks``.
    """
    spark = rows.sparkSession
    size = source_bytes(rows)
    if size <= _target_task_bytes(spark):
        return rows
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(max(_estimate_partition_count(spark, size), cores), key)


def _target_task_bytes(spark: SparkSession) -> int:
    return min(TASK_BYTES, spark._jconf.filesMaxPartitionBytes())


def _estimate_partition_count(spark: SparkSession, size: int) -> int:
    return min(
        math.ceil(size * _SHUFFLE_EXPANSION_FACTOR / _target_task_bytes(spark)),
        _MAX_PARTITIONS,
    )


def _compute_conf_overrides(spark: SparkSession, size: int) -> dict[str, str]:
    """Return overrides for session settings that would give oversized tasks at this input size."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = _target_task_bytes(spark)
    num_partitions = _estimate_partition_count(spark, size)
    confs_to_lower = [
        name
        for name in _TASK_SIZE_CONFS
        if parse_bytes(spark.conf.get(name)) > max_bytes
    ]
    partition_counts = {
        # Don't pass a fallback here: Spark would return it instead of its built-in default.
        _SHUFFLE_PARTITIONS_CONF: spark.conf.get(_SHUFFLE_PARTITIONS_CONF),
        _INITIAL_PARTITIONS_CONF: spark.conf.get(_INITIAL_PARTITIONS_CONF, None),
    }
    confs_to_raise = [
        name
        for name, count in partition_counts.items()
        if count and int(count) < num_partitions
    ]
    return dict.fromkeys(confs_to_lower, str(max_bytes)) | dict.fromkeys(
        confs_to_raise, str(num_partitions)
    )
