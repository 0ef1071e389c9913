"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.arrays import to_binary_column, lengths_to_offsets, is_run_start
from wayledger.storage import files
from wayledger.storage.scratch import create_scratch_folder

BATCH_BYTES = 1 << 20
PACKET_SCHEMA = "shard long, records binary"

_ARCHIVE_NAME = "wayledger-tasks.zip"
_SHIP_LOCK = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        staging_dir = files.qualify_path(
            spark, create_scratch_folder(spark, "library").path
        )
        files.create_bytes(spark, staging_dir, _ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{staging_dir}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most the last row."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of ``df``."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``map_batches`` on batches with about ``batch_bytes`` of ``text``, without splitting rows."""

    def apply_in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(_byte_lengths(batch["text"]), batch_bytes):
            yield from func(batch[row_slice])

    return map_batches(df, apply_in_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of texts. Other columns stay in the JVM."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(_byte_lengths(texts), BATCH_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])

    return F.arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and stream each group's Arrow batches through ``func``."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def pack_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width records into one row per shard, preserving order, to shuffle fewer rows."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(shard_ids))
    packed = to_binary_column(records.take(order), np.append(starts, len(records)))
    return pa.record_batch({"shard": shard_ids[starts], "records": packed})
