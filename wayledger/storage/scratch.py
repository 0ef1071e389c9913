"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from wayledger.storage.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. That one gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="wayledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    return ManagedFolder(spark, get_scratch_root(spark), prefix)


class ScratchTable:
    """A DataFrame materialized to Parquet to truncate its lineage and get accurate size statistics.

    As a context manager, it returns the DataFrame and deletes its files on exit.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "table")
        rows.write.parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table, retaining its files for lazy downstream reads."""
    return ScratchTable(rows).rows
