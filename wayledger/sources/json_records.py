"""Read booking records from JSON Lines files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import with_running_aggregates
from wayledger.sources.schemas import INCOMING_RECORDS, to_ddl
from wayledger.storage import files
from wayledger.storage.run_store import RunStore
from wayledger.storage.scratch import materialize
from wayledger.storage.store import VERSIONS


def read_json_records(spark: SparkSession, incoming_dir: str) -> DataFrame:
    """Read the records under a folder, ignoring files named ``_*`` or ``.*``.

    For a landing area managed by this library, only published records are read. Records superseded
    by a replay or left by an incomplete write are excluded.

    In any other folder, lines need only the 14 record fields. ``run_id`` defaults to the name of the
    file's folder, ``landed_at`` to the file's modification time, and ``line_no`` to a sequence number
    in file and line order. A line that doesn't match the schema fails the read, since merging the
    rest would silently drop a booking.
    """
    root, batch_path = re.fullmatch(
        r"(.*?)(?:/records(/batch=.*)?)?/*", incoming_dir
    ).groups()
    if not _is_landing_area(spark, root):
        return _read_plain_files(spark, incoming_dir)
    if batch_path:
        raise ValueError(
            f"{incoming_dir} may hold replaced or unfinished records. Name {root}."
        )
    return RunStore(spark, root, {"records": INCOMING_RECORDS}).read("records")


def _is_landing_area(spark: SparkSession, root: str) -> bool:
    return files.exists(spark, f"{root}/{VERSIONS}") or any(
        name.startswith("batch=") for name in files.names(spark, f"{root}/records")
    )


def _read_plain_files(spark: SparkSession, folder: str) -> DataFrame:
    records = spark.read.json(
        folder,
        schema=to_ddl(INCOMING_RECORDS),
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    path = F.col("_metadata.file_path")
    in_landing_area = path.rlike(r"/records/batch=[0-9]+-[0-9a-f]{32}/")
    landing_area_error = F.raise_error(
        F.concat(path, F.lit(" lies in a landing area. Name that folder."))
    )
    with_metadata = materialize(
        records.withColumns(
            {
                "run_id": F.coalesce(
                    "run_id", F.regexp_extract(path, r"([^/]+)/[^/]+\z", 1)
                ),
                "landed_at": F.coalesce(
                    "landed_at", "_metadata.file_modification_time"
                ),
                "file": F.when(in_landing_area, landing_area_error).otherwise(path),
                "split": F.col("_metadata.file_block_start"),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    unnumbered = (
        with_metadata.filter("line_no IS NULL")
        .drop("line_no")
        .withColumn("one", F.lit(1))
    )
    numbered = with_running_aggregates(
        unnumbered, ["run_id"], ["file", "split", "place"], sums={"line_no": "one"}
    )
    columns = [F.col(name).cast(dtype) for name, dtype in INCOMING_RECORDS.items()]
    return (
        with_metadata.filter("line_no IS NOT NULL")
        .select(columns)
        .union(numbered.select(columns))
    )
