"""Readers for input tables stored as ``NAME.parquet`` (file or folder) in a data directory."""

from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from wayledger.sources.schemas import TABLES, to_ddl

type Sources = Mapping[str, DataFrame]


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping of table name to DataFrame. Each table is opened once, on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._open = cache(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, processing each new file once."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    # A stream source must be a folder or a glob; this glob matches a single file as well.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
