"""Read the operational source exports: one folder of CSV files with headers per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.joins import union_all
from wayledger.operators.sizing import fits_one_split
from wayledger.sources.schemas import OPERATIONAL_SOURCES, Schema, to_ddl
from wayledger.sources.tables import Sources

RAW_TEXT_COLUMN = "raw_text"


def read_csv_folders(
    spark: SparkSession, raw_dir: str, multiline: bool | None = None
) -> Sources:
    """Read ``raw_dir/<source>/`` for the five sources, preserving malformed records.

    A field that can't be parsed as its type becomes null, and the original record is stored in the
    extra ``raw_text`` column. Large files are split across tasks unless an initial scan detects
    quoted line breaks. Pass ``multiline`` to skip that scan.
    """

    def read_folder(folder: str, schema: Schema) -> DataFrame:
        return spark.read.csv(
            folder,
            schema=to_ddl({**schema, RAW_TEXT_COLUMN: "string"}),
            header=True,
            escape='"',
            multiLine=(
                not _should_split_files(spark, folder)
                if multiline is None
                else multiline
            ),
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=RAW_TEXT_COLUMN,
        )

    return {
        name: read_folder(f"{raw_dir}/{name}", schema)
        for name, schema in OPERATIONAL_SOURCES.items()
    }


def _should_split_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the files exceed one input split and no line has an unclosed quoted field."""
    lines = spark.read.text(folder)
    unquoted = F.regexp_replace("value", r'(?<![^,])"(?:[^"]++|"")*+"', "")
    return (
        not fits_one_split(lines)
        and lines.filter(unquoted.rlike('(?<![^,])"')).isEmpty()
    )


def get_malformed_records(sources: Sources) -> DataFrame:
    """Return the source name and raw text of each record that doesn't match its schema."""
    return union_all(
        df.filter(F.isnotnull(RAW_TEXT_COLUMN)).select(
            F.lit(name).alias("source"), RAW_TEXT_COLUMN
        )
        for name, df in sources.items()
    )


def summarize_load(sources: Sources) -> DataFrame:
    """Count the records, malformed records, null fields and text characters in each source."""

    def summarize_source(name: str, df: DataFrame) -> DataFrame:
        schema = OPERATIONAL_SOURCES[name]
        string_columns = ", ".join(
            column for column, dtype in schema.items() if dtype == "string"
        )
        null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in schema)
        return df.selectExpr(
            f"'{name}' AS source",
            "count(*) AS records",
            f"count({RAW_TEXT_COLUMN}) AS malformed",
            f"{null_count_expr} AS null_fields",
            f"coalesce(sum(length(concat_ws('', {string_columns}))), 0) AS text_chars",
        )

    return union_all(summarize_source(name, df) for name, df in sources.items())
