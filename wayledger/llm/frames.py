"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.operators.joins import join_dimension
from wayledger.operators.sizing import repartition_if_small
from wayledger.session import settings
from wayledger.storage.scratch import ScratchTable, materialize

MAX_BROADCAST_ROWS = 1_000_000

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``, partitioned to use all cores."""
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitize_text(), *extra_cols),
        "doc_id",
    )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def write_checkpoint(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory and clean up upstream shuffle files."""
    with settings(rows.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(rows)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``write_checkpoint`` variant for large tables needed only until the context exits."""

    def write_scratch_table(rows: DataFrame) -> DataFrame:
        with settings(rows.sparkSession, _CHECKPOINT_SETTINGS):
            return stack.enter_context(ScratchTable(rows))

    with ExitStack() as stack:
        yield write_scratch_table


def assign_row_ids(rows: DataFrame, *derived_cols: Column) -> DataFrame:
    """Checkpoint each row as a ``row`` struct with a unique ``row_id`` and ``derived_cols``.

    Duplicate rows become distinguishable, input column names can't collide with internal ones,
    and steps that need only the derived columns never read the rest.
    """
    row_id = F.monotonically_increasing_id().alias("row_id")
    return write_checkpoint(
        rows.select(row_id, F.struct("*").alias("row"), *derived_cols)
    )


def join_ids(docs: DataFrame, ids: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join document rows to a materialized table of a few fixed-width columns, unique by key.

    The table is broadcast up to ``MAX_BROADCAST_ROWS`` rows. Above that, hot keys are salted by
    ``doc_id``.
    """
    if ids.count() <= MAX_BROADCAST_ROWS:
        return docs.join(F.broadcast(ids), key, how)
    return join_dimension(docs, ids, key, spread_by=["doc_id"], how=how)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter documents with a semi or anti join on ``doc_id``.

    ``ids`` is broadcast up to ``MAX_BROADCAST_ROWS`` rows, which avoids shuffling the text.
    """
    ids = ids.select("doc_id").toDF("listed_id")
    lookup_df = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["listed_id"], how)
