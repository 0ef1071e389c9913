"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first ``order_by`` values per key, sorted ascending with nulls last.

    ``extra_aggs`` are additional aggregates over all rows of the key. Partial aggregation
    reduces a hot key's rows within each task before the shuffle.
    """
    sort_key = ", ".join(f"`{name}` IS NULL, `{name}`" for name in order_by)
    aggregated = df.groupBy(key).agg(
        F.expr(f"min(struct({sort_key})) AS _least"), *extra_aggs
    )
    return aggregated.selectExpr(
        key, *[f"_least.`{name}`" for name in order_by], *aggregated.columns[2:]
    )


def kept(source: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a raw source by the id in its first column, dropping null ids.

    Keeps the first row per id, ordered by the remaining columns ascending with nulls last. Spark
    applies the ``row_number`` limit in each task before the shuffle, so even an id with billions
    of rows shuffles only one row per task.

    If ``columns`` is given, only the id and those columns are returned. Source columns after the
    rightmost requested one cannot affect the result, so they are neither read nor shuffled.
    """
    key, *value_cols = source.columns
    output_cols = columns or value_cols
    sort_cols = value_cols[: max(value_cols.index(name) for name in output_cols) + 1]
    window = Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, sort_cols))
    ranked = source.filter(F.isnotnull(key)).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked.filter("_rank = 1").select(key, *output_cols)


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return df.select(key).filter(F.isnotnull(key)).distinct()
