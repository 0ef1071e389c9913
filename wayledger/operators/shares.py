"""Percent-of-total calculations for grouped aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.functions.money import percent


def with_percent_of_total(
    agg_df: DataFrame, key: str, **percent_cols: str
) -> DataFrame:
    """Add percent-of-total columns to a DataFrame aggregated by ``key``.

    ``percent_cols`` maps each output column to its measure. The subquery sums every measure, even
    unused ones, to keep its input identical to the aggregate's. This lets Spark reuse the shuffle
    and read the underlying data once.
    """
    grand_totals = [
        F.round(F.sum(name), 2).alias(name) for name in agg_df.columns if name != key
    ]
    return agg_df.withColumn(
        "_whole", agg_df.agg(F.struct(*grand_totals)).scalar()
    ).select(
        *agg_df.columns,
        *[
            percent(F.col(measure), F.col("_whole")[measure]).alias(name)
            for name, measure in percent_cols.items()
        ],
    )
