"""Ranks, running sums and percentiles over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayledger.storage.scratch import materialize


def top(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows, with ``rank`` as the first column.

    Each task emits only its local top ``n``, and the window ranks only the final ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, *order_by: Column
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so a skewed group
    shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window aggregates without requiring a whole group to fit in one task.

    Each mapping is from output column to source column: ``sums`` are running sums including the
    current row, ``totals`` are group totals, and ``previous`` are values lagged by one row.
    ``order_by`` sorts ascending and must be unique within a group. An empty ``group_by`` treats
    all rows as one group.

    Rows are range-partitioned and the windows are evaluated within each partition. Groups that
    span partitions get carry-over values from a summary with at most two rows per boundary.
    """
    totals, previous = totals or {}, previous or {}
    # Range boundaries vary between evaluations, so materialize the result before using it twice.
    partition_cols = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*group_by) if group_by else F.lit(0),
    }
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(partition_cols)
    )

    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        partitioned.groupBy("_group", "_slice")
        .agg(
            *[F.sum(source).alias(name) for name, source in {**sums, **totals}.items()],
            *[
                F.max_by(source, F.struct(*order_by)).alias(name)
                for name, source in previous.items()
            ],
        )
        .select(
            "_group",
            "_slice",
            F.count("*").over(all_slices).alias("_slices"),
            F.struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in sums],
                *[F.sum(name).over(all_slices).alias(name) for name in totals],
                *[F.lag(name).over(group_window).alias(name) for name in previous],
            ).alias("_carry"),
        )
        .filter("_slices > 1")
    )

    carry = F.col("_carry")
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_slice = F.row_number().over(slice_window) == 1
    repartitioned = partitioned.repartitionById(
        len(partitioned.inputFiles()) or 1, "_slice"
    )
    return repartitioned.join(
        F.broadcast(carry_df), ["_group", "_slice"], "left"
    ).select(
        *df.columns,
        *[
            (
                F.sum(source).over(running_frame) + F.coalesce(carry[name], F.lit(0))
            ).alias(name)
            for name, source in sums.items()
        ],
        *[
            F.coalesce(carry[name], F.sum(source).over(full_frame)).alias(name)
            for name, source in totals.items()
        ],
        *[
            F.when(is_first_in_slice, carry[name])
            .otherwise(F.lag(source).over(slice_window))
            .alias(name)
            for name, source in previous.items()
        ],
    )


def exact_percentile(
    df: DataFrame, group_by: Sequence[str], value_col: str, fraction: float
) -> DataFrame:
    """Return each group's interpolated ``percentile`` and count (``points``) of non-null values.

    Matches Spark's ``percentile`` without holding a group's values in one task's memory.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_running_aggregates(
        value_counts,
        group_by,
        [value_col],
        sums={"through": "copies"},
        totals={"points": "copies"},
    )
    position = (F.col("points") - 1) * fraction
    running_count = F.col("through")

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (running_count - F.col("copies") <= index) & (index < running_count),
                F.col(value_col),
            )
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    interpolated = lower + (upper - lower) * (position - F.floor(position))
    return ranked.groupBy(*group_by, "points").agg(
        F.when(lower == upper, lower).otherwise(interpolated).alias("percentile")
    )
