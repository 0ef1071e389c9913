"""Outlier detection for document totals, based on the median of comparable bookings.

A misread decimal separator scales an amount by a factor of 100 or 1,000, while valid totals for a
given product and destination stay well within a factor of ten of their median.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.records import deduplicate_records
from wayledger.operators.joins import join_dimension
from wayledger.storage.scratch import materialize

OUTLIER_FACTOR = 10
MIN_BOOKINGS = 20

# Segment levels from finest to coarsest. Each record uses the first that has enough bookings.
_SEGMENT_LEVELS = (("product_type", "destination_city"), ("product_type",), ())

# Fallback expected total when there are no priced bookings.
_DEFAULT_TOTAL = 1_000.0


def _build_segment_key(level: tuple[str, ...]) -> Column:
    """Build a null-safe join key that does not collide across segment levels."""
    return F.to_json(F.array(*level).cast("array<string>"))


def compute_median_totals(bookings: DataFrame) -> DataFrame:
    """Compute the median positive total (``usual``), overall and per large enough ``segment``."""
    total = F.col("total_amount")
    depth = F.col("depth")
    return (
        bookings.filter((total > 0) & (total < float("inf")))
        .rollup(*_SEGMENT_LEVELS[0])
        .agg(
            F.bit_count(F.grouping_id()).alias("depth"),
            F.percentile_approx(total, 0.5, 1_000).alias("usual"),
            F.count("*").alias("bookings"),
        )
        .filter(
            (F.col("bookings") >= MIN_BOOKINGS) | (depth == len(_SEGMENT_LEVELS) - 1)
        )
        .select(
            F.array(*map(_build_segment_key, _SEGMENT_LEVELS))[depth].alias("segment"),
            "usual",
        )
    )


def flag_outlier_totals(bookings: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each record's total with its segment median from ``bookings`` and flag outliers."""
    medians = materialize(compute_median_totals(bookings))
    df = deduplicate_records(records, "booking_id", "total_amount", *_SEGMENT_LEVELS[0])
    for depth, level in enumerate(_SEGMENT_LEVELS):
        segment_key = _build_segment_key(level).alias("segment")
        df = join_dimension(
            df.select("*", segment_key),
            medians.withColumnRenamed("usual", f"usual_{depth}"),
            "segment",
            spread_by=["run_id", "line_no"],
            key_source=records.select(segment_key),
        ).drop("segment")
    median_cols = [f"usual_{depth}" for depth in range(len(_SEGMENT_LEVELS))]
    expected = F.coalesce(*median_cols, F.lit(_DEFAULT_TOTAL))
    total = F.col("total_amount")
    is_outlier = (total > expected * OUTLIER_FACTOR) | (
        total < expected / OUTLIER_FACTOR
    )
    return df.select(
        "run_id",
        "line_no",
        "booking_id",
        total,
        expected.alias("expected_amount"),
        is_outlier.alias("suspect"),
    )
