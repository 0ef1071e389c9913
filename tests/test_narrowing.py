"""Test that reconciling a subset of bookings does not shuffle the full table."""

from pyspark.sql import functions as F

from tests.support import LARGE_TABLE_SETTINGS, assert_rows, get_max_shuffle_rows
from wayledger.operators import joins
from wayledger.quality.reconciliation import compare_rows
from wayledger.session import settings


def test_compare_rows_filters_unmatched_bookings_before_shuffle(spark):
    actual = spark.range(20_000).selectExpr(
        "string(id) AS booking_id", "'pending' AS status"
    )
    expected = spark.range(19_900, 20_050).selectExpr(
        "string(nullif(id, 20000)) AS booking_id",
        "if(id % 4 = 0, NULL, 'pending') AS status",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        result = compare_rows(
            expected.filter("booking_id IS NULL OR booking_id % 50 = 0"), actual
        )
        assert get_max_shuffle_rows(result) < 2_000
        verdict_counts = compare_rows(expected, actual).groupBy("verdict").count()
        assert_rows(verdict_counts, [("equal", 75), ("different", 25), ("missing", 50)])


def test_saturated_prefilter_does_not_drop_or_duplicate_matching_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 16)
    with settings(spark, LARGE_TABLE_SETTINGS):
        filtered_df = joins.prefilter_by_keys(
            spark.range(3_000), spark.range(0, 3_000, 5), "id"
        )
        assert_rows(
            filtered_df.filter(F.col("id") % 5 == 0), [(n,) for n in range(0, 3_000, 5)]
        )
