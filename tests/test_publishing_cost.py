"""Test that loads and merges minimize shuffled data and write in parallel."""

from tests.samples import make_record
from tests.support import LARGE_TABLE_SETTINGS, get_final_plan, frame
from wayledger.bookings.wide import build_wide_rows
from wayledger.plans.merge import get_rows_added_since, merge
from wayledger.session import settings
from wayledger.sources.tables import Tables


def test_derived_columns_are_computed_after_joins(spark, odd_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(build_wide_rows(Tables(spark, odd_dir)))
    above_join, _, below_join = plan.partition("Join")
    for column in ("booking_year", "confirmed_revenue", "payment_gap"):
        assert column in above_join and column not in below_join


def test_highly_compressible_batch_is_written_in_parallel(spark, odd_lake):
    records = frame(
        spark, "incoming_records", [make_record("r", n, f"N{n}") for n in range(5_000)]
    )
    base_version = odd_lake.bookings.current()
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "256k"}
    ):
        assert merge(odd_lake, records).added == 5_000
    assert len(get_rows_added_since(odd_lake, base_version).inputFiles()) > 1
