"""Queries that build and merge into the wide table from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.bookings import merge_reports
from wayledger.bookings.payments import build_payment_rollup
from wayledger.plans import drills
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.plans.merge import get_rows_added_since, merge
from wayledger.sources.tables import Tables, read_table
from wayledger.storage.lake import Lake


def build_booking_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table from the five sources and return the published snapshot."""
    return bootstrap_scratch_lake(spark, data_dir).bookings.read()


def merge_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming records into a newly published wide table and return the added rows."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    base_version = lake.bookings.current()
    merge(lake, read_table(spark, data_dir, "incoming_records"))
    return get_rows_added_since(lake, base_version)


def publish_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what any engine reads at the table path after a load, interruption, reload and merge."""
    tables = Tables(spark, data_dir)
    return drills.run_reload_drill(
        Lake.scratch(spark), tables, tables["incoming_records"]
    )


def merge_restart_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visible table state after empty, interrupted, restarted and replayed merges."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    return drills.run_restart_drill(
        lake, read_table(spark, data_dir, "incoming_records")
    )


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's totals before a merge, after it, and after rolling it back."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    return drills.run_restore_drill(
        lake, read_table(spark, data_dir, "incoming_records")
    )


def payments_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts by status, paid amount and payment method for each booking id."""
    return build_payment_rollup(read_table(spark, data_dir, "payments"))


def merge_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-run received, discarded and added counts, with table size before and after."""
    tables = Tables(spark, data_dir)
    report = merge_reports.build_run_report(
        tables["bookings"], tables["incoming_records"]
    )
    return Lake.scratch(spark).report("merge_runs").publish(report)


def merge_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial totals of the records inserted by each run."""
    tables = Tables(spark, data_dir)
    return merge_reports.compute_batch_totals(
        tables["bookings"], tables["incoming_records"]
    )


def merge_delta_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per destination before and after the merge, flagging new destinations."""
    tables = Tables(spark, data_dir)
    return merge_reports.compute_delta_by_destination(
        tables["bookings"], tables["incoming_records"]
    )


def blanked_document_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers and payment methods in document records that the merge sets to null."""
    return merge_reports.find_nullified_values(
        read_table(spark, data_dir, "incoming_records")
    )
