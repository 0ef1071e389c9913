"""Post-write validation of the wide table, run against the published data that readers see."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.records import get_new_records
from wayledger.bookings.wide import record_rows, build_wide_rows
from wayledger.operators.sizing import fits_broadcast
from wayledger.operators.task_size import bounded_tasks, repartition_by_key
from wayledger.quality import reconciliation, table_checks
from wayledger.sources.schemas import OPERATIONAL_SOURCES
from wayledger.sources.tables import Sources
from wayledger.storage.lake import Lake
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import ORIGINS


def record_expected_metrics(lake: Lake, sources: Sources) -> None:
    """Compute the expected metrics from the sources and publish them before a load."""
    with bounded_tasks(*[sources[name] for name in OPERATIONAL_SOURCES]):
        lake.report("expected").publish(table_checks.baseline(build_wide_rows(sources)))


def check_figures(lake: Lake, expected: DataFrame | None = None) -> DataFrame:
    """Compare the published table with a row of expected metrics, by default the recorded ones."""
    expected = lake.report("expected").read() if expected is None else expected
    return table_checks.compare_baseline_metrics(
        expected, table_checks.baseline(lake.bookings.read())
    )


def check_rows(
    lake: Lake, expected: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Compare expected wide rows with the published rows, matching on booking id."""
    return reconciliation.compare_rows(expected, lake.bookings.read(), labels)


def check_rules(lake: Lake) -> DataFrame:
    """Count the published rows that violate each row-level rule, by origin (base or document)."""
    table = lake.bookings
    version = lake.bookings.require()
    document_origins = table.read(ORIGINS, version).filter("run_id IS NOT NULL")
    df = table.read(ROWS, version)
    df = (
        df if fits_broadcast(document_origins) else repartition_by_key(df, "booking_id")
    )
    df = df.join(document_origins, "booking_id", "left")
    origin = F.when(F.isnull("run_id"), "base").otherwise("document")
    return table_checks.count_rule_violations(df.withColumn("origin", origin))


def record_baseline(lake: Lake) -> DataFrame:
    """Run the post-load checks and publish the single-row result as the ``baseline`` report."""
    return lake.report("baseline").publish(table_checks.baseline(lake.bookings.read()))


def profile_columns(lake: Lake) -> DataFrame:
    """Compare the stored schema with the expected schema and count nulls per column."""
    table = lake.bookings
    version = lake.bookings.require()
    return table_checks.build_column_profile(
        table.read(ROWS, version), table.stored_schema(version)
    )


def check_merge(lake: Lake, before: Version, records: DataFrame) -> DataFrame:
    """Reconcile the current table with an earlier version plus the records merged since.

    The added rows are recomputed from the records, independently of what the merge wrote.
    """
    before_df = lake.bookings.read(ROWS, before)
    added_df = record_rows(get_new_records(records, before_df))
    return table_checks.reconcile_merge_totals(
        before_df, added_df, lake.bookings.read(), records
    )
