"""Data-quality and reconciliation reports as queries over a directory of input tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayledger.bookings.records import (
    deduplicate_records,
    get_earliest_records,
    get_new_records,
)
from wayledger.bookings.wide import record_rows, build_wide_rows
from wayledger.metrics.sales import GOLDEN_INPUT_COLUMNS, compute_golden_answers
from wayledger.operators.dedup import distinct_ids
from wayledger.plans import validation
from wayledger.plans.bootstrap import bootstrap, bootstrap_scratch_lake
from wayledger.plans.merge import merge
from wayledger.quality import reconciliation, source_checks, table_checks
from wayledger.sources.schemas import RECORD_FIELDS
from wayledger.sources.tables import Tables, read_table
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable, materialize


def _build_added_rows(tables: Tables) -> DataFrame:
    existing_ids = distinct_ids(tables["bookings"], "booking_id")
    return record_rows(get_new_records(tables["incoming_records"], existing_ids))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, null-id and duplicate rows in each raw source."""
    return source_checks.profile_sources(Tables(spark, data_dir))


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each raw source and the columns in which their rows differ."""
    return source_checks.find_duplicate_keys(Tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching row in the referenced source."""
    return source_checks.orphans(Tables(spark, data_dir))


def closed_domain_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the four closed-domain fields and flag those that aren't allowed."""
    return source_checks.count_closed_domain_values(Tables(spark, data_dir))


def validate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table, run the post-load checks on it and record them as its baseline."""
    return validation.record_baseline(bootstrap_scratch_lake(spark, data_dir))


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table, then check its stored schema and count each column's nulls."""
    return validation.profile_columns(bootstrap_scratch_lake(spark, data_dir))


def validate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and merge, then verify that the added rows fully explain each measure's change."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    before = lake.bookings.current()
    records = read_table(spark, data_dir, "incoming_records")
    merge(lake, records)
    return validation.check_merge(lake, before, records)


def group_total_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue by each dimension with the grand total, reporting null groups separately."""
    dimensions = (
        "destination_city",
        "product_type",
        "customer_country",
        "airline",
        "hotel_name",
        "last_payment_method",
    )
    return table_checks.reconcile_group_totals(
        build_wide_rows(Tables(spark, data_dir)), dimensions
    )


def coverage_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose payment coverage is outside the range of 0 to 100 percent."""
    return table_checks.find_coverage_outliers(
        build_wide_rows(Tables(spark, data_dir), ["payments"])
    )


def provider_product_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings in the merged table whose airline or hotel doesn't match their product type."""
    tables = Tables(spark, data_dir)
    base = build_wide_rows(tables, ["flights", "hotels"])
    return reconciliation.find_provider_violations(base, _build_added_rows(tables))


def reconcile_documents_with_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile document records with the operational sources by booking id."""
    tables = Tables(spark, data_dir)
    documents = record_rows(get_earliest_records(tables["incoming_records"]))
    return reconciliation.compare_bookings(
        build_wide_rows(tables, ["payments"]), documents
    )


def customer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document records that conflict with a known customer's name or country."""
    tables = Tables(spark, data_dir)
    return reconciliation.find_identity_conflicts(
        tables["customers"], tables["incoming_records"]
    )


def open_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each city, country, airline and hotel in bookings and documents."""
    tables = Tables(spark, data_dir)
    base = build_wide_rows(tables, ["flights", "hotels", "customers"])
    return reconciliation.count_open_domain_values(base, tables["incoming_records"])


def wide_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and merge, then count the violations of each row-level rule by origin."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    merge(lake, read_table(spark, data_dir, "incoming_records"))
    return validation.check_rules(lake)


def _check_before_and_after_merge(
    lake: Lake, records: DataFrame, check: Callable[[Lake], DataFrame]
) -> DataFrame:
    """Run a check on the published table before and after merging the records."""
    pre_merge_result = check(lake).selectExpr("'loaded' AS stage", "*")
    merge(lake, records)
    return pre_merge_result.union(check(lake).selectExpr("'merged' AS stage", "*"))


def compare_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table with metrics computed from the sources, after loading and after merging."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    validation.record_expected_metrics(lake, tables)
    bootstrap(lake, tables)
    return _check_before_and_after_merge(
        lake, tables["incoming_records"], validation.check_figures
    )


def compare_expected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table with each record's expected wide row, after loading and after merging."""
    records = read_table(spark, data_dir, "incoming_records")
    labels = ("run_id", "line_no")
    expected = materialize(
        record_rows(deduplicate_records(records, *RECORD_FIELDS), *labels)
    )
    check = partial(validation.check_rows, expected=expected, labels=labels)
    return _check_before_and_after_merge(
        bootstrap_scratch_lake(spark, data_dir), records, check
    )


def golden_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging the incoming records changes the golden answers to business questions."""
    tables = Tables(spark, data_dir)
    with ScratchTable(
        build_wide_rows(tables, ["payments", "customers"]).select(*GOLDEN_INPUT_COLUMNS)
    ) as base:
        merged = base.unionByName(
            _build_added_rows(tables).select(*GOLDEN_INPUT_COLUMNS)
        )
        return reconciliation.detect_answer_drift(
            compute_golden_answers(base), compute_golden_answers(merged)
        )
