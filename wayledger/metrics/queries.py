"""Business report queries over a directory of input tables.

Each query builds the wide bookings table from only the sources it needs. The underlying report
functions also work on a lake's published table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.bookings.wide import (
    build_customer_dimension,
    filter_by_known_customers,
    build_wide_rows,
    with_customers,
)
from wayledger.functions.dates import parse_source_date
from wayledger.metrics import collection, customers, sales
from wayledger.metrics.definitions import measure, aggregate_by_each_dimension
from wayledger.operators.dedup import distinct_ids, kept
from wayledger.sources.tables import Tables, read_table
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import materialize

log = logging.getLogger(__name__)

SEARCH_TERMS = ("Maravén", "Sao Telvino", "Mara", "Río", "Nulvária")


def _read_wide_rows(spark: SparkSession, data_dir: str, *join_tables: str) -> DataFrame:
    return build_wide_rows(Tables(spark, data_dir), join_tables)


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of KPIs across all bookings."""
    return measure(
        _read_wide_rows(spark, data_dir, "payments", "customers"),
        "bookings",
        "cancelled",
        "cancellation_rate_pct",
        "customers",
        "contracted",
        "collected",
        "global_coverage_pct",
        "mean_coverage_pct",
        "confirmed_revenue",
        "average_ticket",
        "receivable",
    )


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs separately by destination, product, country, airline, year and month."""
    df = _read_wide_rows(spark, data_dir, "payments", "flights", "customers")
    unused_cols = (
        "booking_id",
        "booking_date",
        "status",
        "customer_name",
        "last_payment_method",
    )
    return aggregate_by_each_dimension(
        materialize(df.drop(*unused_cols)),
        "bookings",
        "customers",
        "confirmed_revenue",
        "cancellation_rate_pct",
        "mean_coverage_pct",
        "global_coverage_pct",
        "average_ticket",
        "receivable",
        dimensions=[
            "destination_city",
            "product_type",
            "customer_country",
            "airline",
            "booking_year",
            "booking_month",
        ],
    )


def golden_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answers to the six reference business questions."""
    return sales.compute_golden_answers(
        _read_wide_rows(spark, data_dir, "payments", "customers")
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five destinations with the highest confirmed revenue."""
    return sales.top_destinations(_read_wide_rows(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, confirmed revenue and their shares of the total per product type."""
    return sales.product_mix(_read_wide_rows(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, contracted value and confirmed revenue per calendar month."""
    metrics = ("bookings", "contracted", "confirmed_revenue", "first_date", "last_date")
    return measure(
        _read_wide_rows(spark, data_dir), *metrics, by=["booking_year", "booking_month"]
    )


def destination_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cancellation rate and average ticket per destination and product type."""
    metrics = (
        "bookings",
        "confirmed_revenue",
        "cancellation_rate_pct",
        "average_ticket",
    )
    return measure(
        _read_wide_rows(spark, data_dir),
        *metrics,
        by=["destination_city", "product_type"]
    )


def status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count, contracted value and collected amount per status."""
    return sales.status_comparison(_read_wide_rows(spark, data_dir, "payments"))


def top_destinations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by confirmed revenue for each customer country."""
    return sales.top_destinations_per_country(
        _read_wide_rows(spark, data_dir, "customers")
    )


def provider_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics per airline and hotel, and log counts of bookings without a provider."""
    metrics_df = sales.provider_revenue(
        _read_wide_rows(spark, data_dir, "flights", "hotels")
    )
    report = Lake.scratch(spark).report("provider_revenue").publish(metrics_df)
    unmatched_counts = report.filter("provider IS NULL").select(
        "provider_kind", "bookings"
    )
    log.info(
        "Bookings without a provider, by kind: %s", dict(unmatched_counts.collect())
    )
    return report.filter("provider IS NOT NULL")


def destination_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored spellings of the booking destinations that match ``SEARCH_TERMS``."""
    cities = kept(read_table(spark, data_dir, "bookings"), "destination_city")
    return sales.find_destinations(cities, SEARCH_TERMS)


def payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count, share and collected amount per last payment method."""
    return collection.summarize_payment_methods(
        _read_wide_rows(spark, data_dir, "payments")
    )


def open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed bookings with an outstanding balance."""
    return collection.open_balances(
        _read_wide_rows(spark, data_dir, "payments", "customers")
    )


def refund_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled bookings with a positive approved payment total."""
    return collection.find_refund_candidates(
        _read_wide_rows(spark, data_dir, "payments", "customers")
    )


def coverage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed bookings into 10 percent payment coverage bands."""
    return collection.summarize_coverage_bands(
        _read_wide_rows(spark, data_dir, "payments")
    )


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by distinct customers and include their booking counts."""
    tables = Tables(spark, data_dir)
    return customers.rank_countries_by_customers(
        with_customers(kept(tables["bookings"], "customer_id"), tables)
    )


def bookings_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, revenue and booking date range per customer."""
    activity = customers.summarize_customers(_read_wide_rows(spark, data_dir))
    return build_customer_dimension(Tables(spark, data_dir)).join(
        activity, "customer_id"
    )


def pending_of_cancelling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending bookings of known customers who also have a cancelled booking."""
    tables = Tables(spark, data_dir)
    known_ids = distinct_ids(tables["customers"], "customer_id")
    return customers.find_pending_with_cancellations(
        build_wide_rows(tables, ()), known_ids, tables["bookings"]
    )


def destination_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of destinations booked by the same known customers."""
    tables = Tables(spark, data_dir)
    bookings = kept(tables["bookings"], "customer_id", "destination_city")
    return customers.destination_pairs(
        bookings, distinct_ids(tables["customers"], "customer_id")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct known customers per destination, per year and overall."""
    tables = Tables(spark, data_dir)
    bookings = kept(
        tables["bookings"], "customer_id", "booking_date", "destination_city"
    )
    df = bookings.withColumn(
        "booking_year", F.year(parse_source_date(F.col("booking_date")))
    )
    return customers.estimate_distinct_customers(filter_by_known_customers(df, tables))
