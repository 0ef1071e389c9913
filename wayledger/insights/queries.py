"""Record linkage and model scoring queries over a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wayledger.bookings.wide import build_wide_rows
from wayledger.insights import amounts, cancellation, linkage
from wayledger.operators.dedup import kept
from wayledger.sources.tables import Tables, read_table
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable

log = logging.getLogger(__name__)

FIRST_SCORED_YEAR = 2026


def resubmission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster runs that share bookings, directly or transitively."""
    return linkage.cluster_resubmissions(
        read_table(spark, data_dir, "incoming_records")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share email addresses."""
    return linkage.cluster_customer_identities(read_table(spark, data_dir, "customers"))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish risk scores and evaluation metrics for bookings from ``FIRST_SCORED_YEAR`` onward."""
    lake = Lake.scratch(spark)
    bookings = build_wide_rows(Tables(spark, data_dir), ())
    with ScratchTable(
        bookings.select(*cancellation.INPUT_COLUMNS, "booking_year")
    ) as df:
        is_holdout = df["booking_year"] >= FIRST_SCORED_YEAR
        predictions = cancellation.score(df.filter(~is_holdout), df.filter(is_holdout))
        scored = lake.report("cancellation_risk").publish(predictions)
    metrics = lake.report("cancellation_quality").publish(cancellation.quality(scored))
    log.info("Cancellation model on held-out bookings: %s", metrics.first().asDict())
    return scored


def flag_misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare document totals with expected amounts and flag likely decimal separator errors."""
    tables = Tables(spark, data_dir)
    return amounts.flag_outlier_totals(
        kept(tables["bookings"]), tables["incoming_records"]
    )
