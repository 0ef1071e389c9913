"""Reports on the effect of merging document records into raw ``bookings``, by run and destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.payments import APPROVED_FILTER
from wayledger.bookings.records import deduplicate_records, get_new_records
from wayledger.bookings.wide import get_consistency_rules
from wayledger.functions.money import money_sum_or_zero
from wayledger.operators.dedup import distinct_ids, kept
from wayledger.operators.joins import anti_join, join_dimension, union_all
from wayledger.operators.ordering import with_running_aggregates


def build_run_report(bookings: DataFrame, records: DataFrame) -> DataFrame:
    """Compute per-run merge counts as if the runs were merged sequentially in arrival order.

    No sequential processing is needed: each new id is attributed to the earliest run that
    contains it, and the table's row count is a running sum of those inserts.
    """
    existing_ids = distinct_ids(bookings, "booking_id")
    run_bookings = (
        deduplicate_records(records, "booking_id", "landed_at")
        .groupBy("run_id", "booking_id")
        .agg(F.count("*").alias("lines"), F.min("landed_at").alias("landed_at"))
    )
    runs = run_bookings.groupBy("run_id").agg(
        F.min("landed_at").alias("started_at"),
        F.sum("lines").alias("received"),
        F.count("*").alias("ids"),
    )
    start_times = runs.select("run_id", "started_at")
    first_run_per_id = (
        join_dimension(
            run_bookings,
            start_times,
            "run_id",
            spread_by=["booking_id"],
            key_source=records,
        )
        .groupBy("booking_id")
        .agg(F.min(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
    )
    insert_counts = (
        anti_join(first_run_per_id, existing_ids, "booking_id")
        .groupBy("run_id")
        .count()
    )
    run_stats = runs.join(insert_counts, "run_id", "left").selectExpr(
        "run_id",
        "started_at",
        "received",
        "ids",
        "coalesce(count, 0) AS added",
        "1 AS run",
    )
    running_totals = with_running_aggregates(
        run_stats,
        [],
        ["started_at", "run_id"],
        sums={"run_order": "run", "grown": "added"},
    )
    return running_totals.withColumn(
        "initial", existing_ids.agg(F.count("*")).scalar()
    ).selectExpr(
        "run_id",
        "run_order",
        "received",
        "received - ids AS repeated",
        "ids - added AS already_present",
        "added",
        "initial + grown - added AS rows_before",
        "initial + grown AS rows_after",
    )


def compute_batch_totals(bookings: DataFrame, records: DataFrame) -> DataFrame:
    """Return the count and monetary totals of inserted records per run, or zeros if it has none."""
    fields = ("status", "total_amount", "payment_amount", "payment_status")
    new_records = get_new_records(
        records, distinct_ids(bookings, "booking_id"), *fields
    )
    return (
        union_all([new_records, records.select("run_id")])
        .groupBy("run_id")
        .agg(
            F.count("booking_id").alias("added"),
            money_sum_or_zero("total_amount").alias("total_amount"),
            money_sum_or_zero("total_amount", "status = 'confirmed'").alias(
                "confirmed_revenue"
            ),
            money_sum_or_zero("payment_amount", APPROVED_FILTER).alias(
                "approved_paid_amount"
            ),
        )
        .withColumn(
            "payment_gap", F.expr("round(total_amount - approved_paid_amount, 2)")
        )
    )


def compute_delta_by_destination(bookings: DataFrame, records: DataFrame) -> DataFrame:
    """Count bookings per destination before and after the merge."""
    existing_bookings = kept(bookings, "destination_city")
    new_records = get_new_records(records, existing_bookings, "destination_city")
    return (
        existing_bookings.selectExpr("destination_city", "false AS is_added")
        .unionByName(new_records.selectExpr("destination_city", "true AS is_added"))
        .groupBy("destination_city")
        .agg(
            F.count_if(~F.col("is_added")).alias("bookings_before"),
            F.count_if("is_added").alias("added"),
            F.count("*").alias("bookings_after"),
        )
        .withColumn("is_new", F.col("bookings_before") == 0)
    )


def find_nullified_values(records: DataFrame) -> DataFrame:
    """Return the record values that the consistency rules set to null, each with its cause."""
    candidates = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(~keep_condition, F.col(field)).alias("value"),
            F.col(controlling_field).alias("cause"),
        )
        for field, (
            controlling_field,
            keep_condition,
        ) in get_consistency_rules().items()
    ]
    nullified_df = records.select("*", F.inline(F.array(*candidates))).filter(
        "value IS NOT NULL"
    )
    return deduplicate_records(nullified_df, "field", "booking_id", "value", "cause")
