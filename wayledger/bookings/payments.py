"""Aggregate payments by booking. Only approved payments count as paid; refunds aren't subtracted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.domains import ALLOWED_VALUES
from wayledger.functions.money import money_sum_or_zero
from wayledger.operators.dedup import kept

APPROVED_FILTER = "payment_status = 'approved'"


def _build_payment_aggregates() -> list[Column]:
    """Build the aggregate expressions for the approved amount and last payment method.

    Payments have no date, so the "last" method is the lexicographic maximum by convention.
    """
    return [
        money_sum_or_zero("amount", where=APPROVED_FILTER).alias(
            "approved_paid_amount"
        ),
        F.expr(
            f"max(payment_method) FILTER (WHERE {APPROVED_FILTER}) AS last_payment_method"
        ),
    ]


def aggregate_approved_payments(payments: DataFrame) -> DataFrame:
    """Return the paid amount and payment method for each booking with an approved payment."""
    approved_df = kept(payments).filter(f"booking_id IS NOT NULL AND {APPROVED_FILTER}")
    return approved_df.groupBy("booking_id").agg(*_build_payment_aggregates())


def build_payment_rollup(payments: DataFrame) -> DataFrame:
    """Return counts by status, paid amount and method for each booking id in ``payments``."""
    status_counts = [
        F.count_if(F.col("payment_status") == status).alias(status)
        for status in ALLOWED_VALUES["payment_status"]
    ]
    return (
        kept(payments)
        .filter("booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("payments"), *status_counts, *_build_payment_aggregates()
        )
    )
