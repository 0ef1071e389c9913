"""Payment collection and outstanding balance reports over the wide bookings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.functions.money import to_cents
from wayledger.metrics.definitions import measure
from wayledger.operators.shares import with_percent_of_total


def summarize_payment_methods(df: DataFrame) -> DataFrame:
    """Aggregate bookings and collected amounts by last payment method, one method per booking."""
    by_method = measure(df, "bookings", "collected", by=["last_payment_method"])
    return with_percent_of_total(
        by_method, "last_payment_method", share_pct="bookings"
    ).select(
        "last_payment_method",
        F.translate("last_payment_method", "_", " ").alias("label"),
        "bookings",
        "share_pct",
        "collected",
    )


def open_balances(df: DataFrame) -> DataFrame:
    """Return confirmed bookings with an outstanding balance."""
    return df.filter("is_confirmed AND payment_gap > 0").select(
        "booking_id",
        "booking_date",
        "customer_id",
        "customer_name",
        "total_amount",
        "approved_paid_amount",
        "payment_gap",
    )


def find_refund_candidates(df: DataFrame) -> DataFrame:
    """Return cancelled bookings with a positive approved payment total."""
    return df.filter("is_cancelled AND approved_paid_amount > 0").select(
        "booking_id",
        "customer_id",
        "customer_name",
        "total_amount",
        "approved_paid_amount",
        "last_payment_method",
    )


def summarize_coverage_bands(df: DataFrame) -> DataFrame:
    """Aggregate confirmed bookings into 10 percent payment coverage bands, truncating toward zero.

    The division uses integer cents: with doubles, exactly 30 percent can evaluate to 29.99…
    """
    cents_df = df.filter("is_confirmed").withColumns(
        {
            "paid": to_cents(F.col("approved_paid_amount")).try_cast("bigint"),
            "total": to_cents(F.col("total_amount")).try_cast("bigint"),
        }
    )
    band = F.expr(
        "if(total > 0, try_multiply(try_multiply(paid, 10) DIV total, 10), 0)"
    )
    return measure(
        cents_df.withColumn("band_pct", band), "bookings", "receivable", by=["band_pct"]
    )
