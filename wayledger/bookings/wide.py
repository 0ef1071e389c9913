"""Build the denormalized wide table, with one row per booking.

Rows come from the operational sources or from document records. Both paths share the same
derived column logic, so rows are consistent regardless of their origin.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.payments import APPROVED_FILTER, aggregate_approved_payments
from wayledger.domains import PROVIDER_PRODUCTS
from wayledger.functions.dates import parse_source_date
from wayledger.operators.dedup import distinct_ids, kept
from wayledger.operators.joins import join_dimension
from wayledger.operators.sizing import fits_broadcast, fits_hash_join
from wayledger.sources.schemas import OPERATIONAL_SOURCES, Schema
from wayledger.sources.tables import Sources

# Schema of the published table, in column order.
WIDE_COLUMNS: Schema = {
    "booking_id": "string",
    "booking_date": "date",
    "booking_year": "int",
    "booking_month": "int",
    "destination_city": "string",
    "product_type": "string",
    "status": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_country": "string",
    "airline": "string",
    "hotel_name": "string",
    "total_amount": "double",
    "confirmed_revenue": "double",
    "approved_paid_amount": "double",
    "payment_gap": "double",
    "payment_coverage_pct": "double",
    "is_confirmed": "boolean",
    "is_cancelled": "boolean",
    "last_payment_method": "string",
}

JOINED_SOURCES = ("payments", "flights", "hotels", "customers")


def build_wide_rows(
    sources: Sources, sources_to_join: Collection[str] = JOINED_SOURCES
) -> DataFrame:
    """Build wide rows from the raw sources.

    Sources not in ``sources_to_join`` aren't read and their columns are omitted. The exception is
    ``customer_id``, which then keeps the booking's value whether or not the customer exists.
    """
    df = _with_parsed_date(kept(_select_source_columns(sources, "bookings")))
    if "payments" in sources_to_join:
        # Join payments first, while the bookings are still partitioned by booking_id.
        payment_totals = aggregate_approved_payments(
            _select_source_columns(sources, "payments")
        )
        df = df.join(payment_totals, "booking_id", "left")
    if "flights" in sources_to_join:
        df = _join_dimension(df, kept(sources["flights"], "airline"), sources)
    if "hotels" in sources_to_join:
        df = _join_dimension(df, kept(sources["hotels"], "hotel_name"), sources)
    if "customers" in sources_to_join:
        df = with_customers(df, sources)
    # Add derived columns last to avoid shuffling them in the joins.
    df = _with_sale_columns(
        _with_collection_columns(df) if "payments" in sources_to_join else df
    )
    available_columns = df.columns
    return df.selectExpr(*[name for name in WIDE_COLUMNS if name in available_columns])


def build_customer_dimension(sources: Sources) -> DataFrame:
    """Return the wide table's three customer columns, with one row per customer."""
    customers = kept(sources["customers"], "customer_name", "country")
    return customers.withColumnRenamed("country", "customer_country")


def with_customers(bookings: DataFrame, sources: Sources) -> DataFrame:
    """Left join the customer columns. Unmatched bookings get nulls, including ``customer_id``."""
    df = _join_dimension(
        bookings,
        build_customer_dimension(sources).withColumn("known", F.lit(True)),
        sources,
    )
    return df.withColumn("customer_id", F.expr("if(known, customer_id, NULL)")).drop(
        "known"
    )


def filter_by_known_customers(bookings: DataFrame, sources: Sources) -> DataFrame:
    """Return the bookings whose customer exists, reading only the id column of ``customers``."""
    customer_ids = distinct_ids(sources["customers"], "customer_id")
    return _join_dimension(bookings, customer_ids, sources, how="left_semi")


def _select_source_columns(sources: Sources, name: str) -> DataFrame:
    return sources[name].selectExpr(*OPERATIONAL_SOURCES[name])


def _join_dimension(
    df: DataFrame, dimension: DataFrame, sources: Sources, how: str = "left"
) -> DataFrame:
    """Join bookings to a dimension on its first column, detecting hot keys in the raw bookings."""
    join_key = dimension.columns[0]
    raw_bookings = sources["bookings"]
    if fits_hash_join(dimension) and not fits_broadcast(dimension):
        # A shuffle hash join avoids sorting all bookings by the join key.
        dimension = dimension.hint("shuffle_hash")
    return join_dimension(
        df,
        dimension,
        join_key,
        spread_by=["booking_id"],
        how=how,
        key_source=raw_bookings,
    )


def get_consistency_rules() -> dict[str, tuple[str, Column]]:
    """Map each conditional record field to its controlling field and the condition to keep it."""
    rules = {
        provider: ("product_type", F.col("product_type").isin(*products))
        for provider, products in PROVIDER_PRODUCTS.items()
    }
    return rules | {"payment_method": ("payment_status", F.expr(APPROVED_FILTER))}


def record_rows(records: DataFrame, *extra: str) -> DataFrame:
    """Convert document records (one payment each) to wide rows, keeping the ``extra`` columns."""
    cleaned_columns = {
        field: F.when(keep_condition, F.col(field))
        for field, (_, keep_condition) in get_consistency_rules().items()
    }
    paid_amount = F.expr(f"if({APPROVED_FILTER}, payment_amount, 0)")
    df = records.withColumns({**cleaned_columns, "approved_paid_amount": paid_amount})
    df = df.withColumnRenamed("payment_method", "last_payment_method")
    return _with_collection_columns(
        _with_sale_columns(_with_parsed_date(df))
    ).selectExpr(*WIDE_COLUMNS, *extra)


def _with_parsed_date(df: DataFrame) -> DataFrame:
    return df.withColumn("booking_date", parse_source_date(F.col("booking_date")))


def _with_sale_columns(df: DataFrame) -> DataFrame:
    """Add the booking year and month, confirmed revenue and status flags."""
    return df.selectExpr(
        "*",
        "year(booking_date) AS booking_year",
        "month(booking_date) AS booking_month",
        "if(status = 'confirmed', total_amount, 0) AS confirmed_revenue",
        "status <=> 'confirmed' AS is_confirmed",
        "status <=> 'cancelled' AS is_cancelled",
    )


def _with_collection_columns(df: DataFrame) -> DataFrame:
    """Add the payment gap and coverage. Neither is capped, so overpayments remain visible."""
    return df.withColumn(
        "approved_paid_amount", F.zeroifnull("approved_paid_amount")
    ).selectExpr(
        "*",
        "total_amount - approved_paid_amount AS payment_gap",
        "if(total_amount > 0, approved_paid_amount / total_amount * 100, 0)"
        " AS payment_coverage_pct",
    )
