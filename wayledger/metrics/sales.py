"""Sales reports over the wide bookings table by destination, product, status and provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.arrays import melt
from wayledger.functions.text import strip_accents
from wayledger.metrics.definitions import measure
from wayledger.operators.joins import union_all
from wayledger.operators.ordering import top, top_n_per_group
from wayledger.operators.shares import with_percent_of_total
from wayledger.storage.scratch import materialize

# Wide table columns required to compute the golden answers.
GOLDEN_INPUT_COLUMNS = (
    "destination_city",
    "product_type",
    "customer_id",
    "customer_country",
    "confirmed_revenue",
    "payment_coverage_pct",
    "is_cancelled",
)


def _revenue_sort_order() -> list[Column]:
    return [
        F.desc_nulls_last("confirmed_revenue"),
        F.asc_nulls_last("destination_city"),
    ]


def top_destinations(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` destinations with the highest confirmed revenue."""
    by_city = measure(df, "confirmed_revenue", "bookings", by=["destination_city"])
    return top(by_city, n, *_revenue_sort_order())


def top_destinations_per_country(df: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer country's top destinations by revenue from priced, confirmed bookings."""
    keys = ["customer_country", "destination_city"]
    confirmed_df = df.filter("is_confirmed AND total_amount IS NOT NULL").dropna(
        subset=keys
    )
    by_city = measure(confirmed_df, "confirmed_revenue", "bookings", by=keys)
    return top_n_per_group(
        by_city, ["customer_country"], n, *_revenue_sort_order()
    ).select(
        "customer_country", "rank", "destination_city", "confirmed_revenue", "bookings"
    )


def product_mix(df: DataFrame) -> DataFrame:
    """Return bookings, confirmed revenue and their shares of the total per product type."""
    by_product = measure(df, "bookings", "confirmed_revenue", by=["product_type"])
    share_cols = {
        "booking_share_pct": "bookings",
        "revenue_share_pct": "confirmed_revenue",
    }
    return with_percent_of_total(by_product, "product_type", **share_cols)


def status_comparison(df: DataFrame) -> DataFrame:
    """Return booking count, contracted value and collected amount per status."""
    payment_metrics = ("contracted", "collected", "mean_coverage_pct")
    by_status = measure(df, "bookings", *payment_metrics, by=["status"])
    with_shares = with_percent_of_total(by_status, "status", share_pct="bookings")
    return with_shares.select("status", "bookings", "share_pct", *payment_metrics)


def provider_revenue(df: DataFrame) -> DataFrame:
    """Compute metrics per airline and per hotel name. A package counts in full under both.

    Rows with a null ``provider`` aggregate the bookings that have no provider of that kind.
    """
    provider_cols = {"airline": F.col("airline"), "hotel": F.col("hotel_name")}
    return measure(
        df.select("*", melt(provider_cols, "provider_kind", "provider")),
        "bookings",
        "confirmed_revenue",
        "cancellation_rate_pct",
        by=["provider_kind", "provider"],
    )


def find_destinations(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find destination names that equal or start with each search term, ignoring accents.

    An unmatched term is reported explicitly as a row with ``match_kind`` set to ``'none'``.
    """
    search_terms = F.transform(
        F.lit(list(dict.fromkeys(terms))),
        lambda term: F.struct(term.alias("term"), strip_accents(term).alias("wanted")),
    )
    matched_df = (
        measure(df, "bookings", by=["destination_city"])
        .withColumn("plain", strip_accents(F.col("destination_city")))
        .select("*", F.inline(search_terms))
        .filter(F.startswith("plain", "wanted"))
        .selectExpr(
            "term",
            "destination_city",
            "if(plain = wanted, 'equal', 'prefix') AS match_kind",
            "bookings",
        )
    )
    unmatched_terms = F.array_except(F.lit(list(terms)), F.collect_set("term"))
    unmatched_df = matched_df.agg(unmatched_terms.alias("terms")).selectExpr(
        "explode(terms) AS term", "'none' AS match_kind", "0 AS bookings"
    )
    return union_all([matched_df, unmatched_df])


def compute_golden_answers(df: DataFrame) -> DataFrame:
    """Compute the answers to the six reference questions used to validate reported metrics.

    One eager pass materializes four groupings of the bookings; the result reads only those.
    """
    dimensions = {
        "destination": F.col("destination_city"),
        "product": F.col("product_type"),
        "country": F.col("customer_country"),
        "all": F.lit(None).cast("string"),
    }
    # Count distinct customers only by country to keep the shuffle small for the other dimensions.
    melted = df.select("*", melt(dimensions, "cut", "label")).withColumn(
        "customer_id", F.when(F.col("cut") == "country", F.col("customer_id"))
    )
    metrics = ("confirmed_revenue", "customers", "cancelled", "cancellation_rate_pct")
    agg_df = materialize(
        measure(melted, *metrics, "mean_coverage_pct", by=["cut", "label"])
    )

    def select_metric(dimension: str, metric: str) -> DataFrame:
        return agg_df.filter(F.col("cut") == dimension).selectExpr(
            "label", f"double({metric}) AS value"
        )

    def select_top(dimension: str, metric: str) -> DataFrame:
        sort_order = [F.desc_nulls_last("value"), F.asc_nulls_last("label")]
        return select_metric(dimension, metric).orderBy(*sort_order).limit(1)

    def select_overall(metric: str, default: str = "NULL") -> DataFrame:
        return select_metric("all", metric).selectExpr(
            f"coalesce(max(value), {default}) AS value"
        )

    answers = {
        "top_destination": select_top("destination", "confirmed_revenue"),
        "cancelled_bookings": select_overall("cancelled", default="0"),
        "revenue_by_product": select_metric("product", "confirmed_revenue"),
        "top_country": select_top("country", "customers"),
        "cancellation_rate": select_overall("cancellation_rate_pct"),
        "mean_coverage": select_overall("mean_coverage_pct"),
    }
    return union_all(
        answer.select(F.lit(question).alias("question"), "*")
        for question, answer in answers.items()
    )
