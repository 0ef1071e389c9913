"""Customer reports over the wide bookings table. Rows without a customer have a null id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayledger.metrics.definitions import measure
from wayledger.operators.dedup import distinct_ids
from wayledger.operators.joins import join_dimension
from wayledger.operators.sizing import get_shuffle_partitions

CITIES_PER_TILE = 500

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_LOG_REGISTERS = 14


def rank_countries_by_customers(df: DataFrame) -> DataFrame:
    """Rank countries by the number of distinct customers with a booking."""
    by_country = measure(df, "customers", "bookings", by=["customer_country"])
    rank_window = Window.orderBy(
        F.desc("customers"), F.asc_nulls_last("customer_country")
    )
    return by_country.withColumn("rank", F.row_number().over(rank_window))


def summarize_customers(df: DataFrame) -> DataFrame:
    """Aggregate bookings, destinations, revenue and booking date range per customer id."""
    return measure(
        df.filter("customer_id IS NOT NULL"),
        "bookings",
        "cancelled",
        "destinations",
        "confirmed_revenue",
        "first_date",
        "last_date",
        by=["customer_id"],
    )


def _filter_known_customers(df: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    return df if known_ids is None else df.join(known_ids, "customer_id", "left_semi")


def find_pending_with_cancellations(
    df: DataFrame,
    known_ids: DataFrame | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return pending bookings of customers who also have a cancelled booking.

    ``known_ids`` restricts the result to those customers. See ``join_dimension`` for ``key_source``.
    """
    cancelling_ids = _filter_known_customers(
        distinct_ids(df.filter("is_cancelled"), "customer_id"), known_ids
    )
    pending_df = df.filter("status = 'pending'")
    matched_df = join_dimension(
        pending_df,
        cancelling_ids,
        "customer_id",
        spread_by=["booking_id"],
        how="left_semi",
        key_source=key_source,
    )
    return matched_df.select(
        "booking_id", "customer_id", "destination_city", "total_amount"
    )


def destination_pairs(
    df: DataFrame,
    known_ids: DataFrame | None = None,
    cities_per_tile: int = CITIES_PER_TILE,
) -> DataFrame:
    """Count shared customers and their booking pairs for each pair of destinations.

    Bookings are pre-aggregated by customer and city before the self-join, and the counts are
    multiplied, so each customer contributes at most one row per destination pair. To limit skew,
    a customer's cities are split into tiles, and each pair of tiles is a separate join key.
    ``known_ids`` restricts the count to those customers.
    """
    keys = ["customer_id", "destination_city"]
    ordered_window = Window.partitionBy("customer_id").orderBy("destination_city")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    customer_cities = (
        _filter_known_customers(
            measure(df.dropna(subset=keys), "bookings", by=keys), known_ids
        )
        .withColumns(
            {
                "tile": F.floor(
                    (F.row_number().over(ordered_window) - 1) / cities_per_tile
                ),
                "cities": F.count("*").over(full_window),
            }
        )
        .filter("cities > 1")
        .withColumn("last_tile", F.floor((F.col("cities") - 1) / cities_per_tile))
    )

    def build_join_side(
        suffix: str, other_suffix: str, other_tiles_expr: str
    ) -> DataFrame:
        return customer_cities.selectExpr(
            "customer_id",
            f"destination_city AS city_{suffix}",
            f"bookings AS bookings_{suffix}",
            f"tile AS tile_{suffix}",
            f"explode({other_tiles_expr}) AS tile_{other_suffix}",
        )

    # The join fans out, so its partitions must not be coalesced based on input size.
    join_keys = ["customer_id", "tile_a", "tile_b"]
    return (
        build_join_side("a", "b", "sequence(tile, last_tile)")
        .repartition(get_shuffle_partitions(df), *join_keys)
        .join(build_join_side("b", "a", "sequence(0, tile)"), join_keys)
        .filter("city_a < city_b")
        .groupBy("city_a", "city_b")
        .agg(
            F.count("*").alias("customers"),
            F.sum(F.col("bookings_a") * F.col("bookings_b")).alias("booking_pairs"),
        )
    )


def estimate_distinct_customers(df: DataFrame) -> DataFrame:
    """Estimate distinct customers by destination and year, by each separately, and overall.

    Bookings are scanned once into a HyperLogLog sketch per destination and year. Coarser levels
    merge those sketches, so customer ids are never shuffled.
    """
    keys = ["destination_city", "booking_year"]
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_LOG_REGISTERS)
    levels = F.lit(["destination_year", "destination", "year", "all"])
    return (
        df.filter("customer_id IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("bookings"), sketch.alias("sketch"))
        .cube(*keys)
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("bookings").alias("bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", *keys, "bookings", "customers")
    )
