"""Data-quality checks for the five raw sources, which have no enforced database constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.domains import ALLOWED_VALUES
from wayledger.functions.arrays import melt
from wayledger.functions.money import percent
from wayledger.operators.dedup import kept
from wayledger.operators.joins import union_all
from wayledger.sources.schemas import OPERATIONAL_SOURCES
from wayledger.sources.tables import Sources

# Relation name -> (referencing source, referenced source, join key).
FOREIGN_KEYS = {
    "booking_customer": ("bookings", "customers", "customer_id"),
    "booking_flight": ("bookings", "flights", "flight_id"),
    "booking_hotel": ("bookings", "hotels", "hotel_id"),
    "payment_booking": ("payments", "bookings", "booking_id"),
}
REQUIRED_FOREIGN_KEYS = ("booking_customer", "payment_booking")


def _versions(sources: Sources, name: str) -> DataFrame:
    """Return a source's distinct rows, each with its occurrence count in ``copies``."""
    return (
        sources[name]
        .groupBy(*OPERATIONAL_SOURCES[name])
        .agg(F.count("*").alias("copies"))
    )


def profile_sources(sources: Sources) -> DataFrame:
    """Count each source's raw rows by category: null id, exact duplicate, conflicting or retained."""

    def profile_source(name: str) -> DataFrame:
        key = next(iter(OPERATIONAL_SOURCES[name]))
        by_id = _versions(sources, name).groupBy(F.col(key).alias("id"))
        return by_id.agg(
            F.sum("copies").alias("copies"), F.count("*").alias("versions")
        ).selectExpr(
            f"'{name}' AS source",
            "coalesce(sum(copies), 0) AS raw_rows",
            "coalesce(sum(if(id IS NULL, copies, 0)), 0) AS null_ids",
            "coalesce(sum(if(id IS NULL, 0, copies - versions)), 0) AS exact_repeats",
            "coalesce(sum(if(id IS NULL, 0, versions - 1)), 0) AS conflicting_rows",
            "count(id) AS kept",
        )

    return union_all(map(profile_source, OPERATIONAL_SOURCES))


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate ids in each source and the columns in which their rows differ."""

    def name_if_differs(column: str) -> Column:
        differs = (
            f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
        )
        return F.expr(f"if({differs}, '{column}', NULL)")

    def find_duplicates(name: str) -> DataFrame:
        key, *value_columns = OPERATIONAL_SOURCES[name]
        return (
            _versions(sources, name)
            .filter(F.isnotnull(key))
            .groupBy(F.lit(name).alias("source"), F.col(key).alias("id"))
            .agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("versions"),
                F.concat_ws(",", *map(name_if_differs, value_columns)).alias(
                    "differing_columns"
                ),
            )
            .filter("copies > 1")
        )

    return union_all(map(find_duplicates, OPERATIONAL_SOURCES))


def orphans(sources: Sources) -> DataFrame:
    """Find orphaned foreign keys and count the deduplicated rows that reference each.

    References are aggregated before the join, so a hot key becomes one row and can't skew it.
    """

    def unpivot_foreign_keys(source: str) -> DataFrame:
        keys = {
            name: key
            for name, (child, _, key) in FOREIGN_KEYS.items()
            if child == source
        }
        references = melt(
            {name: F.col(key) for name, key in keys.items()}, "relation", "missing_id"
        )
        return kept(sources[source], *keys.values()).select(references)

    parent_keys = union_all(
        sources[parent].selectExpr(f"'{name}' AS relation", f"{key} AS missing_id")
        for name, (_, parent, key) in FOREIGN_KEYS.items()
    )
    return (
        union_all([unpivot_foreign_keys("bookings"), unpivot_foreign_keys("payments")])
        .filter(
            F.isnotnull("missing_id") | F.col("relation").isin(*REQUIRED_FOREIGN_KEYS)
        )
        .groupBy("relation", "missing_id")
        .agg(F.count("*").alias("orphans"))
        .join(parent_keys.distinct(), ["relation", "missing_id"], "left_anti")
    )


def count_closed_domain_values(sources: Sources) -> DataFrame:
    """Count each value of the closed-domain fields and flag whether it is allowed."""

    def unpivot_fields(source: str) -> DataFrame:
        fields = [
            name for name in ALLOWED_VALUES if name in OPERATIONAL_SOURCES[source]
        ]
        deduplicated = kept(sources[source], *fields)
        return deduplicated.select(
            melt({name: F.col(name) for name in fields}, "field", "value")
        )

    domain_checks = [
        F.when(F.col("field") == field, F.col("value").isin(*allowed_values))
        for field, allowed_values in ALLOWED_VALUES.items()
    ]
    counts = (
        union_all([unpivot_fields("bookings"), unpivot_fields("payments")])
        .groupBy("field", "value")
        .count()
    )
    field_totals = counts.groupBy("field").agg(F.sum("count").alias("whole"))
    return counts.join(F.broadcast(field_totals), "field").select(
        "field",
        "value",
        F.col("count").alias("frequency"),
        percent(F.col("count"), F.col("whole")).alias("share_pct"),
        F.coalesce(*domain_checks, F.lit(False)).alias("allowed"),
    )
