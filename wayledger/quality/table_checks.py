"""Data-quality checks run on the wide table after a bootstrap or a merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayledger.bookings.wide import WIDE_COLUMNS
from wayledger.domains import ALLOWED_VALUES, PROVIDER_PRODUCTS
from wayledger.functions.arrays import melt
from wayledger.functions.money import (
    to_cents,
    money_sum,
    money_sum_or_zero,
    percent,
    sums_match,
)
from wayledger.metrics.definitions import metric
from wayledger.operators.dedup import distinct_ids
from wayledger.operators.joins import union_all
from wayledger.operators.task_size import repartition_by_key

SUMMED_COLUMNS = (
    "total_amount",
    "confirmed_revenue",
    "approved_paid_amount",
    "payment_gap",
)

_DATE_METRICS = ("first_date", "last_date")
_ROUNDED_METRICS = (*SUMMED_COLUMNS, "mean_coverage_pct")
_PAID_OUT_OF_RANGE = (
    "total_amount > 0 AND approved_paid_amount NOT BETWEEN 0 AND total_amount"
)


def _status_counts() -> dict[str, Column]:
    return {
        status: F.count_if(F.col("status") == status)
        for status in ALLOWED_VALUES["status"]
    }


def _count_rows_per_id(df: DataFrame) -> DataFrame:
    return (
        repartition_by_key(df.select("booking_id"), "booking_id")
        .groupBy("booking_id")
        .count()
    )


def baseline(df: DataFrame) -> DataFrame:
    """Compute a single row of metrics and checks to compare later table versions against."""
    duplicate_count = _count_rows_per_id(df).filter("count > 1").agg(F.count("*"))
    bad_flags = "is_confirmed != (status = 'confirmed') OR is_cancelled != (status = 'cancelled')"
    null_checks = {
        "no_airline": "airline",
        "no_hotel": "hotel_name",
        "no_customer": "customer_name",
        "no_payment": "last_payment_method",
    }
    metrics = df.agg(
        metric("bookings"),
        metric("contracted").alias("total_amount"),
        metric("confirmed_revenue"),
        metric("collected").alias("approved_paid_amount"),
        F.round(metric("mean_coverage_pct"), 2).alias("mean_coverage_pct"),
        *[count.alias(status) for status, count in _status_counts().items()],
        metric("first_date"),
        metric("last_date"),
        F.count_if(F.isnull("booking_date")).alias("null_dates"),
        F.count_if(F.expr(bad_flags)).alias("bad_flags"),
        *[
            F.count_if(F.isnull(column)).alias(name)
            for name, column in null_checks.items()
        ],
        metric("destinations"),
    )
    return metrics.select(
        "bookings",
        duplicate_count.scalar().alias("duplicate_ids"),
        *metrics.columns[1:],
    ).withColumn("ok", F.expr("duplicate_ids = 0 AND bad_flags = 0"))


def compare_baseline_metrics(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare each metric in the single-row ``expected`` with the ``baseline`` row in ``actual``.

    Dates are reported as days since the Unix epoch. Sums and the mean have a tolerance of 0.01
    absolute or 1e-9 relative, whichever is larger. Other metrics must be equal, and null matches
    only null.
    """
    measures = [name for name in expected.columns if name != "ok"]

    def unpivot_metrics(metrics: DataFrame, value_column: str) -> DataFrame:
        numeric_values = {
            name: F.unix_date(F.to_date(name)) if name in _DATE_METRICS else F.col(name)
            for name in measures
        }
        return metrics.select(
            melt(
                {name: value.cast("double") for name, value in numeric_values.items()},
                "measure",
                value_column,
            )
        )

    expected_cents = to_cents(F.col("expected"))
    actual_cents = to_cents(F.col("actual"))
    is_close = F.abs(actual_cents - expected_cents) <= F.greatest(
        F.lit(1.0), F.abs(expected_cents) * 1e-9
    )
    within_tolerance = (F.col("measure").isin(*_ROUNDED_METRICS) & is_close).eqNullSafe(
        True
    )
    return (
        union_all(
            [unpivot_metrics(expected, "expected"), unpivot_metrics(actual, "actual")]
        )
        .groupBy("measure")
        .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
        .withColumn("ok", F.equal_null("expected", "actual") | within_tolerance)
    )


def build_column_profile(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Check each expected column's position and type in the stored schema, and count its nulls."""
    stored_fields = {
        f.name: (i, f.dataType.simpleString())
        for i, f in enumerate(stored_schema, start=1)
    }

    def profile_column(position: int, name: str) -> Column:
        stored_position, data_type = stored_fields.get(name, (None, None))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit((stored_position, data_type) == (position, WIDE_COLUMNS[name])).alias(
                "ok"
            ),
            F.expr(f"count_if({name if stored_position else 'NULL'} IS NULL) AS nulls"),
        )

    profiles = F.array(
        *[
            profile_column(position, name)
            for position, name in enumerate(WIDE_COLUMNS, 1)
        ]
    )
    return (
        df.agg(F.count("*").alias("total"), profiles.alias("entries"))
        .select("total", F.inline("entries"))
        .withColumn("null_pct", percent(F.col("nulls"), F.col("total")))
        .drop("total")
    )


def reconcile_merge_totals(
    before: DataFrame, added: DataFrame, after: DataFrame, records: DataFrame
) -> DataFrame:
    """Check that each measure after a merge equals its prior value plus that of the added rows."""
    incoming_ids = distinct_ids(records, "booking_id").withColumn(
        "is_incoming", F.lit(True)
    )

    def compute_measures(df: DataFrame, stage: str) -> DataFrame:
        totals = df.agg(
            F.count("*").alias("bookings"),
            *[money_sum_or_zero(name).alias(name) for name in SUMMED_COLUMNS],
            *[count.alias(status) for status, count in _status_counts().items()],
            F.count_if(F.isnull("last_payment_method")).alias("no_payment"),
        )
        # Count ids in a separate scan to avoid shuffling the summed columns by id.
        rows_per_id = _count_rows_per_id(df).join(incoming_ids, "booking_id", "left")
        id_counts = rows_per_id.selectExpr(
            "count(booking_id) AS distinct_ids",
            "coalesce(sum(count) FILTER (WHERE is_incoming), 0) AS incoming_ids",
        )
        return union_all(
            agg_df.unpivot([], None, "measure", stage) for agg_df in (totals, id_counts)
        )

    stages = {"before_value": before, "added_value": added, "after_value": after}
    actual = F.col("after_value")
    expected = F.col("before_value") + F.col("added_value")
    is_money = F.col("measure").isin(*SUMMED_COLUMNS)
    return (
        union_all(compute_measures(df, stage) for stage, df in stages.items())
        .groupBy("measure")
        .agg(*[F.max(stage).alias(stage) for stage in stages])
        .withColumn(
            "ok", (actual == expected) | (is_money & sums_match(actual, expected))
        )
    )


def reconcile_group_totals(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Check that each string dimension's groups, including the null group, sum to total revenue.

    The grand total is computed as an extra constant dimension, so only one pass is needed.
    """
    dimension_columns = {name: F.col(name) for name in dimensions} | {
        "whole": F.lit("")
    }
    metrics = F.struct(
        F.count("value").alias("groups"),
        money_sum("revenue", where="value IS NOT NULL").alias("grouped"),
        F.expr("sum(bookings) FILTER (WHERE value IS NULL) AS hidden_bookings"),
        money_sum("revenue", where="value IS NULL").alias("hidden"),
    )
    by_dimension = (
        df.select("confirmed_revenue", melt(dimension_columns, "dimension", "value"))
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("bookings"),
            money_sum("confirmed_revenue").alias("revenue"),
        )
        .groupBy("dimension")
        .agg(metrics.alias("figures"))
        .selectExpr("map_from_entries(collect_list(struct(dimension, figures))) AS cut")
    )
    return (
        by_dimension.withColumn("dimension", F.explode(F.lit(list(dimensions))))
        .selectExpr(
            "dimension",
            "coalesce(cut[dimension].groups, 0) AS group_count",
            "coalesce(cut[dimension].grouped, 0) AS grouped_revenue",
            "coalesce(cut[dimension].hidden_bookings, 0) AS excluded_bookings",
            "coalesce(cut[dimension].hidden, 0) AS excluded_revenue",
            "coalesce(cut['whole'].grouped, 0) AS total_revenue",
        )
        .withColumn(
            "ok",
            sums_match(
                F.col("total_revenue"), F.expr("grouped_revenue + excluded_revenue")
            ),
        )
    )


def has_provider_mismatch() -> Column:
    """Return true where a valid product type lacks a required provider or has an unexpected one."""
    product = F.col("product_type")
    mismatches = [
        product.isin(*types) != F.isnotnull(name)
        for name, types in PROVIDER_PRODUCTS.items()
    ]
    return product.isin(*ALLOWED_VALUES["product_type"]) & F.greatest(*mismatches)


def count_rule_violations(df: DataFrame) -> DataFrame:
    """Count the wide rows that violate each row-level rule, grouped by ``origin``.

    A violation of a ``derived`` rule indicates a pipeline bug or corrupted files. Other violations
    come from the input data.
    """
    derived_rules = {
        "calendar": "booking_year <=> year(booking_date) AND booking_month <=> month(booking_date)",
        "flags": "is_confirmed = (status <=> 'confirmed')"
        " AND is_cancelled = (status <=> 'cancelled')",
        "revenue": "confirmed_revenue <=> if(is_confirmed, total_amount, 0)",
        "gap": "payment_gap <=> total_amount - approved_paid_amount",
        "coverage": "payment_coverage_pct"
        " = if(total_amount > 0, approved_paid_amount / total_amount * 100, 0)",
    }
    violations = {
        name: ~F.expr(rule).eqNullSafe(True) for name, rule in derived_rules.items()
    } | {
        "providers_fit_product": has_provider_mismatch(),
        "paid_within_total": F.expr(_PAID_OUT_OF_RANGE),
        "paid_has_method": F.expr(
            "approved_paid_amount != 0 AND last_payment_method IS NULL"
        ),
    }
    counts = df.groupBy("origin").agg(
        F.count("*").alias("bookings"),
        *[F.count_if(violation).alias(name) for name, violation in violations.items()],
    )
    per_rule = counts.unpivot(["origin", "bookings"], None, "rule", "breaches")
    return per_rule.withColumn("derived", F.col("rule").isin(*derived_rules))


def find_coverage_outliers(df: DataFrame) -> DataFrame:
    """Find bookings with a positive total whose paid amount is negative or exceeds that total."""
    return df.filter(_PAID_OUT_OF_RANGE).selectExpr(
        "booking_id",
        "total_amount",
        "approved_paid_amount",
        "payment_coverage_pct",
        "if(approved_paid_amount < 0, 'negative', 'overpaid') AS problem",
    )
