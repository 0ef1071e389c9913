"""Reconcile documents with operational sources to find mismatches an insert-only merge ignores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.records import deduplicate_records
from wayledger.bookings.wide import WIDE_COLUMNS
from wayledger.functions.arrays import melt, names_where
from wayledger.functions.money import to_cents
from wayledger.operators.dedup import kept
from wayledger.operators.joins import join_dimension, prefilter_by_keys, union_all
from wayledger.quality.table_checks import has_provider_mismatch

OPEN_DOMAIN_FIELDS = ("destination_city", "customer_country", "airline", "hotel_name")


def compare_bookings(base: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare two sets of wide rows by booking id, reporting unmatched ids and differing fields."""

    def column_pair(column: str) -> tuple[Column, Column]:
        return F.col(f"base.{column}"), F.col(f"stated.{column}")

    def amounts_match(column: str) -> Column:
        left, right = column_pair(column)
        return left.eqNullSafe(right) | (
            F.abs(to_cents(left) - to_cents(right)) <= 1
        ).eqNullSafe(True)

    field_matches = {
        **{
            n: F.equal_null(*column_pair(n))
            for n in ("destination_city", "product_type", "status")
        },
        "total_amount": amounts_match("total_amount"),
        "paid": amounts_match("approved_paid_amount"),
    }
    differing_fields = F.concat_ws(
        ",", *[F.when(~matches, name) for name, matches in field_matches.items()]
    )
    base_id, document_booking_id = column_pair("booking_id")
    match_status = (
        F.when(document_booking_id.isNull(), "base_only")
        .when(base_id.isNull(), "document_only")
        .when(differing_fields == "", "equal")
        .otherwise("different")
    )
    joined = base.alias("base").join(
        documents.alias("stated"), base_id == document_booking_id, "full"
    )
    return joined.select(
        F.coalesce(base_id, document_booking_id).alias("booking_id"),
        match_status.alias("verdict"),
        F.when(base_id == document_booking_id, differing_fields).alias(
            "differing_fields"
        ),
        F.expr("round(stated.total_amount - base.total_amount, 2) AS total_difference"),
    )


def compare_rows(
    expected: DataFrame,
    actual: DataFrame,
    labels: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Report whether each expected row's booking exists in ``actual`` and which columns differ.

    Only the wide columns present in ``expected`` are compared; its ``labels`` are passed through.
    Doubles match within ``tolerance``, other values must be equal, and null matches only null.
    """
    compare_columns = [
        name for name in list(WIDE_COLUMNS)[1:] if name in expected.columns
    ]
    values = F.struct(
        *[F.col(name).cast(WIDE_COLUMNS[name]).alias(name) for name in compare_columns]
    )
    expected_structs = expected.select(*labels, "booking_id", values.alias("wanted"))
    actual_structs = prefilter_by_keys(actual, expected, "booking_id").select(
        "booking_id", values.alias("found")
    )

    def differs(name: str) -> Column:
        left = F.col("wanted")[name]
        right = F.col("found")[name]
        is_close = (
            F.abs(left - right) <= tolerance
            if WIDE_COLUMNS[name] == "double"
            else F.lit(False)
        )
        return ~(left.eqNullSafe(right) | is_close.eqNullSafe(True))

    differing_columns = F.when(
        F.isnotnull("found"), names_where({n: differs(n) for n in compare_columns})
    )
    match_status = F.when(F.isnull("found"), "missing").when(
        F.size(differing_columns) == 0, "equal"
    )
    return join_dimension(
        expected_structs, actual_structs, "booking_id", spread_by=[*labels, "wanted"]
    ).select(
        *labels,
        "booking_id",
        match_status.otherwise("different").alias("verdict"),
        differing_columns.alias("differing_columns"),
    )


def find_identity_conflicts(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Find records whose name or country differs from that of the matching customer."""
    known_customers = kept(customers, "customer_name", "country").toDF(
        "customer_id", "known_name", "known_country"
    )
    documents = deduplicate_records(
        records, "customer_id", "customer_name", "customer_country"
    ).toDF("run_id", "line_no", "customer_id", "document_name", "document_country")
    name_differs = ~F.equal_null("document_name", "known_name")
    country_differs = ~F.equal_null("document_country", "known_country")
    record_key = ["run_id", "line_no"]
    compare_columns = (
        "document_name",
        "known_name",
        "document_country",
        "known_country",
    )
    return (
        join_dimension(
            documents,
            known_customers,
            "customer_id",
            spread_by=record_key,
            how="inner",
            key_source=records,
        )
        .filter(name_differs | country_differs)
        .select(*record_key, "customer_id", *compare_columns)
        .withColumn(
            "conflict",
            F.when(~name_differs, "country")
            .when(~country_differs, "name")
            .otherwise("both"),
        )
    )


def find_provider_violations(base: DataFrame, added: DataFrame) -> DataFrame:
    """Find base and document rows whose airline or hotel doesn't match their product type."""

    def select_violations(df: DataFrame, origin: str) -> DataFrame:
        return df.filter(has_provider_mismatch()).selectExpr(
            "booking_id",
            f"'{origin}' AS origin",
            "product_type",
            "airline",
            "hotel_name",
        )

    return select_violations(base, "base").unionByName(
        select_violations(added, "document")
    )


def count_open_domain_values(base: DataFrame, records: DataFrame) -> DataFrame:
    """Count each city, country, airline and hotel separately in the wide rows and the records."""
    field_values = melt(
        {name: F.col(name) for name in OPEN_DOMAIN_FIELDS}, "field", "value"
    )
    documents = deduplicate_records(records, *OPEN_DOMAIN_FIELDS)
    return (
        base.select(field_values, F.lit(False).alias("stated"))
        .unionByName(documents.select(field_values, F.lit(True).alias("stated")))
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            F.count_if(~F.col("stated")).alias("bookings"),
            F.count_if("stated").alias("records"),
        )
    )


def detect_answer_drift(
    before: DataFrame, after: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare two sets of golden answers. A value present in only one set counts as changed."""
    answer_sets = [
        before.withColumnRenamed("value", "old"),
        after.withColumnRenamed("value", "new"),
    ]
    return (
        union_all(answer_sets)
        .groupBy("question", "label")
        .agg(F.max("old").alias("before_value"), F.max("new").alias("after_value"))
        .selectExpr("*", "after_value - before_value AS difference")
        .withColumn(
            "changed",
            F.coalesce(
                F.abs("difference") > tolerance,
                ~F.equal_null("before_value", "after_value"),
            ),
        )
    )
