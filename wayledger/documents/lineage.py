"""Field-level lineage from published bookings back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.documents import ocr
from wayledger.documents.headers import FIELDS, with_header_mapping
from wayledger.documents.normalize import AMOUNT_FIELDS

# Wide-table expressions for record fields that aren't published under the same name.
_PUBLISHED_FIELD_EXPRS = {
    "payment_amount": "approved_paid_amount",
    "payment_method": "last_payment_method",
    "payment_status": "NULL",
}


def _format_fields(field_exprs: dict[str, str]) -> Column:
    """Return the 14 fields as a string array, with amounts formatted to two decimal places."""

    def format_field(field: str) -> Column:
        value = F.expr(field_exprs.get(field, field))
        if field in AMOUNT_FIELDS:
            return F.when(value.isNotNull(), F.format_string("%.2f", F.abs(value)))
        return value.cast("string")

    return F.array(*map(format_field, FIELDS))


def trace_lineage(
    published: DataFrame, records: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per booking and field with its raw OCR, normalized and published values.

    ``published`` holds wide-table rows with the ``run_id`` and ``line_no`` of their source record.
    ``records``, ``responses`` and ``runs`` are the datasets stored during ingestion.
    """
    normalized_records = records.select(
        "run_id", "line_no", "row_no", _format_fields({}).alias("normalized")
    )
    lines = with_header_mapping(ocr.with_header(ocr.sheets(responses))).select(
        "run_id", "header", "header_columns", "places", F.explode("lines").alias("line")
    )
    ocr_rows = lines.withColumns(
        {
            "row_no": F.col("line.row_no"),
            "cells": ocr.align_cells_to_header(F.col("line")),
        }
    )
    return (
        published.select(
            "booking_id",
            "run_id",
            "line_no",
            _format_fields(_PUBLISHED_FIELD_EXPRS).alias("shown"),
        )
        .join(normalized_records, ["run_id", "line_no"])
        .join(ocr_rows, ["run_id", "row_no"])
        .join(runs.select("run_id", "document_key", "first_delivery_id"), "run_id")
        .select("*", F.posexplode("places").alias("field_no", "place"))
        .select(
            "booking_id",
            F.lit(FIELDS)[F.col("field_no")].alias("field"),
            F.col("first_delivery_id").alias("delivery_id"),
            "document_key",
            "run_id",
            "row_no",
            F.get("header_columns", "place").alias("col_no"),
            F.get("header", "place").alias("header_text"),
            F.get("cells", "place").alias("raw_text"),
            F.get("normalized", "field_no").alias("normalized_value"),
            F.get("shown", "field_no").alias("published_value"),
        )
    )
