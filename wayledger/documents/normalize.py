"""Parse sheet rows into typed records and report the rows that fail validation.

No fields are derived here. Revenue, coverage and the provider rules belong to the wide table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayledger.documents.headers import (
    FIELDS,
    REQUIRED_FIELDS,
    find_header_issues,
    get_column_index,
    with_header_mapping,
)
from wayledger.documents.ocr import align_cells_to_header
from wayledger.domains import ALLOWED_VALUES, PROVIDER_PRODUCTS
from wayledger.functions.arrays import melt, names_where, evaluate_once
from wayledger.functions.dates import parse_sheet_date
from wayledger.functions.money import parse_sheet_amount
from wayledger.functions.text import fold, is_blank, normalize_whitespace
from wayledger.operators.joins import union_all

AMOUNT_FIELDS = ("total_amount", "payment_amount")


def _parse_domain_value(text: Column, field: str) -> Column:
    """Return the allowed value matching the text, or null. Exact matches skip normalization."""
    allowed_values = ALLOWED_VALUES[field]
    lookup = F.expr(
        "map(" + ", ".join(f"'{value}', '{value}'" for value in allowed_values) + ")"
    )
    return F.coalesce(
        F.try_element_at(lookup, text), F.try_element_at(lookup, fold(text))
    )


def _parse_field(text: Column, field: str) -> Column:
    if field == "booking_date":
        return parse_sheet_date(text)
    if field in AMOUNT_FIELDS:
        return parse_sheet_amount(text)
    if field in ALLOWED_VALUES:
        return _parse_domain_value(text, field)
    return normalize_whitespace(text)


def _explode_body_rows(mapped_sheets: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode sheets into body rows with ``keep_cols``, ``index``, ``row_no`` and ``raw_cells``."""
    if "body" in mapped_sheets.columns:
        rows = mapped_sheets.selectExpr(
            *keep_cols, "posexplode_outer(body) AS (index, raw_cells)"
        )
        return rows.withColumn("row_no", F.col("index") + 1)
    rows = mapped_sheets.selectExpr(
        *keep_cols, "header_columns", "posexplode_outer(lines) AS (index, line)"
    )
    cells = evaluate_once(align_cells_to_header(F.col("line"))).alias("raw_cells")
    return rows.select(*keep_cols, "index", "line.row_no", cells)


def read_rows(sheets: DataFrame, *carried: str) -> DataFrame:
    """Parse each body row into 14 typed fields and a validation status, ``fate``.

    Sheets have a ``header`` and either a dense ``body`` or sparse lines from ``ocr.with_header``.
    The status is accepted, blank, invalid_required (``unreadable`` lists the fields) or
    negative_amount; rejected rows keep their ``raw_cells``. A sheet without a body yields one row
    with null ``row_no`` and ``fate``, so that every run is reported. Each sheet's first row also
    holds its header issues in ``findings``. ``carried`` lists sheet columns to pass through.
    """
    sheet_cols = ["run_id", *carried, "usable"]
    cells = F.col("raw_cells")
    mapped_sheets = with_header_mapping(sheets).withColumn(
        "findings", find_header_issues()
    )
    parsed_rows = _explode_body_rows(
        mapped_sheets, *sheet_cols, "places", "findings"
    ).select(
        *sheet_cols,
        F.expr("if(index > 0, NULL, findings) AS findings"),
        "row_no",
        *[
            _parse_field(F.get(cells, get_column_index(field)), field).alias(field)
            for field in FIELDS
        ],
        cells,
    )
    validation_status = (
        F.when(F.isnull("row_no"), None)
        .when(is_blank(F.concat_ws("", cells)), "blank")
        .when(F.size("unreadable") > 0, "invalid_required")
        .when(F.least(*AMOUNT_FIELDS) < 0, "negative_amount")
        .otherwise("accepted")
    )
    return (
        parsed_rows.withColumn(
            "unreadable", names_where({f: F.isnull(f) for f in REQUIRED_FIELDS})
        )
        .withColumn("fate", validation_status)
        .withColumn("raw_cells", F.when(_is_rejected(), cells))
    )


def _is_rejected() -> Column:
    return F.expr("fate NOT IN ('accepted', 'blank')")


def accepted(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.filter("fate = 'accepted'")


def number_accepted_records(parsed_rows: DataFrame) -> DataFrame:
    """Return the accepted rows with a 1-based ``line_no`` within each sheet."""
    sheet_window = Window.partitionBy("run_id").orderBy("row_no")
    return accepted(parsed_rows).withColumn(
        "line_no", F.row_number().over(sheet_window)
    )


def rejects(parsed_rows: DataFrame) -> DataFrame:
    """Return rejected rows with their reason and raw cells, excluding rows of unusable sheets."""
    return parsed_rows.filter(F.col("usable") & _is_rejected()).selectExpr(
        "run_id",
        "row_no",
        "fate AS reason",
        "nullif(array_join(unreadable, ','), '') AS fields",
        "raw_cells",
    )


def find_missing_providers(parsed_rows: DataFrame) -> DataFrame:
    """Find accepted rows missing a provider for their product type. This is only a warning."""
    missing_conditions = {
        provider: F.col("product_type").isin(*products) & F.isnull(provider)
        for provider, products in PROVIDER_PRODUCTS.items()
    }
    missing_field = F.explode(names_where(missing_conditions)).alias("missing_field")
    return accepted(parsed_rows).select(
        "run_id", "row_no", missing_field, "booking_id", "product_type"
    )


def find_duplicate_ids(parsed_rows: DataFrame) -> DataFrame:
    """Find duplicate booking IDs among each sheet's accepted rows and flag conflicting values."""
    record = F.struct(*FIELDS)
    return (
        accepted(parsed_rows)
        .groupBy("run_id", "booking_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            (F.min(record) != F.max(record)).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def summarize_runs(parsed_rows: DataFrame) -> DataFrame:
    """Return each run's row counts by status, ordered accepted IDs and readiness for the merge.

    Collecting the IDs is safe because each group is one sheet, which arrived as a single row.
    """
    is_accepted = F.col("fate") == "accepted"
    sorted_bookings = F.sort_array(
        F.collect_list(F.when(is_accepted, F.struct("row_no", "booking_id")))
    )
    body_row_count = F.zeroifnull(F.max("row_no")).cast("bigint")
    run_stats = parsed_rows.groupBy("run_id", "usable").agg(
        body_row_count.alias("body_rows"),
        (body_row_count - F.count_if(F.col("fate") != "blank")).alias("blank"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(_is_rejected()).alias("rejected"),
        sorted_bookings["booking_id"].alias("booking_ids"),
    )
    outcome = (
        F.when(~F.col("usable"), "missing_headers")
        .when(F.col("accepted") == 0, "no_records")
        .otherwise("ready")
    )
    return run_stats.select("run_id", outcome.alias("outcome"), *run_stats.columns[2:])


def _select_header_issues(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.filter("findings IS NOT NULL").select("run_id", "findings.*")


def find_unusable_sheets(parsed_rows: DataFrame) -> DataFrame:
    """Return runs whose entire sheet is rejected, with the missing required ``fields``."""
    unusable_sheets = _select_header_issues(parsed_rows.filter("NOT usable"))
    return unusable_sheets.selectExpr(
        "run_id", "array_join(missing_required, ',') AS fields"
    )


def warnings(parsed_rows: DataFrame) -> DataFrame:
    """Return non-fatal data quality issues with a ``kind``, ``subject`` and optional ``row_no``."""
    header_issues = {
        "unknown_header": F.col("unknown_headers"),
        "absent_header": F.col("missing_optional"),
    }
    return union_all(
        [
            _select_header_issues(parsed_rows)
            .select("run_id", melt(header_issues, "kind", "subjects"))
            .selectExpr("run_id", "kind", "explode(subjects) AS subject"),
            find_missing_providers(parsed_rows).selectExpr(
                "run_id",
                "'missing_provider' AS kind",
                "missing_field AS subject",
                "row_no",
            ),
            find_duplicate_ids(parsed_rows).selectExpr(
                "run_id",
                "'repeated_id' AS kind",
                "booking_id AS subject",
                "last_row AS row_no",
            ),
        ]
    )


def _unpivot_raw_cells(sheets: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to one row per body row and mapped field. Missing cells become empty strings."""
    column_indexes = {field: get_column_index(field) for field in fields}
    return (
        with_header_mapping(sheets)
        .selectExpr("run_id", "places", "posexplode(body) AS (index, cells)")
        .select("run_id", "index", "cells", melt(column_indexes, "field", "place"))
        .filter("place IS NOT NULL")
        .selectExpr(
            "run_id",
            "index + 1 AS row_no",
            "field",
            "coalesce(get(cells, place), '') AS raw_text",
        )
    )


def parse_date_cells(sheets: DataFrame) -> DataFrame:
    """Return the raw text and parsed date of every date cell."""
    date_cells = _unpivot_raw_cells(sheets, ["booking_date"]).drop("field")
    return date_cells.withColumn("booking_date", parse_sheet_date(F.col("raw_text")))


def parse_amount_cells(sheets: DataFrame) -> DataFrame:
    """Return the raw text and parsed amount of every amount cell."""
    return _unpivot_raw_cells(sheets, AMOUNT_FIELDS).withColumn(
        "amount", parse_sheet_amount(F.col("raw_text"))
    )


def parse_domain_cells(sheets: DataFrame) -> DataFrame:
    """Return each distinct raw value of the categorical fields with its parsed value and count."""
    text = F.col("raw_text")
    value = F.coalesce(
        *[
            F.when(F.col("field") == field, _parse_domain_value(text, field))
            for field in ALLOWED_VALUES
        ]
    )
    raw_value_counts = (
        _unpivot_raw_cells(sheets, list(ALLOWED_VALUES))
        .groupBy("field", "raw_text")
        .count()
    )
    return raw_value_counts.select(
        "field", text, value.alias("value"), F.col("count").alias("cells")
    )
