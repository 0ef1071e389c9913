"""Map sheet columns to record fields by header name, never by position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.text import fold
from wayledger.sources.schemas import RECORD_FIELDS

FIELDS = list(RECORD_FIELDS)

# A row missing any of these would silently corrupt the revenue or collection metrics.
REQUIRED_FIELDS = [
    "booking_id",
    "booking_date",
    "product_type",
    "status",
    "total_amount",
    "payment_amount",
    "payment_status",
]
OPTIONAL_FIELDS = [name for name in FIELDS if name not in REQUIRED_FIELDS]

# Normalized header names accepted for each field, in addition to the field name itself.
HEADER_ALIASES = {
    "booking_id": ("id_reserva", "reserva"),
    "booking_date": ("fecha", "fecha_reserva"),
    "customer_id": ("id_cliente",),
    "customer_name": ("cliente", "nombre_cliente"),
    "customer_country": ("pais", "pais_cliente"),
    "destination_city": ("destino", "ciudad_destino"),
    "product_type": ("tipo_producto",),
    "status": ("estado",),
    "airline": ("aerolinea", "linea_aerea"),
    "hotel_name": ("hotel", "nombre_hotel"),
    "total_amount": ("monto_total", "importe", "amount"),
    "payment_amount": ("monto_pagado", "paid_amount"),
    "payment_status": ("estado_pago",),
    "payment_method": ("metodo_pago",),
}


def deduplicate_sheets(sheets: DataFrame) -> DataFrame:
    """Drop the exact duplicates produced by replayed runs."""
    return sheets.dropDuplicates(["run_id"])


def with_header_mapping(sheets: DataFrame) -> DataFrame:
    """Add the header-to-field mapping, computed once per sheet rather than once per row.

    ``folded`` (normalized names) and ``mapped`` (field names) are aligned with ``header``.
    ``places`` is aligned with ``FIELDS`` and holds the index of each field's rightmost column, or
    null. ``usable`` is true if every required field has a column.
    """
    map_entries = (
        f"'{name}', '{field}'"
        for field in FIELDS
        for name in (field, *HEADER_ALIASES[field])
    )
    header_to_field = F.expr(f"map({', '.join(map_entries)})")

    def find_last_index(field: Column) -> Column:
        return F.array_max(
            F.transform(
                "mapped", lambda mapped_field, i: F.when(mapped_field == field, i)
            )
        )

    return (
        sheets.withColumn("folded", F.transform("header", fold))
        .withColumn(
            "mapped",
            F.transform("folded", lambda name: F.try_element_at(header_to_field, name)),
        )
        .withColumns(
            {
                "places": F.transform(F.lit(FIELDS), find_last_index),
                "usable": F.size(_find_missing_fields(REQUIRED_FIELDS)) == 0,
            }
        )
    )


def get_column_index(field: str) -> Column:
    """Return a field's column index in a sheet processed by ``with_header_mapping``."""
    return F.col("places")[FIELDS.index(field)]


def _find_missing_fields(fields: Sequence[str]) -> Column:
    return F.array_except(F.lit(fields), "mapped")


def header_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per header entry with its normalized name, field and whether it is used."""
    entries = with_header_mapping(sheets).selectExpr(
        "run_id",
        "places",
        "posexplode(arrays_zip(header, folded, mapped)) AS (place, entry)",
    )
    return entries.selectExpr(
        "run_id",
        "place + 1 AS col_no",
        "entry.header AS header_text",
        "entry.folded",
        "entry.mapped AS field",
        "array_contains(places, place) <=> true AS used",
    )


def find_header_issues() -> Column:
    """Return a struct of a mapped sheet's missing fields and unknown headers."""
    unknown_headers_expr = (
        "filter(header, (text, i) -> mapped[i] IS NULL AND folded[i] != '')"
    )
    return F.struct(
        _find_missing_fields(REQUIRED_FIELDS).alias("missing_required"),
        _find_missing_fields(OPTIONAL_FIELDS).alias("missing_optional"),
        F.expr(unknown_headers_expr).alias("unknown_headers"),
    )


def validate_headers(sheets: DataFrame) -> DataFrame:
    """Report each sheet's missing fields and unknown headers, and whether the sheet is usable."""
    validated_sheets = with_header_mapping(sheets).withColumn(
        "findings", find_header_issues()
    )
    return validated_sheets.select("run_id", "findings.*", "usable")
