"""Schema definitions for all input tables."""

from collections.abc import Mapping

type Schema = Mapping[str, str]

# The five operational source tables. The first column of each is its primary key.
OPERATIONAL_SOURCES: dict[str, Schema] = {
    "customers": {
        "customer_id": "string",
        "customer_name": "string",
        "email": "string",
        "country": "string",
        "created_at": "string",
    },
    "flights": {
        "flight_id": "string",
        "origin_city": "string",
        "destination_city": "string",
        "airline": "string",
        "price": "double",
    },
    "hotels": {
        "hotel_id": "string",
        "hotel_name": "string",
        "city": "string",
        "stars": "int",
        "price_per_night": "double",
    },
    "bookings": {
        "booking_id": "string",
        "customer_id": "string",
        "booking_date": "string",
        "destination_city": "string",
        "product_type": "string",
        "flight_id": "string",
        "hotel_id": "string",
        "status": "string",
        "total_amount": "double",
    },
    "payments": {
        "payment_id": "string",
        "booking_id": "string",
        "payment_method": "string",
        "amount": "double",
        "payment_status": "string",
    },
}

# The 14 booking fields extracted from a document, in the format passed downstream.
RECORD_FIELDS: Schema = {
    "booking_id": "string",
    "booking_date": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_country": "string",
    "destination_city": "string",
    "product_type": "string",
    "status": "string",
    "airline": "string",
    "hotel_name": "string",
    "total_amount": "double",
    "payment_amount": "double",
    "payment_status": "string",
    "payment_method": "string",
}

INCOMING_RECORDS: Schema = {
    "run_id": "string",
    "line_no": "int",
    "landed_at": "timestamp",
    **RECORD_FIELDS,
}

# Sheet records also carry their source row number, which counts blank and rejected rows.
SHEET_RECORDS: Schema = {**INCOMING_RECORDS, "row_no": "int"}

LOGGED_STATEMENTS: Schema = {
    "query_id": "bigint",
    "ts": "timestamp",
    "sql_text": "string",
    "result_types": "array<string>",
    "result_cells": "array<array<string>>",
}

OCR_DOCUMENTS: Schema = {
    "run_id": "string",
    "document_key": "string",
    "page_count": "int",
    "blocks": (
        "array<struct<id: string, block_type: string, text: string, row_index: int,"
        " column_index: int, selection_status: string,"
        " relationships: array<struct<type: string, ids: array<string>>>>>"
    ),
}

TABLES: dict[str, Schema] = {
    **OPERATIONAL_SOURCES,
    "arrival_events": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "ocr_documents": OCR_DOCUMENTS,
    "document_grids": {
        "run_id": "string",
        "header": "array<string>",
        "body": "array<array<string>>",
    },
    "incoming_records": INCOMING_RECORDS,
    "query_log": LOGGED_STATEMENTS,
    "saved_replies": LOGGED_STATEMENTS,
    "log_lines": {
        "log_id": "bigint",
        "ts": "timestamp",
        "source": "string",
        "request_id": "string",
        "message": "string",
    },
    "metric_points": {
        "ts": "timestamp",
        "namespace": "string",
        "metric_name": "string",
        "dimension": "string",
        "value": "double",
        "received_at": "timestamp",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
