"""Factories for test rows. All names, addresses, payloads and numbers are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from wayledger.documents.headers import FIELDS

START = datetime(2026, 12, 29, 23, 50, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def booking(booking_id: str | None, **changes: object) -> dict:
    return {
        "booking_id": booking_id,
        "customer_id": "C1",
        "booking_date": "2025-03-04",
        "destination_city": "Maraven",
        "product_type": "flight",
        "flight_id": "F1",
        "status": "confirmed",
        "total_amount": 100.0,
    } | changes


def make_payment(
    payment_id: str | None, booking_id: str | None, amount: float | None, **changes
) -> dict:
    return {
        "payment_id": payment_id,
        "booking_id": booking_id,
        "payment_method": "cash",
        "amount": amount,
        "payment_status": "approved",
    } | changes


def make_record(
    run_id: str, line_no: int, booking_id: str | None, landed: float = 0, **changes
) -> dict:
    return {
        "run_id": run_id,
        "line_no": line_no,
        "landed_at": at(landed),
        "booking_id": booking_id,
        "booking_date": "2026-08-25",
        "customer_id": "C1",
        "customer_name": "Ana Velmor",
        "customer_country": "Estrovia",
        "destination_city": "Olvenida",
        "product_type": "package",
        "status": "confirmed",
        "airline": "Zefrana Air",
        "hotel_name": "Casa Brumel",
        "total_amount": 400.0,
        "payment_amount": 300.0,
        "payment_status": "approved",
        "payment_method": "wallet",
    } | changes


def make_sheet_row(booking_id: str | None, **changes: str | None) -> list[str | None]:
    """Build the cells of a valid sheet row in ``FIELDS`` order, applying any overrides."""
    defaults = {field: str(value) for field, value in make_record("", 0, "").items()}
    return [
        (defaults | {"booking_id": booking_id} | changes)[field] for field in FIELDS
    ]


def block(
    block_id: str | None, block_type: str | None, *child_ids: str | None, **fields
) -> dict:
    relationships = [{"type": "CHILD", "ids": list(child_ids)}] if child_ids else None
    return {
        "id": block_id,
        "block_type": block_type,
        "relationships": relationships,
    } | fields


def make_table_blocks(
    grid: Sequence[Sequence[str | None]], table_id: str = "t"
) -> list[dict]:
    """Build the OCR blocks for a grid, omitting cells whose text is null."""
    blocks, cell_ids = [], []
    for r, row in enumerate(grid, start=1):
        for c, text in enumerate(row, start=1):
            if text is not None:
                cell_id = f"{table_id}-{r}-{c}"
                words = {f"{cell_id}-{n}": word for n, word in enumerate(text.split())}
                blocks += [
                    block(word_id, "WORD", text=word) for word_id, word in words.items()
                ]
                blocks.append(
                    block(cell_id, "CELL", *words, row_index=r, column_index=c)
                )
                cell_ids.append(cell_id)
    return [block(table_id, "TABLE", *cell_ids), *reversed(blocks)]


def document(run_id: str, blocks: list[dict] | None, name: str | None = None) -> dict:
    key = f"incoming-documents/{name or run_id}.pdf"
    return {"run_id": run_id, "document_key": key, "page_count": 1, "blocks": blocks}


def make_scanned_sheet(run_id: str, *rows: Sequence[str | None]) -> dict:
    return document(run_id, make_table_blocks([FIELDS, *rows]))


def with_misplaced_cell(ocr_document: dict, row: int, column: int) -> dict:
    """Return a copy of the document with an extra table cell, simulating an OCR position error."""
    table, *other_blocks = ocr_document["blocks"]
    updated_table = block(
        table["id"], "TABLE", *table["relationships"][0]["ids"], "stray"
    )
    cell = block("stray", "CELL", "speck", row_index=row, column_index=column)
    return ocr_document | {
        "blocks": [updated_table, *other_blocks, cell, block("speck", "WORD", text="x")]
    }


def make_bus_payload(
    key: object, etag: object, bucket: str = "travel-lake", **envelope: object
) -> str:
    detail = {"bucket": {"name": bucket}, "object": {"key": key, "etag": etag}}
    defaults = {"source": "aws.s3", "detail-type": "Object Created", "detail": detail}
    return json.dumps(defaults | envelope)


def make_delivery(
    delivery_id: int, payload: str | None, received: float | None = None
) -> dict:
    received_at = at(delivery_id if received is None else received)
    return {"delivery_id": delivery_id, "received_at": received_at, "payload": payload}


def make_arrival_event(
    delivery_id: int, run_id: str, received: float | None = None
) -> dict:
    return make_delivery(
        delivery_id,
        make_bus_payload(f"incoming-documents/{run_id}.pdf", run_id),
        received,
    )


def statement(query_id: int, sql_text: str | None, **changes: object) -> dict:
    return {
        "query_id": query_id,
        "ts": at(query_id * 20),
        "sql_text": sql_text,
    } | changes


def point(seconds: float, series: str, value: float | None, delay: float = 1) -> dict:
    """Build a metric point for the series ``namespace/metric_name[/dimension]``."""
    series_fields = dict(
        zip(("namespace", "metric_name", "dimension"), series.split("/"))
    )
    return {
        "ts": at(seconds),
        "value": value,
        "received_at": at(seconds + delay),
        **series_fields,
    }
