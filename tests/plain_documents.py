"""Pure-Python reference implementation of the document pipeline, used to verify Spark results."""

import json
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import regex

# One record field per line, in order, followed by its header aliases.
_HEADER_ALIASES = """
    booking_id id_reserva reserva
    booking_date fecha fecha_reserva
    customer_id id_cliente
    customer_name cliente nombre_cliente
    customer_country pais pais_cliente
    destination_city destino ciudad_destino
    product_type tipo_producto
    status estado
    airline aerolinea linea_aerea
    hotel_name hotel nombre_hotel
    total_amount monto_total importe amount
    payment_amount monto_pagado paid_amount
    payment_status estado_pago
    payment_method metodo_pago
"""
HEADER_TO_FIELD = {
    name: line.split()[0]
    for line in _HEADER_ALIASES.splitlines()
    for name in line.split()
}
FIELDS = list(dict.fromkeys(HEADER_TO_FIELD.values()))
REQUIRED_FIELDS = (
    "booking_id booking_date product_type status total_amount payment_amount payment_status"
).split()
OPTIONAL_FIELDS = [field for field in FIELDS if field not in REQUIRED_FIELDS]
ALLOWED_VALUES = {
    "status": ("confirmed", "cancelled", "pending"),
    "product_type": ("flight", "hotel", "package"),
    "payment_status": ("approved", "rejected", "pending", "refunded"),
    "payment_method": ("credit_card", "debit_card", "wallet", "bank_transfer", "cash"),
}


def words(text: str | None) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text or "")


def strip_whitespace(text: str | None) -> str:
    match = regex.search(r"(?s)\P{White_Space}(?:.*\P{White_Space})?", text or "")
    return match[0] if match else ""


def folded(text: str | None) -> str:
    tokens = regex.split(
        r"[\p{White_Space}_./-]", unicodedata.normalize("NFKD", text or "").lower()
    )
    ascii_tokens = (
        "".join(c for c in token if c.isascii() and c.isalnum()) for token in tokens
    )
    return "_".join(filter(None, ascii_tokens))


def parse_date(text: str | None) -> date | None:
    match = regex.fullmatch(
        r"([0-9]+)([-/.])([0-9]{1,2})\2([0-9]+)", strip_whitespace(text)
    )
    if not match:
        return None
    first, separator, month, last = match.groups()
    year, day = (first, last) if len(first) == 4 and separator != "." else (last, first)
    if len(year) != 4 or len(day) > 2:
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def amount(text: str | None) -> float | None:
    cleaned = "".join(c for c in text or "" if c.isdecimal() or c in ",.-")
    separators = [c for c in cleaned if c in ",."]
    has_thousands_commas = (
        set(separators) == {","} and len(cleaned.rpartition(",")[2]) > 2
    )
    decimal_separator = (
        separators[-1] if separators and not has_thousands_commas else "."
    )
    number = ".".join(
        regex.sub("[,.]", "", part) for part in cleaned.split(decimal_separator)
    )
    if not regex.fullmatch(r"-?(\d+\.?\d*|\.\d+)", number):
        return None
    return float(Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP))


def value(field: str, text: str | None) -> object:
    if field in ALLOWED_VALUES:
        return folded(text) if folded(text) in ALLOWED_VALUES[field] else None
    if field.endswith("_amount"):
        return amount(text)
    return (
        parse_date(text) if field == "booking_date" else " ".join(words(text)) or None
    )


class Sheet:
    def __init__(self, header: list, body: list) -> None:
        self.header, self.body = header, body
        self.fields = [HEADER_TO_FIELD.get(folded(text)) for text in header]
        self.place = {field: index for index, field in enumerate(self.fields) if field}
        self.usable = set(REQUIRED_FIELDS) <= self.place.keys()
        self.accepted = {}
        self.rejected = {}
        self.blank = 0
        for row_no, cells in enumerate(body, start=1):
            record = {field: value(field, self.cell(cells, field)) for field in FIELDS}
            invalid_fields = ",".join(
                field for field in REQUIRED_FIELDS if record[field] is None
            )
            if not any(map(words, cells or ())):
                self.blank += 1
            elif invalid_fields:
                self.rejected[row_no] = ("invalid_required", invalid_fields, cells)
            elif min(record["total_amount"], record["payment_amount"]) < 0:
                self.rejected[row_no] = ("negative_amount", None, cells)
            else:
                self.accepted[row_no] = record

    def cell(self, cells: list | None, field: str) -> str:
        return dict(enumerate(cells or ())).get(self.place.get(field)) or ""

    @property
    def outcome(self) -> str:
        return (
            "ready"
            if self.accepted
            else "no_records" if self.usable else "missing_headers"
        )


def children(block: dict) -> list:
    relationships = [
        rel for rel in block["relationships"] or () if rel and rel["type"] == "CHILD"
    ]
    return [child_id for rel in relationships for child_id in rel["ids"] or ()]


def tables(blocks: list | None) -> dict[int, list[list[list[str]]]]:
    """Map each table number to a grid listing the text of every cell at each position."""
    blocks = [block for block in blocks or () if block]
    blocks_by_id = {block["id"]: block for block in blocks if block["id"] is not None}

    def get_child_blocks(block: dict) -> list[dict]:
        return [
            blocks_by_id[child_id]
            for child_id in children(block)
            if child_id in blocks_by_id
        ]

    def get_text(block: dict) -> str | None:
        is_selected = (block["block_type"], block["selection_status"]) == (
            "SELECTION_ELEMENT",
            "SELECTED",
        )
        return (
            "X"
            if is_selected
            else block["text"] if block["block_type"] == "WORD" else None
        )

    grids = {}
    for table_no, table in enumerate(
        (b for b in blocks if b["block_type"] == "TABLE"), start=1
    ):
        cell_texts = defaultdict(list)
        for cell in get_child_blocks(table):
            position = (cell["row_index"] or 0, cell["column_index"] or 0)
            if cell["block_type"] == "CELL" and min(position) > 0:
                texts = [
                    text
                    for text in map(get_text, get_child_blocks(cell))
                    if text is not None
                ]
                cell_texts[position].append(strip_whitespace(" ".join(texts)))
        if cell_texts:
            height, width = map(max, zip(*cell_texts))
            grids[table_no] = [
                [cell_texts[r + 1, c + 1] for c in range(width)] for r in range(height)
            ]
    return grids


def chosen_table(blocks: list | None) -> tuple[int | None, list[list[str]]]:
    by_size = sorted(
        tables(blocks).items(), key=lambda item: -len(item[1]) * len(item[1][0])
    )
    table_no, grid = by_size[0] if by_size else (None, [])
    return table_no, [[["", *texts][-1] for texts in row] for row in grid]


def _get_json_string(node: object, *path: str) -> str | None:
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node if isinstance(node, str) else None


def decode_payload(payload: str | None) -> tuple:
    """Parse a payload into (shape, bucket, document_key, etag, starts_run, is_supported)."""
    try:
        event = json.loads(payload or "")
    except ValueError:
        event = None
    bus_paths = [
        ("detail", "bucket", "name"),
        ("detail", "object", "key"),
        ("detail", "object", "etag"),
    ]
    for shape, paths in [
        ("bus", bus_paths),
        ("manual", [("bucket",), ("key",), ("etag",)]),
    ]:
        bucket, key, etag = (_get_json_string(event, *path) for path in paths)
        if None not in (bucket, key):
            envelope = (
                _get_json_string(event, "source"),
                _get_json_string(event, "detail-type"),
                bucket,
            )
            starts_run = shape == "manual" or (
                envelope == ("aws.s3", "Object Created", "travel-lake")
                and bool(regex.fullmatch(r"(?s)incoming-documents/.*\.pdf", key))
            )
            document_key = unquote_plus(key)
            is_supported = document_key.lower().endswith(
                (".pdf", ".png", ".jpg", ".jpeg", ".tiff", ".tif")
            )
            return (
                shape,
                bucket,
                document_key,
                (etag or "").strip('"') or None,
                starts_run,
                is_supported,
            )
    return "invalid", None, None, None, False, False


def get_deliveries_by_run(
    events: list[dict], documents: list[dict]
) -> dict[str, list[tuple]]:
    """Return each run's deliveries as (received_at, delivery_id, document_key), earliest first."""
    runs = defaultdict(list)
    for event in events:
        _, _, key, etag, starts_run, is_supported = decode_payload(event["payload"])
        run_id = etag or min(
            (d["run_id"] for d in documents if d["document_key"] == key), default=None
        )
        if starts_run and is_supported and run_id is not None:
            runs[run_id].append((event["received_at"], event["delivery_id"], key))
    return {run_id: sorted(deliveries) for run_id, deliveries in runs.items()}


def simulate_ingestion(
    events: list[dict], documents: list[dict]
) -> tuple[list[tuple], list[dict]]:
    """Return the ledger rows, and the accepted records in the ``incoming_records`` schema."""
    blocks = {document["run_id"]: document["blocks"] for document in documents}
    ledger, records = [], []
    for run_id, deliveries in get_deliveries_by_run(events, documents).items():
        _, grid = chosen_table(blocks.get(run_id))
        if not grid:
            ledger.append(
                (run_id, "no_table" if run_id in blocks else "no_response", 0, 0, 0)
            )
            continue
        sheet = Sheet(grid[0], grid[1:])
        outcome = sheet.outcome.replace("ready", "merged")
        booking_ids = {record["booking_id"] for record in sheet.accepted.values()}
        rejected_count = len(sheet.rejected) if sheet.usable else 0
        ledger.append(
            (run_id, outcome, len(sheet.accepted), rejected_count, len(booking_ids))
        )
        for line_no, record in sheet.accepted.items():
            metadata = {
                "run_id": run_id,
                "line_no": line_no,
                "landed_at": deliveries[0][0],
            }
            records.append(
                record | metadata | {"booking_date": record["booking_date"].isoformat()}
            )
    return ledger, records
