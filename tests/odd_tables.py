"""Small input tables that cover edge cases.

All data is synthetic, including the email addresses, the malicious SQL and the deliberately
corrupted payloads, cells and log lines.
"""

import json

from tests.samples import (
    make_arrival_event,
    at,
    block,
    booking,
    make_bus_payload,
    make_delivery,
    document,
    make_payment,
    point,
    make_record,
    make_scanned_sheet,
    make_sheet_row,
    statement,
    make_table_blocks,
)
from wayledger.documents.headers import FIELDS
from wayledger.sources.schemas import TABLES


def _make_rows(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLES[table], row)) for row in rows]


CUSTOMERS = _make_rows(
    "customers",
    ("C1", "Ana Velmor", "ana@buzon.example", "Estrovia"),
    ("C1", "Ana Velmor", "ana@buzon.example", "Estrovia"),
    ("C1", None, "SECOND@buzon.example", "Aldoria"),
    ("C2", 'Line\nbreak, "quoted" \\', " second@BUZON.example ", "estrovia"),
    ("C3", "", "É@buzon.example", None),
    ("C4", "😀", "é@buzon.example", "Ruvenia"),
    ("C4", "ｚ", "no address", "Morvalia"),
    ("", " padded ", "no address", ""),
    (None, "Nobody", "ana@buzon.example", "Estrovia"),
    (None,),
)

FLIGHTS = _make_rows(
    "flights",
    ("F1", "Olvenida", "Maraven", "Zefrana Air", 90.0),
    ("F1", None, "Maraven", "Aero Abc", None),
    ("F2", "Olvenida", "Maraven", "", None),
    ("F3",),
)

HOTELS = _make_rows(
    "hotels",
    ("H1", "Casa Brumel", "Maraven", 3, 40.0),
    ("H1", "Casa Brumel", "Maraven", None, 45.0),
    ("H2", "Casa Brumel"),
    ("H3", None, "Maraven", 5, 1.0),
)

BOOKINGS = [
    booking("B1"),
    booking("B1"),
    booking("B1", customer_id=None, status="cancelled"),
    booking(
        "B2",
        booking_date=" 2026-1-5 14:05:00",
        status="cancelled",
        destination_city="Maravén",
    ),
    booking(
        "B3",
        booking_date="2026",
        status="pending",
        destination_city="Marave\N{COMBINING ACUTE ACCENT}n",
    ),
    booking(
        "B4",
        booking_date="2025-7",
        total_amount=None,
        product_type="hotel",
        hotel_id="H1",
    ),
    booking(
        "B5",
        booking_date="2025-02-30",
        total_amount=0.0,
        customer_id="ghost",
        flight_id="F9",
    ),
    booking(
        "B6",
        booking_date="17/03/2025",
        total_amount=-5.0,
        customer_id=None,
        status=None,
    ),
    booking(
        "B7", booking_date="2026-03-01T23:59:59", customer_id="", destination_city=None
    ),
    booking(
        "B8",
        booking_date="12345",
        total_amount=0.7,
        product_type="package",
        hotel_id="H2",
    ),
    booking(
        "B9", booking_date=None, status="Confirmed", product_type=None, customer_id="C4"
    ),
    booking("B10", status="pending", customer_id="ghost", destination_city="Río Seco"),
    booking(
        "B11",
        status="cancelled",
        customer_id="ghost",
        destination_city="",
        hotel_id="H9",
    ),
    booking(
        "B12", customer_id="C2", product_type="cruise", flight_id="F2", total_amount=1.1
    ),
    booking("B13", customer_id="C3", destination_city="MARAVEN", flight_id="F3"),
    booking("", product_type="hotel", flight_id=None, hotel_id="H3"),
    booking(None),
]

PAYMENTS = [
    make_payment("P1", "B1", 60.0),
    make_payment("P1", "B1", 60.0),
    make_payment("P1", "B2", 1.0),
    make_payment("P2", "B1", 40.0, payment_method="bank_transfer"),
    make_payment("P3", "B1", 100.0, payment_status="refunded", payment_method="wallet"),
    make_payment("P4", "B2", 250.0, payment_method=None),
    make_payment("P5", "B4", None, payment_method="credit_card"),
    make_payment("P6", "B5", 10.0),
    make_payment("P7", "B7", -35.0),
    make_payment("P8", "B8", 0.21),
    make_payment("P9", "B12", 0.33, payment_method="Cash"),
    make_payment("P10", "nowhere", 5.0, payment_status=None),
    make_payment("P11", None, 5.0),
    make_payment(None, "B3", 5.0),
]

INCOMING_RECORDS = [
    make_record("r2", 1, "N1", total_amount=1.0),
    make_record("r1", 2, "N1", status="cancelled"),
    make_record("r1", 1, "N1"),
    make_record("r1", 1, "N1"),
    make_record(
        "r1",
        3,
        "B1",
        destination_city="Maraven",
        product_type="flight",
        total_amount=100.01,
        payment_amount=99.99,
    ),
    make_record(
        "r2", 2, "B4", customer_id="C3", customer_name=None, customer_country=None
    ),
    make_record(
        "r2", 3, "N2", product_type="hotel", airline="", payment_status="rejected"
    ),
    make_record(
        "r0", 1, "N2", landed=60, customer_id="C2", customer_country="estrovia"
    ),
    make_record(
        "r3",
        1,
        "N3",
        landed=90,
        total_amount=0.0,
        destination_city=None,
        customer_id=None,
    ),
    make_record(
        "r3", 2, "N4", landed=-30, product_type="cruise", total_amount=90_000.0
    ),
    make_record("r4", 1, "N3", landed=30, customer_id="C4"),
    make_record("r5", 1, "B13", landed=30, customer_country="Aldoria"),
]

_SPANISH_HEADERS = [
    "Reserva",
    "FECHA",
    "Tipo-Producto",
    " estado.",
    "Ｉｍｐｏｒｔｅ",
    "monto/pagado",
    "Estado_Pago",
]
_DATES = [
    "5/1/2026",
    "05-01-2026",
    "2026/1/5",
    "5.1.2026",
    "2026.1.5",
    "5/1-2026",
    "5/1/26",
    "30/02/2026",
    "0000-01-01",
    "\xa02026-01-05\n",
    "2026-01-05 10:00",
    "29/02/2024",
    "1-1-0001",
    "",
    None,
]
_AMOUNTS = [
    "$2,418.00",
    "2.418,00 €",
    "2,418",
    "2.418",
    "2.417.000",
    "655-",
    "3,270,50",
    "-12,5",
    "-0",
    "1.234,567",
    "1,234,567",
    "12,",
    ",5",
    ".",
    "-",
    "N/A",
    "１２３",
    "1,2.3,4",
    "1.2,3.4",
    "1e5",
    None,
]
_STATUS_VARIANTS = [
    "Conﬁrmed",
    " CANCELLED\t",
    "pénding",
    "con firmed",
    "confirmed!",
    "confirmada",
    None,
]

DOCUMENT_GRIDS = _make_rows(
    "document_grids",
    (
        "dates",
        FIELDS,
        [make_sheet_row(f"D{n}", booking_date=text) for n, text in enumerate(_DATES)],
    ),
    (
        "amounts",
        FIELDS,
        [make_sheet_row(f"A{n}", total_amount=text) for n, text in enumerate(_AMOUNTS)],
    ),
    (
        "words",
        FIELDS,
        [
            make_sheet_row("W", status=text, payment_method="Credit Card")
            for text in _STATUS_VARIANTS
        ],
    ),
    (
        "shapes",
        [*FIELDS, "notes", None, "--", "notes"],
        [
            [],
            None,
            [None, "\xa0", "\t"],
            [""] * 14 + ["only a note"],
            make_sheet_row("S1")[:10],
            make_sheet_row(
                " S\n 2 ", airline=" ", hotel_name=None, payment_method="gold"
            )
            + ["a"] * 9,
            make_sheet_row("S 2", airline="", hotel_name="", payment_method=""),
            make_sheet_row(
                "S3", product_type="flight", airline="", payment_amount="-1"
            ),
            FIELDS,
        ],
    ),
    *[
        (
            "spanish",
            _SPANISH_HEADERS,
            [["E1", "1/2/2026", "hotel", "pending", "10", "0", "pending"]],
        )
    ]
    * 2,
    (
        "doubled",
        [*FIELDS, "amount"],
        [[*make_sheet_row("X1"), "7"], make_sheet_row("X2")],
    ),
    ("cut", ["booking_i", *FIELDS[1:-2], "payment_"], [make_sheet_row("X3"), []]),
    ("bodiless", FIELDS, []),
    ("bare", [], []),
)

_MALFORMED_BLOCKS = [
    block("t", "TABLE"),
    block("t", "TABLE", "c1", "c2", "gone", None, "m", "c3", "c4", "c5", "c1"),
    block(
        "c1",
        "CELL",
        "w1",
        "w2",
        "box",
        "off",
        "line",
        "gone",
        row_index=1,
        column_index=1,
    ),
    block("c2", "CELL", "w1", row_index=1, column_index=1),
    block("c3", "CELL", "blank", "w3", "blank", "w3", row_index=3, column_index=2),
    block("c4", "CELL", "w1", row_index=0, column_index=9),
    block("c5", "CELL", "w1", row_index=9),
    block("m", "MERGED_CELL", "c1", row_index=7, column_index=7),
    block("w1", "WORD", text="overridden"),
    block("w1", "WORD", text="\xa0último"),
    block("w2", "WORD"),
    block("w3", "WORD", text="a"),
    block("blank", "WORD", text=""),
    block("box", "SELECTION_ELEMENT", selection_status="SELECTED"),
    block("off", "SELECTION_ELEMENT", selection_status="NOT_SELECTED"),
    block("line", "LINE", text="not a word"),
    block(None, None, "w1", "t-1-1"),
    None,
    block("p", "PAGE")
    | {
        "relationships": [
            {"type": "CHILD", "ids": ["lost"]},
            {"type": "MERGED_CELL", "ids": ["ignored"]},
            {"type": "CHILD", "ids": None},
            None,
            {"type": "CHILD", "ids": ["w1", "lost"]},
        ]
    },
]

OCR_DOCUMENTS = [
    make_scanned_sheet(
        "good",
        make_sheet_row("G1"),
        make_sheet_row("B1"),
        make_sheet_row("G1", status="pending"),
        ["x"],
    ),
    make_scanned_sheet(
        "later",
        make_sheet_row("G1", total_amount="9"),
        make_sheet_row("G2", customer_name=None),
    ),
    make_scanned_sheet("known", make_sheet_row("B2")),
    make_scanned_sheet("refused", make_sheet_row("G3", status="maybe")),
    make_scanned_sheet("unannounced", make_sheet_row("G4")),
    make_scanned_sheet("by-name-1", make_sheet_row("G5"))
    | {"document_key": "incoming-documents/año 1.pdf"},
    make_scanned_sheet("by-name-2", make_sheet_row("G6"))
    | {"document_key": "incoming-documents/año 1.pdf"},
    document(
        "tie",
        make_table_blocks([["a"]], "s")
        + make_table_blocks([["b", "c"]])
        + make_table_blocks([["d"], ["e"]], "u"),
    ),
    document("tangled", _MALFORMED_BLOCKS),
    document("empty", []),
    document("null", None) | {"page_count": None},
]

_PDF_KEY = "incoming-documents/x.pdf"
_PAYLOADS = [
    make_bus_payload("incoming-documents/a%C3%B1o+1.pdf", ""),
    make_bus_payload("incoming-documents/50%+%2B%2541%zz%C3.pdf", '""quoted""'),
    make_bus_payload("incoming-documents/x%2Epdf", "encoded-suffix"),
    make_bus_payload("incoming-documents/x.PDF", "capitals"),
    make_bus_payload("archive/incoming-documents/x.pdf", "archived"),
    make_bus_payload(_PDF_KEY, None),
    make_bus_payload(_PDF_KEY, "elsewhere", bucket="travel-lake-trial"),
    make_bus_payload(_PDF_KEY, "sourceless", source=None),
    make_bus_payload(_PDF_KEY, "deleted", **{"detail-type": "Object Deleted"}),
    make_bus_payload(7, "numeric-key"),
    make_bus_payload(_PDF_KEY, "cut-off")[:-1],
    make_bus_payload(_PDF_KEY, "trailing") + " junk",
    make_bus_payload(_PDF_KEY, "twice") + ", {}",
    '{"bucket": "b", "key": "k.pdf", "etag": "bracket"}] junk',
    '{"bucket": "b", "key": "k.pdf", "etag": "sentinel"}, 0] junk',
    '{"bucket": "b", "key": "first.pdf", "x": 1, "x": 2, "key": "last.txt", "etag": "repeated"}',
    json.dumps({"bucket": "b", "key": "scan.TIFF", "etag": "manual", "detail": "text"}),
    json.dumps({"bucket": "b", "key": "scan.pdf.docx", "etag": "word-file"}),
    json.dumps({"bucket": "", "key": ""}),
    json.dumps({"bucket": {"name": "b"}, "key": "scan.pdf"}),
    "{'bucket': 'b', 'key': 'scan.pdf'}",
    '[{"bucket": "b", "key": "scan.pdf"}]',
    "null",
    "",
    None,
]
_ARRIVAL_RUN_IDS = [
    "later",
    "known",
    "refused",
    "tie",
    "tangled",
    "empty",
    "null",
    "missing",
    "good",
]

ARRIVAL_EVENTS = [
    make_arrival_event(1, "good", received=-5),
    make_arrival_event(0, "good", received=-5),
    *[make_arrival_event(10 + n, run_id) for n, run_id in enumerate(_ARRIVAL_RUN_IDS)],
    *[make_delivery(100 + n, payload) for n, payload in enumerate(_PAYLOADS)],
]

_STATEMENTS = [
    None,
    " \xa0\n",
    "-- only a comment",
    "SELECT 1",
    "selected FROM booking_analytics",
    "SEL/**/ECT status FROM\xa0Travel_DB.Booking_Analytics ; ",
    "SELECT status FROM booking_analytics LIMIT 007;",
    "SELECT status FROM booking_analytics LIMIT 007;",
    "SELECT status FROM booking_analytics limit\n99999999999999999999 -- all of it",
    "SELECT status FROM booking_analytics;;",
    "SELECT 'it''s; -- 😀', 1 AS \"drop /* x\" FROM booking_analytics /*/ still; a comment",
    "SELECT 'a\\' FROM booking_analytics WHERE status = 'unclosed; drop",
    "SELECT replace(status, 'a', 'b'), truncate\n(payment_gap) FROM booking_analytics LIMIT 200",
    "SELECT 1 AS vacuum, 2 AS updated, 3 AS Drop FROM salaries",
    "WITH a AS (SELECT * FROM booking_analytics),B as(SELECT * FROM a) SELECT * FROM b LIMIT 201",
    "WITH RECURSIVE a AS (SELECT 1 FROM booking_analytics) SELECT * FROM a",
    "WITH a(x) AS (SELECT 1 FROM booking_analytics) SELECT * FROM a JOIN Año.ñ ON true",
    "SELECT EXTRACT( year FROM booking_date) FROM booking_analytics",
    "SELECT 1 FROM booking_analytics AS x , salaries y LIMIT 2 OFFSET 1 ;",
    "SELECT * FROM (SELECT status FROM booking_analytics LIMIT 5)",
    'SELECT 1 FROM "booking_analytics" WHERE true',
]

QUERY_LOG = [
    *[statement(n, text) for n, text in enumerate(_STATEMENTS)],
    statement(
        40,
        "SELECT count(*) FROM booking_analytics",
        result_types=["BOOLEAN", "bigint", "Double", None, "date"],
        result_cells=[
            ["TRUE", " +7 ", "1.5E7", "1", "2026-01-05", "extra"],
            [" true", "12.5", "1,5", None],
            [None, "9223372036854775808", "NaN"],
            ["", "-9223372036854775808", "-Infinity"],
            ["no", "1e3", "5d"],
            [],
            None,
        ],
    ),
    statement(41, None, result_cells=[["1"]]),
    statement(42, "SELECT 2", ts=at(800), result_types=["int"], result_cells=[]),
]

_RUN, _OTHER = "a" * 32, "0123456789abcdef" * 2
_REPORT = "REPORT\tBilled Duration: 9 ms\tDuration: 8.5 ms\tMemory Size: 256 MB\tInit Duration: "
_COLD_START_REPORT = f"{_REPORT}soon\tInit Duration: 120.25 ms\tInit Duration: 1 ms"

LOG_LINES = _make_rows(
    "log_lines",
    *[(1, at(0), "extract", "x", f"run {_RUN} replaces {_OTHER}, see /{_RUN}.json")]
    * 2,
    (2, at(0), "normalize", None, f"FILA DESCARTADA 3: {_RUN}"),
    (3, at(0.0019), "merge", "m1", f"f{_OTHER} is too long, G{_RUN} is not"),
    (4, at(2), "merge", "m1", "Registros recibidos: many; Registros recibidos: 012"),
    (5, at(1), "merge", "m1", "anti-join: 99999999999999999999"),
    (6, at(3), "merge", "m1", "anti-join: 4 ERROR"),
    (7, at(3), "merge", "m1", "Backup: somewhere"),
    (8, at(4), "merge", "m2", None),
    (9, at(4), "merge", None, "A incorporar: 1"),
    (10, at(5), "merge_error", "m2", "first line\nTerrors"),
    (11, at(6), "query", "q1", "SQL ejecutado: SELECT 1"),
    (12, at(9), "query", "q1", "SQL ejecutado: SELECT\n2"),
    *[(13, at(7), "query", "q1", "bytes escaneados: 12 | QueryExecutionId: q-1 tail")]
    * 2,
    (
        14,
        at(7),
        "query",
        None,
        "bytes escaneados: ? bytes escaneados: 5 QueryExecutionId:  late",
    ),
    (15, at(7), "query", None, "SQL ejecutado: RECHAZADO"),
    (16, at(8), "query", "q2", "bytes escaneados"),
    *[(17, at(8), "extract", "x", _COLD_START_REPORT)] * 2,
    (18, at(8), "extract", "y", f"{_REPORT}120 m"),
    (19, at(8), "extract", "z", f" {_REPORT}120 ms"),
)

METRIC_POINTS = [
    *[point(0, "workflow/ExecutionsFailed", 1.0)] * 2,
    point(299.999999, "workflow/ExecutionsFailed/x", 1.0, delay=600),
    point(300, "workflow/ExecutionsFailed", 2.0, delay=600.000001),
    point(600, "workflow/ExecutionsFailed", 0.0),
    point(900, "workflow/ExecutionsFailed", 1.0, delay=14_000),
    point(1500, "workflow/ExecutionsFailed", 1.0),
    point(1800, "workflow/ExecutionsFailed", None),
    point(2100, "workflow/Unheard", 3.0),
    point(-2e9, "workflow/ExecutionTime", 8.0),
    *[point(5, "workflow/ExecutionTime", value) for value in (10.0, 30.0, None)],
    *[point(5, "function/Duration", value) for value in (1.0, 2.0, 2.0, 100.0, None)],
    point(5, "function/Duration/query", 7.0),
    point(5, "function/Errors/query", 3.0),
    point(5, "function/Errors", -3.0),
    point(305, "function/Errors/query", 3.0),
    point(305, "function/Invocations/query", 2.0),
    point(5, "agent/TokenUsage/input", 50.0),
    point(3000, "agent/TokenUsage/cached", 50.0),
    point(3300, "sql/ProcessedBytes/main", 1e9),
    point(3300, "sql/QueryQueueTime", 4.0),
]

EDGE_CASE_TABLES = {
    "customers": CUSTOMERS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "bookings": BOOKINGS,
    "payments": PAYMENTS,
    "arrival_events": ARRIVAL_EVENTS,
    "ocr_documents": OCR_DOCUMENTS,
    "document_grids": DOCUMENT_GRIDS,
    "incoming_records": INCOMING_RECORDS,
    "query_log": QUERY_LOG,
    "log_lines": LOG_LINES,
    "metric_points": METRIC_POINTS,
}
