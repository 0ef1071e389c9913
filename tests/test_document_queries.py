"""Compare the document pipeline queries with a per-document reference implementation."""

from collections import Counter, defaultdict

from tests import plain_documents as plain
from tests.plain_documents import (
    ALLOWED_VALUES,
    FIELDS,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
)
from tests.support import assert_rows, stated, read_rows, collect_tuples, write_tables
from wayledger.documents import queries
from wayledger.streaming import queries as streams


def sheets(folder: str) -> list[tuple[str, plain.Sheet]]:
    grids = {grid["run_id"]: grid for grid in read_rows(folder, "document_grids")}
    return [
        (run_id, plain.Sheet(grid["header"], grid["body"]))
        for run_id, grid in grids.items()
    ]


def get_expected_cells(folder: str, fields) -> list[tuple[str, int, str, str]]:
    return [
        (run_id, row_no, field, sheet.cell(cells, field))
        for run_id, sheet in sheets(folder)
        for row_no, cells in enumerate(sheet.body, start=1)
        for field in fields
        if field in sheet.place
    ]


def read_deliveries_and_documents(folder: str) -> tuple[list[dict], list[dict]]:
    return read_rows(folder, "arrival_events"), read_rows(folder, "ocr_documents")


def test_decode_arrival_events(spark, any_dir):
    events = read_rows(any_dir, "arrival_events")
    expected = [
        (event["delivery_id"], *plain.decode_payload(event["payload"]))
        for event in events
    ]
    assert_rows(queries.decode_arrival_events(spark, any_dir), expected)


def test_admit_document_runs(spark, any_dir):
    runs = plain.get_deliveries_by_run(*read_deliveries_and_documents(any_dir))
    expected = [
        (run_id, *reversed(events[0]), len(events)) for run_id, events in runs.items()
    ]
    assert_rows(queries.admit_document_runs(spark, any_dir), expected)


def test_extract_document_tables(spark, any_dir):
    expected = [
        (document["run_id"], row_no, cells)
        for document in read_rows(any_dir, "ocr_documents")
        for row_no, cells in enumerate(plain.chosen_table(document["blocks"])[1])
    ]
    assert_rows(queries.extract_document_tables(spark, any_dir), expected)


def test_document_table_cells(spark, any_dir):
    expected = [
        (
            document["run_id"],
            table_no,
            row_no,
            column_no,
            texts[-1] if texts else "",
            len(texts),
        )
        for document in read_rows(any_dir, "ocr_documents")
        for table_no, grid in plain.tables(document["blocks"]).items()
        for row_no, row in enumerate(grid, start=1)
        for column_no, texts in enumerate(row, start=1)
    ]
    assert_rows(queries.document_table_cells(spark, any_dir), expected)


def test_land_ocr_responses(spark, any_dir):
    expected = []
    for document in read_rows(any_dir, "ocr_documents"):
        blocks = document["blocks"] or []
        by_type = Counter(block["block_type"] for block in blocks if block)
        table_no, grid = plain.chosen_table(blocks)
        shape = (table_no, len(grid) - 1, len(grid[0])) if grid else (None, None, None)
        counts = (
            document["page_count"] or 0,
            len(blocks),
            by_type["WORD"],
            by_type["TABLE"],
        )
        expected.append(
            (document["run_id"], document["document_key"], *counts, *shape, bool(grid))
        )
    assert_rows(queries.land_ocr_responses(spark, any_dir), expected)


def test_dangling_block_references(spark, any_dir):
    expected = []
    for document in read_rows(any_dir, "ocr_documents"):
        blocks = {
            n: block
            for n, block in enumerate(document["blocks"] or (), start=1)
            if block
        }
        block_ids = {block["id"] for block in blocks.values()} - {None}
        expected += [
            (document["run_id"], block_no, child_no, block["block_type"], child_id)
            for block_no, block in blocks.items()
            for child_no, child_id in enumerate(plain.children(block), start=1)
            if child_id not in block_ids
        ]
    assert_rows(queries.dangling_block_references(spark, any_dir), expected)


def test_map_document_headers(spark, any_dir):
    expected = [
        (
            run_id,
            index + 1,
            text,
            plain.folded(text),
            field,
            sheet.place.get(field) == index,
        )
        for run_id, sheet in sheets(any_dir)
        for index, (text, field) in enumerate(zip(sheet.header, sheet.fields))
    ]
    assert_rows(queries.map_document_headers(spark, any_dir), expected)


def test_check_document_headers(spark, any_dir):
    expected = [
        (
            run_id,
            [field for field in REQUIRED_FIELDS if field not in sheet.place],
            [field for field in OPTIONAL_FIELDS if field not in sheet.place],
            [
                t
                for t, field in zip(sheet.header, sheet.fields)
                if plain.folded(t) and not field
            ],
            sheet.usable,
        )
        for run_id, sheet in sheets(any_dir)
    ]
    assert_rows(queries.check_document_headers(spark, any_dir), expected)


def test_parse_document_dates(spark, any_dir):
    cells = get_expected_cells(any_dir, ["booking_date"])
    expected = [
        (run_id, row_no, text, plain.parse_date(text))
        for run_id, row_no, _, text in cells
    ]
    assert_rows(queries.parse_document_dates(spark, any_dir), expected)


def test_parse_document_amounts(spark, any_dir):
    cells = get_expected_cells(any_dir, ["total_amount", "payment_amount"])
    expected = [(*cell, plain.amount(cell[-1])) for cell in cells]
    assert_rows(queries.parse_document_amounts(spark, any_dir), expected)


def test_parse_document_domains(spark, any_dir):
    counts = Counter(cell[2:] for cell in get_expected_cells(any_dir, ALLOWED_VALUES))
    expected = [
        (*variant, plain.value(*variant), count) for variant, count in counts.items()
    ]
    assert_rows(queries.parse_document_domains(spark, any_dir), expected)


def test_normalize_documents(spark, any_dir):
    expected = [
        (run_id, row_no, *record.values())
        for run_id, sheet in sheets(any_dir)
        for row_no, record in sheet.accepted.items()
    ]
    assert_rows(queries.normalize_documents(spark, any_dir), expected)


def test_rejected_document_rows(spark, any_dir):
    expected = [
        (run_id, row_no, *reject)
        for run_id, sheet in sheets(any_dir)
        for row_no, reject in sheet.rejected.items()
        if sheet.usable
    ]
    assert_rows(queries.rejected_document_rows(spark, any_dir), expected)


def test_missing_provider_warnings(spark, any_dir):
    expected = [
        (run_id, row_no, provider, record["booking_id"], record["product_type"])
        for run_id, sheet in sheets(any_dir)
        for row_no, record in sheet.accepted.items()
        for provider, exempt_product in [("airline", "hotel"), ("hotel_name", "flight")]
        if record[provider] is None and record["product_type"] != exempt_product
    ]
    assert_rows(queries.missing_provider_warnings(spark, any_dir), expected)


def test_repeated_ids_in_document(spark, any_dir):
    rows_by_key = defaultdict(dict)
    for run_id, sheet in sheets(any_dir):
        for row_no, record in sheet.accepted.items():
            rows_by_key[run_id, record["booking_id"]][row_no] = tuple(record.values())
    expected = [
        (*key, len(rows), min(rows), max(rows), len(set(rows.values())) > 1)
        for key, rows in rows_by_key.items()
        if len(rows) > 1
    ]
    assert_rows(queries.repeated_ids_in_document(spark, any_dir), expected)


def test_normalization_run_summary(spark, any_dir):
    expected = [
        (
            run_id,
            sheet.outcome,
            len(sheet.body),
            sheet.blank,
            len(sheet.accepted),
            len(sheet.rejected),
        )
        + ([record["booking_id"] for record in sheet.accepted.values()],)
        for run_id, sheet in sheets(any_dir)
    ]
    assert_rows(queries.normalization_run_summary(spark, any_dir), expected)


def merged(folder: str, records: list[dict], tmp_dir) -> list[tuple[dict, dict]]:
    """Return (wide row, source record) pairs for the rows a merge adds to the folder's bookings."""
    inputs = {"bookings": read_rows(folder, "bookings"), "incoming_records": records}
    tables_dir = write_tables(tmp_dir, inputs)
    by_id = {
        row["booking_id"]: row
        for row in stated(tables_dir, "added_records").to_pylist()
    }
    added = stated(tables_dir, "merge_incoming_records").to_pylist()
    return [(row, by_id[row["booking_id"]]) for row in added]


def test_ingest_documents(spark, any_dir, tmp_path):
    _, records = plain.simulate_ingestion(*read_deliveries_and_documents(any_dir))
    added = merged(any_dir, records, tmp_path)
    expected = [(*row.values(), record["run_id"]) for row, record in added]
    assert_rows(queries.ingest_documents(spark, any_dir), expected)


def test_merge_landed_runs(spark, any_dir, tmp_path):
    records = [
        record
        | {
            "run_id": run_id,
            "line_no": line_no,
            "booking_date": str(record["booking_date"]),
        }
        for run_id, sheet in sheets(any_dir)
        for line_no, record in enumerate(sheet.accepted.values(), start=1)
    ]
    added = merged(any_dir, records, tmp_path)
    expected = [
        (*row.values(), record["run_id"], record["line_no"]) for row, record in added
    ]
    assert_rows(queries.merge_landed_runs(spark, any_dir), expected)


def test_trace_booking_lineage(spark, any_dir, tmp_path):
    def format_value(value: object) -> str | None:
        return f"{abs(value):.2f}" if isinstance(value, float) else value and str(value)

    deliveries, documents = read_deliveries_and_documents(any_dir)
    runs = plain.get_deliveries_by_run(deliveries, documents)
    _, records = plain.simulate_ingestion(deliveries, documents)
    grids = {doc["run_id"]: plain.chosen_table(doc["blocks"])[1] for doc in documents}
    column_map = {
        "payment_amount": "approved_paid_amount",
        "payment_method": "last_payment_method",
    }
    expected = []
    for row, record in merged(any_dir, records, tmp_path):
        run_id = record["run_id"]
        row_no = record["line_no"]
        header = grids[run_id][0]
        cells = grids[run_id][row_no]
        index_by_field = plain.Sheet(header, []).place
        for field in FIELDS:
            index = index_by_field.get(field)
            source_cell = (
                (None,) * 3
                if index is None
                else (index + 1, header[index], cells[index])
            )
            values = map(
                format_value, [record[field], row.get(column_map.get(field, field))]
            )
            origin = (*runs[run_id][0][1:], run_id, row_no)
            expected.append((row["booking_id"], field, *origin, *source_cell, *values))
    assert_rows(queries.trace_booking_lineage(spark, any_dir), expected)


def test_stream_ingest_documents(spark, any_dir):
    ledger, _ = plain.simulate_ingestion(*read_deliveries_and_documents(any_dir))
    assert_rows(streams.stream_ingest_documents(spark, any_dir), ledger)


def test_stream_new_documents(spark, any_dir):
    run_by_delivery = {}
    for event in read_rows(any_dir, "arrival_events"):
        payload_format, _, _, etag, starts_run, _ = plain.decode_payload(
            event["payload"]
        )
        if payload_format == "bus" and starts_run and etag:
            run_by_delivery[event["delivery_id"]] = etag
    queued = collect_tuples(streams.stream_new_documents(spark, any_dir))
    assert sorted(run_id for run_id, _ in queued) == sorted(
        set(run_by_delivery.values())
    )
    assert all(run_by_delivery[delivery_id] == run_id for run_id, delivery_id in queued)


def test_normalization_warnings(spark, any_dir):
    counts = Counter()
    for _, sheet in sheets(any_dir):
        headers = zip(sheet.header, sheet.fields)
        id_counts = Counter(record["booking_id"] for record in sheet.accepted.values())
        counts["unknown_header"] += sum(
            bool(plain.folded(t)) and not field for t, field in headers
        )
        counts["absent_header"] += len(set(OPTIONAL_FIELDS) - sheet.place.keys())
        counts["repeated_id"] += sum(count > 1 for count in id_counts.values())
    counts["missing_provider"] = queries.missing_provider_warnings(
        spark, any_dir
    ).count()
    result = queries.normalization_warnings(spark, any_dir)
    assert_rows(result.groupBy("kind").count(), (+counts).items())


def test_ingestion_quarantine(spark, odd_dir):
    ledger, _ = plain.simulate_ingestion(*read_deliveries_and_documents(odd_dir))
    counts_by_run = {
        run_id: rejected + (outcome in ("no_table", "missing_headers"))
        for run_id, outcome, _, rejected, _ in ledger
    }
    result = queries.ingestion_quarantine(spark, odd_dir).filter("run_id IS NOT NULL")
    assert_rows(result.groupBy("run_id").count(), (+Counter(counts_by_run)).items())
