"""Test the outputs of the document ingestion stages and their behavior on reruns."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import ARRIVAL_EVENTS, OCR_DOCUMENTS
from tests.samples import (
    make_arrival_event,
    document,
    make_record,
    make_scanned_sheet,
    make_sheet_row,
    make_table_blocks,
    with_misplaced_cell,
)
from tests.support import assert_rows, frame, collect_tuples
from wayledger.documents import ocr
from wayledger.documents.headers import FIELDS
from wayledger.plans import ingest
from wayledger.plans import merge as merging
from wayledger.plans.merge import (
    MergeError,
    MergeReport,
    get_rows_added_since,
    merge_folder,
    merge_landed,
)
from wayledger.storage.run_store import RUNS


def run(lake, events=ARRIVAL_EVENTS, documents=OCR_DOCUMENTS, **options):
    events_df = frame(lake.spark, "arrival_events", events)
    return ingest.ingest(
        lake, events_df, frame(lake.spark, "ocr_documents", documents), **options
    )


def read_json_lines(folder: str) -> list[dict]:
    texts = [part.read_bytes() for part in Path(folder).rglob("part-*.json")]
    texts += [
        gzip.decompress(part.read_bytes())
        for part in Path(folder).rglob("part-*.json.gz")
    ]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_ingest_accounts_for_all_inputs_and_is_idempotent(odd_lake):
    assert run(odd_lake) == MergeReport(7, 0, repeated=2, already_present=2, added=3)
    assert_rows(
        ingest.quarantine(odd_lake).groupBy("stage", "reason").count(),
        [
            ("decode", "invalid_payload", 12),
            ("admit", "unsupported_extension", 3),
            ("admit", "no_run_identity", 1),
            ("extract", "no_table", 2),
            ("normalize", "missing_headers", 2),
            ("normalize", "invalid_required", 2),
        ],
    )
    output_readers = [
        odd_lake.bookings.read,
        odd_lake.ledger.read,
        lambda: odd_lake.responses.read("responses"),
        lambda: odd_lake.records.read("records"),
        lambda: ingest.quarantine(odd_lake),
    ]
    initial_outputs = [collect_tuples(read()) for read in output_readers]
    assert run(odd_lake).added == 0
    for read, expected in zip(output_readers, initial_outputs):
        assert_rows(read(), expected)
    assert len(odd_lake.bookings.backups()) == 1

    for store in odd_lake.stores():
        store.compact()
    for read, expected in zip(output_readers, initial_outputs):
        assert_rows(read(), expected)


def test_merge_is_skipped_without_records(odd_lake):
    assert run(odd_lake, [make_arrival_event(1, "refused")]) is None
    assert odd_lake.bookings.current().number == 1
    assert odd_lake.ledger.read_run(RUNS, "refused").first().outcome == "no_records"


def test_run_is_not_committed_to_ledger_until_bookings_are_visible(
    odd_lake, monkeypatch
):
    original = merging.record_rows
    monkeypatch.setattr(
        merging,
        "record_rows",
        lambda df: original(df).withColumn("booking_id", F.lit("garbled")),
    )
    with pytest.raises(MergeError, match="good"):
        run(odd_lake, [make_arrival_event(1, "good")])
    assert odd_lake.ledger.current().number == 0


def test_responses_are_stored_unchanged_without_duplicates(spark, lake):
    documents_df = frame(spark, "ocr_documents", OCR_DOCUMENTS)
    for batch_df in (documents_df.filter("run_id < 'l'"), documents_df, documents_df):
        ingest.land_responses(lake, batch_df)
    assert_rows(lake.responses.read("responses"), collect_tuples(documents_df))
    assert len(read_json_lines(lake.responses.root)) == len(OCR_DOCUMENTS)
    lake.responses.compact()
    expected_df = documents_df.filter("run_id = 'tangled'")
    assert_rows(
        lake.responses.read_run("responses", "tangled"), collect_tuples(expected_df)
    )


def test_long_sheet_is_extracted_without_truncation(spark, lake):
    rows = [make_sheet_row(f"L{number}") for number in range(3_000)]
    ingest.extract(
        lake, frame(spark, "ocr_documents", [make_scanned_sheet("long", *rows)])
    )
    expected = [("long", row_no, cells) for row_no, cells in enumerate([FIELDS, *rows])]
    assert_rows(ocr.explode_sheet_lines(lake.sheets.read()), expected)


def test_huge_cell_index_does_not_affect_other_documents(odd_lake):
    documents = [
        make_scanned_sheet("plain", make_sheet_row("G1")),
        with_misplaced_cell(
            make_scanned_sheet("tall", make_sheet_row("G2")), 2**31 - 1, 1
        ),
        with_misplaced_cell(
            make_scanned_sheet("vast", make_sheet_row("G3")), 2**31 - 1, 2**31 - 1
        ),
    ]
    events = [make_arrival_event(n, doc["run_id"]) for n, doc in enumerate(documents)]
    assert run(odd_lake, events, documents).added == 3
    assert_rows(
        ingest.ledger(odd_lake).select("run_id", "outcome", "accepted", "rejected"),
        [("plain", "merged", 1, 0), ("tall", "merged", 1, 1), ("vast", "merged", 1, 1)],
    )


def test_sparse_table_is_padded_with_blank_rows_and_cells(spark):
    sparse_doc = with_misplaced_cell(
        document("gappy", make_table_blocks([["a", None, "b"]])), 70_000, 4
    )
    documents_df = frame(spark, "ocr_documents", [sparse_doc])
    lines_df = ocr.explode_sheet_lines(ocr.sheets(documents_df))
    assert_rows(
        lines_df.groupBy("cells").agg(F.count_distinct("row_no"), F.max("row_no")),
        [
            (["a", "", "b", ""], 1, 0),
            ([""] * 4, 69_998, 69_998),
            (["", "", "", "x"], 1, 69_999),
        ],
    )
    assert ocr.table_cells(documents_df).distinct().count() == 4 * 70_000


def test_restore_rolls_back_run_and_allows_reingestion(odd_lake):
    def ingest_runs(*run_ids: str) -> list[tuple]:
        run(
            odd_lake,
            [make_arrival_event(1, run_id) for run_id in run_ids],
            documents,
            skip_settled=True,
        )
        return sorted(
            collect_tuples(
                ingest.ledger(odd_lake).select("run_id", "outcome", "visible")
            )
        )

    documents = [
        make_scanned_sheet(run_id, make_sheet_row(f"G{run_id}")) for run_id in "ab"
    ]
    ingest_runs("a")
    ingest_runs("b")
    odd_lake.bookings.restore()
    assert ingest_runs("a") == [("a", "merged", 1), ("b", "rolled_back", None)]
    assert ingest_runs("b") == [("a", "merged", 1), ("b", "merged", 1)]
    assert odd_lake.bookings.read().filter("booking_id = 'Gb'").count() == 1


def test_merges_only_published_records_of_corrected_run(spark, odd_lake):
    def make_records_df(*rows: dict):
        return frame(spark, "incoming_records", rows)

    store = odd_lake.incoming
    base_version = odd_lake.bookings.current()
    incorrect_df = make_records_df(
        make_record("r", 1, "N1", total_amount=18.5), make_record("r", 2, "stray")
    )
    ingest.land_records(odd_lake, incorrect_df)
    ingest.land_records(
        odd_lake, make_records_df(make_record("r", 1, "N1", total_amount=1850.0))
    )
    store.change("killed").append(
        {"records": make_records_df(make_record("q", 1, "unfinished"))}
    )

    with pytest.raises(Exception, match="landing area|MALFORMED_RECORD"):
        merge_folder(odd_lake, f"{odd_lake.root}/documents")
    assert merge_folder(odd_lake, f"{store.root}/records/") == MergeReport(
        1, 0, 0, 0, 1
    )
    assert merge_folder(odd_lake, store.root) == MergeReport(1, 0, 0, 1, 0)
    added_df = get_rows_added_since(odd_lake, base_version)
    assert_rows(added_df.select("booking_id", "total_amount"), [("N1", 1850.0)])


def test_landed_runs_can_be_merged_individually(spark, odd_lake):
    def land_run(run_id: str, *rows: list) -> None:
        grid = {"run_id": run_id, "header": FIELDS, "body": list(rows)}
        ingest.normalize_sheets(odd_lake, frame(spark, "document_grids", [grid]))

    base_version = odd_lake.bookings.current()
    land_run("b", make_sheet_row("N1"), make_sheet_row("N2"))
    land_run("a", make_sheet_row("withdrawn"))
    land_run("a", make_sheet_row(""), make_sheet_row("N1"))
    assert [
        merge_landed(odd_lake, run_id).added for run_id in ("a", "a", "?", None)
    ] == [1, 0, 0, 1]
    added_df = get_rows_added_since(odd_lake, base_version, with_origin=True)
    assert_rows(
        added_df.select("booking_id", "run_id", "line_no"),
        [("N1", "a", 1), ("N2", "b", 2)],
    )


def test_renormalizing_run_replaces_its_records_rejects_and_warnings(spark, lake):
    def normalize(*sheets: tuple) -> None:
        grids = [dict(zip(("run_id", "header", "body"), sheet)) for sheet in sheets]
        ingest.normalize_sheets(lake, frame(spark, "document_grids", grids))

    dirty_rows = [
        make_sheet_row("A", airline=""),
        make_sheet_row("A", booking_date="3.1.2026"),
        make_sheet_row(""),
    ]
    normalize(
        ("a", [*FIELDS[:-1], "notes"], dirty_rows), ("b", FIELDS, [make_sheet_row("B")])
    )
    assert {line["booking_date"] for line in read_json_lines(lake.records.root)} == {
        "2026-08-25",
        "2026-01-03",
    }
    assert_rows(
        lake.records.read("warnings"),
        [
            ("a", "unknown_header", "notes", None),
            ("a", "absent_header", "payment_method", None),
            ("a", "missing_provider", "airline", 1),
            ("a", "repeated_id", "A", 2),
        ],
    )
    assert lake.records.read_run("rejects", "a").first().raw_cells == dirty_rows[2]

    normalize(("a", FIELDS, [make_sheet_row("C")]))
    assert_rows(
        lake.records.read("records").select("run_id", "booking_id"),
        [("a", "C"), ("b", "B")],
    )
    assert_rows(
        lake.records.read(RUNS), [(run_id, "ready", 1, 0, 1, 0) for run_id in "ab"]
    )
    assert (
        lake.records.read("rejects").isEmpty()
        and lake.records.read("warnings").isEmpty()
    )


def test_landed_records_round_trip_exactly(spark, lake):
    rows = [
        make_record(
            "a",
            1,
            "N1",
            landed=0.000001,
            customer_name=' "Ñ"\n😀 ',
            airline="",
            hotel_name=None,
        ),
        make_record("../b=1", 1, "", total_amount=0.1 + 0.2),
    ]
    for _ in range(2):
        ingest.land_records(lake, frame(spark, "incoming_records", rows * 2))
    assert_rows(
        lake.incoming.read("records"),
        collect_tuples(frame(spark, "incoming_records", rows)),
    )
