"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched, count
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.odd_tables import METRIC_POINTS
from tests.samples import (
    make_arrival_event,
    make_bus_payload,
    make_delivery,
    point,
    make_record,
    make_scanned_sheet,
    make_sheet_row,
    with_misplaced_cell,
)
from tests.support import (
    assert_matches_reference,
    assert_rows,
    collect_dicts,
    frame,
    stated,
    read_rows,
    write_file,
)
from wayledger.plans.merge import get_rows_added_since, merge
from wayledger.session import run_concurrently
from wayledger.sources.tables import read_table, stream_table
from wayledger.storage.store import (
    ROWS,
    Transaction,
    ConcurrentWriteError,
    NotPublishedError,
)
from wayledger.streaming import documents, monitors, queries, runner


class MicroBatchSource:
    """File-based test source that streams each added file as one micro-batch."""

    def __init__(self, spark, folder) -> None:
        self.spark = spark
        self.folder = folder
        self._numbers = count()

    def add(self, table: str, *rows: dict) -> None:
        write_file(
            self.folder / f"{table}.parquet" / f"{next(self._numbers)}.parquet",
            table,
            rows,
        )

    def add_shuffled(self, table: str, rows: list[dict], files: int) -> None:
        shuffled = random.Random(1).sample(rows, len(rows))
        for offset in range(files):
            self.add(table, *shuffled[offset::files])

    def stream(self, table: str):
        return stream_table(self.spark, str(self.folder), table, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "inbox")


@contextmanager
def dying_after(operation: str) -> Iterator[None]:
    """Fail the stream after it publishes ``operation``, before Spark commits the micro-batch."""
    original_publish = Transaction.publish

    def publish_then_fail(txn: Transaction, **metadata):
        version = original_publish(txn, **metadata)
        if version.operation == operation:
            raise OSError("power cut")
        return version

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Transaction, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def run_with_restart(start_query: Callable, operation: str) -> None:
    with dying_after(operation):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_metric_windows_count_each_point_exactly_once(
    lake, inbox, odd_dir, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_FOLD", 3)
    inbox.add_shuffled("metric_points", METRIC_POINTS, files=4)
    run_with_restart(
        lambda: monitors.track_metrics(lake, inbox.stream("metric_points")),
        "micro-batch",
    )
    assert_matches_reference(
        monitors.metric_windows(lake), odd_dir, "stream_metric_windows"
    )
    assert len(lake.metric_windows.current().batches[ROWS]) == 2


def test_running_stream_picks_up_new_files(lake, inbox):
    inbox.add("metric_points", point(0, "sql/ProcessedBytes", 1.0))
    query = monitors.track_metrics(
        lake, inbox.stream("metric_points"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.add("metric_points", point(1, "sql/ProcessedBytes", 2.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(monitors.metric_windows(lake).select("points", "total"), [(2, 3.0)])


def test_alarms_cover_all_windows_with_out_of_order_points(lake, inbox, data_dir):
    points = sorted(
        read_rows(data_dir, "metric_points"), key=lambda row: row["ts"], reverse=True
    )
    for batch in batched(points, len(points) // 3 + 1):
        inbox.add("metric_points", *batch)
        run_with_restart(
            lambda: monitors.raise_alarms(lake, inbox.stream("metric_points")),
            "micro-batch",
        )
    assert_matches_reference(
        monitors.read_firing_alarms(lake), data_dir, "stream_alarms"
    )
    assert monitors.read_firing_alarms(lake).count() == len(
        stated(data_dir, "alarm_windows")
    )


def test_queue_deduplicates_runs_across_restarts(lake, inbox):
    def start_query():
        return documents.queue_documents(lake, inbox.stream("arrival_events"))

    untagged = make_delivery(3, make_bus_payload("incoming-documents/x.pdf", '""'))
    inbox.add(
        "arrival_events",
        make_arrival_event(5, "a"),
        make_arrival_event(6, "a"),
        untagged,
    )
    run_with_restart(start_query, "insert")
    inbox.add(
        "arrival_events",
        make_arrival_event(1, "a", received=-1e8),
        make_arrival_event(7, "b"),
    )
    start_query().awaitTermination()
    assert_rows(
        lake.document_queue.read().select("run_id", "first_delivery_id"),
        [("a", 5), ("b", 7)],
    )
    assert_rows(lake.untagged_events.read().select("payload"), [(untagged["payload"],)])


def test_streaming_merge_does_not_update_existing_bookings(odd_lake, inbox):
    def start_query():
        return documents.merge_records(odd_lake, inbox.stream("incoming_records"))

    base_version = odd_lake.bookings.current()
    inbox.add("incoming_records", make_record("b", 1, "N1"), make_record("b", 2, "B1"))
    run_with_restart(start_query, "merge")
    inbox.add(
        "incoming_records",
        make_record("a", 1, "N1", landed=-9, total_amount=1.0),
        make_record("a", 2, "N2"),
    )
    start_query().awaitTermination()
    added_df = get_rows_added_since(odd_lake, base_version, with_origin=True)
    assert_rows(
        added_df.select("booking_id", "run_id", "total_amount"),
        [("N1", "b", 400.0), ("N2", "a", 400.0)],
    )


def test_concurrent_merges_insert_each_booking_once(spark, odd_lake, monkeypatch):
    monkeypatch.setattr(runner, "RETRY_PAUSES_SECONDS", (0, 0, 0))

    def make_writer(run_id: str) -> Callable[[], None]:
        batch_df = frame(
            spark,
            "incoming_records",
            [make_record(run_id, 1, "shared"), make_record(run_id, 2, run_id)],
        )
        return lambda: runner.run_with_retries(lambda: merge(odd_lake, batch_df))

    base_version = odd_lake.bookings.current()
    run_concurrently(spark, [make_writer(run_id) for run_id in "abc"])
    added_df = get_rows_added_since(odd_lake, base_version).select("booking_id")
    assert_rows(added_df, [("shared",), ("a",), ("b",), ("c",)])
    assert odd_lake.bookings.unused_folders() == []


def test_streaming_merge_requires_published_table(lake, inbox):
    inbox.add("incoming_records", make_record("a", 1, "N1"))
    with pytest.raises(NotPublishedError):
        documents.merge_records(lake, inbox.stream("incoming_records"))


def test_ingestion_resumes_and_processes_late_ocr_response(spark, odd_lake, inbox):
    def start_query():
        return documents.ingest_documents(
            odd_lake,
            inbox.stream("arrival_events"),
            lambda: read_table(spark, str(inbox.folder), "ocr_documents"),
        )

    def read_ledger():
        return odd_lake.ledger.read().select("run_id", "outcome", "accepted", "visible")

    base_version = odd_lake.bookings.current()
    inbox.add(
        "ocr_documents",
        make_scanned_sheet("a", make_sheet_row("G1"), make_sheet_row("G1")),
    )
    inbox.add(
        "arrival_events",
        make_arrival_event(1, "a"),
        make_arrival_event(2, "b"),
        make_delivery(3, "{"),
    )
    run_with_restart(start_query, "merge")
    assert_rows(read_ledger(), [("a", "merged", 2, 1), ("b", "no_response", 0, 0)])

    late_response = make_scanned_sheet("b", make_sheet_row("G1"), make_sheet_row("G2"))
    inbox.add("ocr_documents", with_misplaced_cell(late_response, 2**31 - 1, 2**31 - 1))
    inbox.add("arrival_events", make_arrival_event(4, "a"))
    start_query().awaitTermination()
    assert_rows(read_ledger(), [("a", "merged", 2, 1), ("b", "merged", 2, 2)])
    assert_rows(
        get_rows_added_since(odd_lake, base_version).select("booking_id"),
        [("G1",), ("G2",)],
    )
    assert odd_lake.quarantined_events.read().count() == 1


def test_only_transient_failures_are_retried(spark, monkeypatch):
    monkeypatch.setattr(runner, "RETRY_PAUSES_SECONDS", (0, 0))
    java = spark._jvm.java

    def count_attempts(error: Exception) -> int:
        action = Mock(side_effect=error)
        with pytest.raises(type(error)):
            runner.run_with_retries(action)
        return action.call_count

    def make_job_error(cause) -> Py4JJavaError:
        return Py4JJavaError("job failed", java.lang.RuntimeException(cause))

    assert (
        count_attempts(ConcurrentWriteError())
        == count_attempts(make_job_error(java.net.SocketException()))
        == 3
    )
    assert (
        count_attempts(ValueError())
        == count_attempts(make_job_error(java.io.FileNotFoundException()))
        == 1
    )


def test_streaming_merge_builds_each_new_booking_from_one_source_record(spark, any_dir):
    records = {
        (r["run_id"], r["line_no"]): r for r in read_rows(any_dir, "incoming_records")
    }
    added_rows = collect_dicts(queries.stream_merge_records(spark, any_dir))
    expected_ids = stated(any_dir, "added_records")["booking_id"].to_pylist()
    assert sorted(row["booking_id"] for row in added_rows) == sorted(expected_ids)
    for row in added_rows:
        source = records[row["run_id"], row["line_no"]]
        paid_amount = source["payment_amount"] * (
            source["payment_status"] == "approved"
        )
        assert all(
            row[name] == source[name]
            for name in ("booking_id", "status", "total_amount")
        )
        assert row["confirmed_revenue"] == row["total_amount"] * (
            row["status"] == "confirmed"
        )
        assert row["approved_paid_amount"] == paid_amount
        assert row["payment_gap"] == row["total_amount"] - paid_amount
