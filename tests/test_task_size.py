"""Tests that task size stays bounded as input grows, even with few shuffle partitions configured."""

import re
from contextlib import ExitStack, contextmanager
from hashlib import md5
from itertools import batched
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    LARGE_TABLE_SETTINGS,
    collect_dicts,
    get_final_plan,
    write_file,
)
from wayledger.catalog import discover_queries
from wayledger.operators import joins, task_size
from wayledger.operators.task_size import bounded_tasks
from wayledger.plans.merge import get_rows_added_since, merge, merged
from wayledger.session import settings
from wayledger.sources.schemas import RECORD_FIELDS, TABLES
from wayledger.sources.tables import read_table
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable
from wayledger.streaming import documents

BOOKINGS = 2_400
RECORDS = 600
SHEETS = 600
SCANS = 24

FEW_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def key(number: int) -> str:
    """Return a synthetic id, hashed so that it compresses poorly."""
    return md5(str(number).encode()).hexdigest().upper()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tables = {
        "bookings": [
            samples.booking(key(n), customer_id=f"C{n}") for n in range(BOOKINGS)
        ],
        "incoming_records": [
            samples.make_record(key(n), 1, key(-1 - n)) for n in range(RECORDS)
        ],
        "arrival_events": [samples.make_arrival_event(1, "scan")],
        "ocr_documents": [
            samples.make_scanned_sheet("scan", samples.make_sheet_row("N1"))
        ],
        "saved_replies": [
            samples.statement(
                1,
                "SELECT status, count(*) AS n FROM booking_analytics GROUP BY 1 ORDER BY 2",
                result_cells=[["confirmed", str(BOOKINGS)]],
            )
        ],
        "document_grids": [
            {
                "run_id": key(n),
                "header": [*RECORD_FIELDS],
                "body": [samples.make_sheet_row(key(-1 - n))],
            }
            for n in range(SHEETS)
        ],
    }
    root = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        for index, rows in enumerate(list(batched(tables.get(name, ()), 300)) or [()]):
            write_file(root / f"{name}.parquet" / f"{index}.parquet", name, rows)
    return str(root)


@pytest.fixture
def run(spark, folder, lake, monkeypatch):
    """Yield a function that runs a named query in the test lake with one shuffle partition set."""
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    with settings(spark, FEW_PARTITIONS_SETTINGS):
        yield lambda name: discover_queries()[name](spark, folder)


def get_max_task_share(lake: Lake, version: int) -> float:
    """Return the largest fraction of a version's new bookings sorted and written by one task."""
    paths = Path(lake.root, "curated").glob(f"**/*{version:06d}-*/part-*.parquet")
    footers = [pq.read_metadata(path) for path in paths]
    row_counts = [
        footer.num_rows for footer in footers if "status" in footer.schema.names
    ]
    return max(row_counts) / sum(row_counts)


def get_max_id_partitions(df) -> int:
    counts = re.findall(
        r"hashpartitioning\(booking_id#\d+, (\d+)\)", get_final_plan(df)
    )
    return max(map(int, counts), default=1)


def test_validated_bootstrap_is_written_by_many_tasks(run, lake):
    [summary] = collect_dicts(run("validate_bootstrap"))
    assert (summary["bookings"], summary["ok"]) == (BOOKINGS, True)
    assert get_max_task_share(lake, 1) < 0.4


def test_session_config_is_restored_after_overlapping_and_failed_contexts(
    spark, folder
):
    conf_keys = [
        *FEW_PARTITIONS_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    bookings = read_table(spark, folder, "bookings")
    with settings(spark, FEW_PARTITIONS_SETTINGS), ExitStack() as first_context:
        original_values = [spark.conf.get(conf_key) for conf_key in conf_keys]
        first_context.enter_context(bounded_tasks(bookings))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with pytest.raises(OSError), bounded_tasks(bookings, bookings):
            first_context.close()
            assert (
                int(spark.conf.get("spark.sql.shuffle.partitions")) > num_partitions > 1
            )
            raise OSError
        assert [spark.conf.get(conf_key) for conf_key in conf_keys] == original_values


def test_unknown_input_size_leaves_shuffle_partitions_unchanged(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    with settings(spark, FEW_PARTITIONS_SETTINGS), bounded_tasks(unknown_size_df):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_column_profile_covers_files_from_all_tasks(run, lake):
    profile = {
        row["column_name"]: row for row in collect_dicts(run("wide_column_profile"))
    }
    assert all(row["ok"] for row in profile.values())
    assert (profile["booking_id"]["nulls"], profile["airline"]["nulls"]) == (
        0,
        BOOKINGS,
    )
    assert get_max_task_share(lake, 1) < 0.4


def test_batch_ingestion_bootstraps_table_with_many_tasks(run, lake):
    assert [row["booking_id"] for row in collect_dicts(run("ingest_documents"))] == [
        "N1"
    ]
    assert get_max_task_share(lake, 1) < 0.4


def test_streaming_ingestion_bootstraps_table_with_many_tasks(run, lake):
    [entry] = collect_dicts(run("stream_ingest_documents"))
    assert (entry["outcome"], entry["visible"]) == ("merged", 1)
    assert get_max_task_share(lake, 1) < 0.4


def test_baseline_checks_duplicate_ids_in_many_partitions(run):
    result = run("compare_with_baseline")
    assert get_max_id_partitions(result) >= 8
    assert {row.ok for row in result.collect() if row.stage == "loaded"} == {True}


def test_large_merge_is_written_by_multiple_tasks(run, lake):
    assert run("merge_incoming_records").count() == RECORDS
    assert get_max_task_share(lake, 2) < 0.6


def test_landed_runs_are_merged_by_multiple_tasks(run, lake):
    assert run("merge_landed_runs").count() == SHEETS
    assert get_max_task_share(lake, 2) < 0.6


def test_restart_drill_counts_ids_in_many_partitions(run):
    result = run("merge_restart_and_replay")
    assert get_max_id_partitions(result) >= 8
    counts = {row.attempt: (row.distinct_ids, row.added) for row in result.collect()}
    total = BOOKINGS + RECORDS
    assert counts == {
        1: (BOOKINGS, 0),
        2: (BOOKINGS, 0),
        3: (total, RECORDS),
        4: (total, 0),
    }


def test_restore_rolls_back_merge_written_by_multiple_tasks(run, lake):
    counts = {
        row["stage"]: row["bookings"]
        for row in collect_dicts(run("restore_from_backup"))
    }
    assert counts == {
        "before": BOOKINGS,
        "merged": BOOKINGS + RECORDS,
        "restored": BOOKINGS,
    }
    assert get_max_task_share(lake, 2) < 0.6


def test_merge_validation_counts_ids_in_many_partitions(run):
    result = run("validate_merge")
    assert get_max_id_partitions(result) >= 8
    assert {row.ok for row in result.collect()} == {True}


def test_origin_join_uses_many_partitions(run):
    result = run("wide_rule_breaches")
    assert get_max_id_partitions(result) >= 8
    counts = {(row.origin, row.bookings) for row in result.collect()}
    assert counts == {("base", BOOKINGS), ("document", RECORDS)}


def test_large_micro_batch_is_merged_by_multiple_tasks(run, lake):
    assert run("stream_merge_records").count() == RECORDS
    assert get_max_task_share(lake, 2) < 0.6


@contextmanager
def default_partitions(spark):
    """Use and yield Spark's default shuffle partition count.

    Also shrinks the input splits so that the test tables need more tasks than the default.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with settings(spark, {conf_key: "1", "spark.sql.files.maxPartitionBytes": "2k"}):
        spark.conf.unset(conf_key)
        yield int(spark.conf.get(conf_key))


def test_load_scales_beyond_default_partition_count(spark, run, lake):
    broadcast_conf = LARGE_TABLE_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": "1m"
    }
    with settings(spark, broadcast_conf), default_partitions(spark) as default_count:
        profile = run("wide_column_profile")
    assert len(lake.bookings.read().inputFiles()) > default_count
    assert {row["column_name"]: row["nulls"] for row in collect_dicts(profile)}[
        "airline"
    ] == BOOKINGS


@pytest.fixture
def run_on_scans(spark, lake, tmp_path, monkeypatch):
    """Yield a query runner over OCR documents that fit one input split but exceed TASK_BYTES."""
    run_ids = [key(n) for n in range(SCANS)]
    files = {
        "arrival_events": [
            [samples.make_arrival_event(n, run_id) for n, run_id in enumerate(run_ids)]
        ],
        "ocr_documents": [
            [samples.make_scanned_sheet(run_id, samples.make_sheet_row(run_id))]
            for run_id in run_ids
        ],
    }
    for table in TABLES:
        for index, rows in enumerate(files.get(table, [()])):
            write_file(tmp_path / f"{table}.parquet" / f"{index}.parquet", table, rows)
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    monkeypatch.setattr(task_size, "TASK_BYTES", 32 << 10)
    with settings(spark, LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": "1"}):
        yield lambda name: discover_queries()[name](spark, str(tmp_path))


def test_responses_are_landed_and_extracted_per_input_split(spark, run_on_scans, lake):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert run_on_scans("ingest_documents").count() == SCANS
    assert len(lake.responses.read("responses").inputFiles()) == SCANS
    assert len(lake.sheets.read().inputFiles()) == SCANS


def test_added_rows_are_joined_to_runs_in_many_partitions(spark, folder, odd_lake):
    base_version = odd_lake.bookings.current()
    merge(odd_lake, read_table(spark, folder, "incoming_records"))
    with settings(
        spark, FEW_PARTITIONS_SETTINGS | {"spark.sql.files.maxPartitionBytes": "8k"}
    ):
        added_df = get_rows_added_since(odd_lake, base_version, with_origin=True)
        assert get_max_id_partitions(added_df) >= 8
    actual = sorted((row.booking_id, row.run_id) for row in added_df.collect())
    assert actual == sorted((key(-1 - n), key(n)) for n in range(RECORDS))


def test_large_micro_batch_ledger_is_written_by_multiple_tasks(run_on_scans, lake):
    entries = collect_dicts(run_on_scans("stream_ingest_documents"))
    assert [(entry["outcome"], entry["visible"]) for entry in entries] == [
        ("merged", 1)
    ] * SCANS
    assert len(lake.ledger.read().inputFiles()) >= 4


def test_merge_exceeding_default_partition_count_can_be_rolled_back(
    spark, run, folder, lake
):
    run("build_booking_analytics")
    records = read_table(spark, folder, "incoming_records")
    with default_partitions(spark) as default_count, merged(lake, records) as outcome:
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > default_count
        assert outcome.report.added == RECORDS
    assert lake.bookings.restore()
    assert lake.bookings.read().count() == BOOKINGS


def test_record_backlog_is_streamed_in_small_splits(spark, run, monkeypatch):
    merge_spy = Mock(wraps=merge)
    monkeypatch.setattr(documents, "merge", merge_spy)
    monkeypatch.setattr(task_size, "TASK_BYTES", 8 << 10)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        assert run("stream_merge_records").count() == RECORDS
    _, batch_df = merge_spy.call_args.args
    assert batch_df.rdd.getNumPartitions() >= 6


def test_restore_drill_shuffles_large_key_set_in_bounded_tasks(spark, run, monkeypatch):
    scratch_table_spy = Mock(wraps=ScratchTable)
    bounded_tasks_spy = Mock(wraps=bounded_tasks)
    monkeypatch.setattr("wayledger.plans.merge.ScratchTable", scratch_table_spy)
    monkeypatch.setattr("wayledger.plans.merge.bounded_tasks", bounded_tasks_spy)
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", RECORDS - 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        counts = {
            row["stage"]: row["bookings"]
            for row in collect_dicts(run("restore_from_backup"))
        }
        assert "Broadcast" not in get_final_plan(*scratch_table_spy.call_args.args)
    assert counts == {
        "before": BOOKINGS,
        "merged": BOOKINGS + RECORDS,
        "restored": BOOKINGS,
    }
    assert [df.count() for df in bounded_tasks_spy.call_args.args] == [
        RECORDS,
        BOOKINGS,
    ]
