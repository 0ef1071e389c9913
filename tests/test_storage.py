"""Tests for atomic publishing and per-run overwrites."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_final_plan
from wayledger.operators.joins import filter_by_keys
from wayledger.session import settings
from wayledger.storage import files
from wayledger.storage.run_store import RUNS, RunStore
from wayledger.storage.scratch import ScratchTable, get_scratch_root
from wayledger.storage.store import (
    ROWS,
    ConcurrentWriteError,
    NotPublishedError,
    Store,
    Version,
)

JSON_LINES = {"lines": {"run_id": "string", "n": "int"}}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def runs(spark, tmp_path) -> RunStore:
    return RunStore(spark, str(tmp_path / "runs"), JSON_LINES, runs_per_shard=0)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def put(store: RunStore, **lines: list[int]) -> None:
    spark = store.spark
    lines_df = spark.createDataFrame(
        [(run_id, n) for run_id, numbers in lines.items() for n in numbers],
        "run_id string, n int",
    )
    runs_df = spark.createDataFrame([(run_id,) for run_id in lines], "run_id string")
    store.put(runs_df, lines=lines_df, odd=lines_df.filter("n % 2 = 1"))


def test_writes_are_not_visible_until_published(spark, store):
    with store.change("first") as txn:
        txn.append({ROWS: spark.range(3)})
        with pytest.raises(NotPublishedError):
            store.read()
        txn.publish()
    assert ids(store.read()) == [0, 1, 2]


def test_reads_are_snapshot_isolated(spark, store):
    snapshot_df = store.publish(spark.range(2))
    store.publish(spark.range(5, 6))
    assert (ids(snapshot_df), ids(store.read())) == ([0, 1], [5])


def test_failed_transaction_rolls_back_and_cleans_up(spark, store):
    store.publish(spark.range(2))
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "disk on fire").isNull()
    )
    with pytest.raises(Exception, match="disk on fire"), store.change("second") as txn:
        txn.append({"other": spark.range(4), ROWS: failing_df})
    assert (store.current().number, ids(store.read()), store.unused_folders()) == (
        1,
        [0, 1],
        [],
    )


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.change("slow") as slow_txn:
        slow_txn.append({ROWS: spark.range(7, 9)})
        store.publish(spark.range(1))
        slow_txn.publish()
    assert (ids(store.read()), store.unused_folders()) == ([0], [])


def test_inserting_existing_keys_does_not_create_version(spark, store):
    for df in (spark.range(3), spark.range(2, 5), spark.range(5)):
        store.insert_new(df, "id")
    assert (store.current().number, ids(store.read())) == (2, [0, 1, 2, 3, 4])


def test_compaction_skips_large_batches(spark, store):
    for df in (spark.range(50_000), spark.range(-2, 0), spark.range(-4, -2)):
        store.insert_new(df, "id")
    large_batch = store.current().batches[ROWS][0]
    store.compact(small_bytes=50_000)
    first_batch, _ = store.current().batches[ROWS]
    assert first_batch == large_batch
    assert ids(store.read()) == list(range(-4, 50_000))


@pytest.mark.parametrize("compacted", [False, True])
def test_replayed_run_overwrites_all_its_rows(runs, compacted):
    put(runs, a=[1, 2], b=[3])
    put(runs, a=[5], c=[7])
    put(runs, a=[4])
    if compacted:
        runs.compact()
    put(runs, c=[])
    assert_rows(runs.read(RUNS), [("a",), ("b",), ("c",)])
    assert_rows(runs.read("lines"), [("a", 4), ("b", 3)])
    assert_rows(runs.read("odd"), [("b", 3)])
    assert_rows(runs.read_run("lines", "a"), [("a", 4)])
    assert_rows(runs.read_run("lines", "unknown"), [])


def test_read_run_uses_partition_pruning(runs):
    put(runs, a=[1], b=[2], c=[3])
    assert len(list(Path(runs.root).glob("lines/*/shard=*"))) == 3
    plan = get_final_plan(runs.read_run("lines", "b"))
    assert "PartitionFilters: [isnotnull(" in plan
    assert_rows(runs.read_run("lines", "b"), [("b", 2)])


def test_small_batch_of_unknown_size_uses_one_shard(spark, tmp_path):
    store = RunStore(spark, str(tmp_path), JSON_LINES)
    put(store, **{f"run{number}": [number] for number in range(40)})
    assert len(list(tmp_path.glob("lines/*/shard=*"))) == 1


def test_latest_version_lookup_uses_few_existence_checks(spark, store, monkeypatch):
    for number in range(1, 301):
        store.commit(Version(number))
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.setattr(files, "names", Mock(side_effect=AssertionError))
    assert (
        Store(spark, store.root).current().number == 300 and exists_spy.call_count < 30
    )


def test_small_key_filter_is_pushed_down_to_large_table_scan(spark, store):
    table_df = store.publish(spark.range(5_000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        matched_df = filter_by_keys(table_df, spark.range(4_998, 5_003), "id")
        assert "PushedFilters: [In(id" in get_final_plan(matched_df) and ids(
            matched_df
        ) == [4_998, 4_999]


def test_scratch_table_uses_checkpoint_dir_and_cleans_up(spark):
    with ScratchTable(spark.range(3)) as df:
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
