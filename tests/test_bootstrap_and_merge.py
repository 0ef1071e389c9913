"""Tests for the wide table lifecycle: load, publish, merge, failure recovery and restore."""

import csv
import json
import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TABLES
from tests.samples import make_record
from tests.support import (
    assert_matches_reference,
    assert_rows,
    collect_dicts,
    frame,
    collect_tuples,
)
from wayledger.bookings.wide import WIDE_COLUMNS
from wayledger.plans import merge as merging
from wayledger.plans import validation
from wayledger.plans.bootstrap import BootstrapReport, bootstrap, load_csv_sources
from wayledger.plans.drills import stop_before_publishing
from wayledger.plans.merge import (
    MergeError,
    MergeReport,
    get_rows_added_since,
    merge,
    merge_folder,
)
from wayledger.session import settings
from wayledger.sources.csv_folders import summarize_load, read_csv_folders
from wayledger.sources.schemas import OPERATIONAL_SOURCES, RECORD_FIELDS
from wayledger.sources.tables import Tables
from wayledger.storage import files
from wayledger.storage.scratch import materialize
from wayledger.storage.store import ROWS, NotPublishedError

BASE_ROWS = 14


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def records(spark, *rows: dict):
    return frame(spark, "incoming_records", rows)


def export_csv(raw_dir: str, tables: dict, line_end: str = "\n") -> None:
    for name, schema in OPERATIONAL_SOURCES.items():
        path = Path(raw_dir, name, "export.csv")
        path.parent.mkdir(parents=True)
        with path.open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, list(schema), lineterminator=line_end)
            writer.writeheader()
            writer.writerows(tables.get(name, ()))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_bootstrap_from_csv_matches_parquet(lake, odd_dir, line_end):
    # CSV can't distinguish an empty ID from null, so rows with empty IDs are not compared.
    export_csv(lake.raw_dir, EDGE_CASE_TABLES, line_end)
    assert bootstrap(lake) == BootstrapReport(rows=BASE_ROWS - 1, without_customer=5)
    assert dict(lake.bookings.read().dtypes) == WIDE_COLUMNS
    from_csv = {row["booking_id"]: row for row in collect_dicts(lake.bookings.read())}
    bootstrap(lake, Tables(lake.spark, odd_dir))
    for row in collect_dicts(
        lake.bookings.read().filter("booking_id NOT IN ('', 'B7')")
    ):
        assert from_csv[row["booking_id"]] == {
            k: None if v == "" else v for k, v in row.items()
        }


def test_csv_round_trip_preserves_text(lake):
    names = [
        " outer ",
        'a "b", c',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "back\\slash\\",
        "#1",
        "N/A",
        "ñ" * 9_000,
    ]
    rows = [
        {"customer_id": f"#{n}", "customer_name": name} for n, name in enumerate(names)
    ]
    export_csv(lake.raw_dir, {"customers": rows})
    customers_df = load_csv_sources(lake)["customers"].select(
        "customer_id", "customer_name"
    )
    assert_rows(customers_df, [row.values() for row in rows])


@pytest.mark.parametrize(
    ("name", "splittable"), [('a "b", c', True), ('5" x\ny', False)]
)
def test_large_csv_files_are_split_unless_multiline(spark, lake, name, splittable):
    rows = [{"customer_id": f"C{n}", "customer_name": name} for n in range(2_000)]
    export_csv(lake.raw_dir, {"customers": rows})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        customers_df = read_csv_folders(spark, lake.raw_dir)["customers"]
        assert (customers_df.rdd.getNumPartitions() > 1) == splittable
        assert_rows(customers_df.select(*rows[0]), [row.values() for row in rows])


def test_malformed_csv_records_are_kept_and_logged(lake):
    # Synthetic records, deliberately malformed.
    export_csv(
        lake.raw_dir,
        {"hotels": [{"hotel_id": "H1", "stars": "many", "price_per_night": 9}]},
    )
    Path(lake.raw_dir, "hotels", "more.csv").write_text(
        "a,b,c,d,e\nH2,Short\nH3,Fine,Here,3,1.5\n"
    )
    sources = load_csv_sources(lake, multiline=False)
    assert_rows(
        sources["hotels"].select("hotel_id", "stars", "price_per_night"),
        [("H1", None, 9.0), ("H2", None, None), ("H3", 3, 1.5)],
    )
    malformed_df = lake.loaded_sources.read("malformed")
    assert_rows(malformed_df, [("hotels", "H1,,,many,9"), ("hotels", "H2,Short")])
    assert ("hotels", 3, 2, 6, 19) in collect_tuples(summarize_load(sources))


def test_second_bootstrap_overwrites_merged_rows(spark, odd_lake, odd_dir):
    merge(odd_lake, records(spark, make_record("r", 1, "N1")))
    bootstrap(odd_lake, Tables(spark, odd_dir))
    assert_matches_reference(
        odd_lake.bookings.read(), odd_dir, "build_booking_analytics"
    )
    assert not odd_lake.bookings.restore()


def test_merge_never_creates_the_table(spark, lake):
    with pytest.raises(NotPublishedError):
        merge(lake, records(spark, make_record("r", 1, "N1")))
    assert not Path(lake.root).exists()


def test_merge_inserts_earliest_new_records_and_preserves_existing_rows(
    spark, odd_lake
):
    table = odd_lake.bookings
    base_version = table.current()
    existing_rows = collect_tuples(table.read())
    batch_df = records(
        spark,
        make_record("late", 1, "N1", landed=9, total_amount=1.0),
        make_record("r", 1, "N1", product_type="hotel"),
        make_record("r", 2, "B1"),
        make_record("r", 3, None),
    )
    assert merge(odd_lake, batch_df) == MergeReport(
        received=4, without_id=1, repeated=1, already_present=1, added=1
    )
    booking_values = (
        "N1",
        date(2026, 8, 25),
        2026,
        8,
        "Olvenida",
        "hotel",
        "confirmed",
    )
    dimension_values = ("C1", "Ana Velmor", "Estrovia", None, "Casa Brumel")
    new_row = (
        *booking_values,
        *dimension_values,
        400.0,
        400.0,
        300.0,
        100.0,
        75.0,
        True,
        False,
        "wallet",
    )
    assert_rows(table.read(), [*existing_rows, new_row])
    assert table.current().batches[ROWS][:1] == base_version.batches[ROWS]
    (backup,) = table.backups()
    assert re.fullmatch(r"\d{8}T\d{6}\.\d+Z-v1\.json", backup)
    for _ in ("as merged", "as compacted"):
        assert_rows(
            get_rows_added_since(odd_lake, base_version, with_origin=True),
            [(*new_row, "r", 1)],
        )
        table.compact()


def test_batches_without_new_records_write_nothing(spark, odd_lake):
    files_before = list_files(odd_lake.root)
    assert merge(odd_lake, records(spark)) == MergeReport(0, 0, 0, 0, 0)
    assert (
        merge(odd_lake, records(spark, make_record("r", 1, "B1"))).already_present == 1
    )
    assert list_files(odd_lake.root) == files_before


def test_merge_that_loses_rows_is_not_published(spark, odd_lake, monkeypatch):
    original_record_rows = merging.record_rows
    monkeypatch.setattr(
        merging,
        "record_rows",
        lambda df: original_record_rows(df).filter("booking_id = 'N1'"),
    )
    with pytest.raises(MergeError):
        merge(
            odd_lake,
            records(spark, make_record("r", 1, "N1"), make_record("r", 2, "N2")),
        )
    table = odd_lake.bookings
    assert (table.current().number, table.backups(), table.unused_folders()) == (
        1,
        [],
        [],
    )


def read_with_external_engine(lake) -> list[tuple]:
    """Read the table with DuckDB, using only its directory path."""
    relation = duckdb.sql(
        f"SELECT * FROM '{lake.root}/curated/booking_analytics/**/*.parquet'"
    )
    assert relation.columns == list(WIDE_COLUMNS)
    return relation.fetchall()


def test_orphan_files_from_killed_merge_are_not_visible(spark, odd_lake, monkeypatch):
    table = odd_lake.bookings
    batch_df = records(spark, make_record("r", 1, "N1"))
    with monkeypatch.context() as patch:
        patch.setattr(files.ManagedFolder, "remove", lambda folder: None)
        stop_before_publishing(merge, odd_lake, batch_df)
    orphan_folders = table.unused_folders()
    assert (
        orphan_folders
        and table.read().count()
        == len(read_with_external_engine(odd_lake))
        == BASE_ROWS
    )
    assert merge(odd_lake, batch_df).added == 1
    assert (table.read().count(), table.unused_folders()) == (
        BASE_ROWS + 1,
        orphan_folders,
    )


def test_external_readers_see_every_published_change(spark, odd_lake, odd_dir):
    table = odd_lake.bookings
    sources = Tables(spark, odd_dir)
    files_before = list_files(odd_lake.root)
    stop_before_publishing(bootstrap, odd_lake, sources)
    assert list_files(odd_lake.root) == files_before
    steps = [
        (lambda: merge(odd_lake, records(spark, make_record("r", 1, "N1"))), 1),
        (lambda: merge(odd_lake, records(spark, make_record("r", 1, "N2"))), 2),
        (table.compact, 2),
        (table.restore, 1),
        (lambda: bootstrap(odd_lake, sources), 0),
    ]
    for step, added_count in steps:
        step()
        assert len(read_with_external_engine(odd_lake)) == BASE_ROWS + added_count
        assert_rows(table.read(), read_with_external_engine(odd_lake))
        assert_rows(
            spark.read.parquet(f"{table.location}/*"),
            read_with_external_engine(odd_lake),
        )


def test_next_merge_completes_interrupted_file_moves(spark, odd_lake, monkeypatch):
    batch_df = records(spark, make_record("r", 1, "N1"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "move", Mock(side_effect=OSError("power cut")))
        merge(odd_lake, batch_df)
    assert len(read_with_external_engine(odd_lake)) == BASE_ROWS
    assert merge(odd_lake, batch_df).already_present == 1
    assert len(read_with_external_engine(odd_lake)) == BASE_ROWS + 1


def test_restore_rolls_back_one_merge_and_is_idempotent(spark, odd_lake):
    table = odd_lake.bookings
    for booking_id in ("N1", "N2"):
        merge(odd_lake, records(spark, make_record("r", 1, booking_id)))
    for _ in range(2):
        assert table.restore() and table.read().count() == BASE_ROWS + 1
    assert table.restore(table.backups()[0]) and table.read().count() == BASE_ROWS
    assert merge(odd_lake, records(spark, make_record("r", 1, "N2"))).added == 1


def test_merge_reads_plain_jsonl_and_ignores_audit_files(odd_lake, tmp_path):
    folder = tmp_path / "incoming" / "run-7"
    folder.mkdir(parents=True)
    fields = {
        name: make_record("", 0, "N1", total_amount=400)[name] for name in RECORD_FIELDS
    }
    (folder / "records.jsonl").write_text(json.dumps(fields))
    (folder / "_rejected.json").write_text(json.dumps([{"row": 2}], indent=2))
    (folder / ".partial").write_text("{")
    base_version = odd_lake.bookings.current()
    assert merge_folder(odd_lake, str(folder.parent)) == MergeReport(1, 0, 0, 0, 1)
    added_df = get_rows_added_since(odd_lake, base_version, with_origin=True)
    assert_rows(
        added_df.select("booking_id", "total_amount", "run_id"),
        [("N1", 400.0, "run-7")],
    )


def test_deduplication_keeps_first_jsonl_line_across_splits(spark, odd_lake, tmp_path):
    rows = [make_record("", 0, f"N{n % 7}", total_amount=900.0 - n) for n in range(60)]
    content = "\n".join(
        json.dumps({name: row[name] for name in RECORD_FIELDS}) for row in rows
    )
    (tmp_path / "records.jsonl").write_text(content)
    base_version = odd_lake.bookings.current()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        merge_folder(odd_lake, str(tmp_path / "records.jsonl"))
    added_df = get_rows_added_since(odd_lake, base_version, with_origin=True)
    expected = [(f"N{n}", 900.0 - n, n + 1) for n in range(7)]
    assert_rows(added_df.select("booking_id", "total_amount", "line_no"), expected)


def test_merge_fails_on_malformed_json_line(odd_lake, tmp_path):
    # The second synthetic record is deliberately truncated.
    (tmp_path / "cut.jsonl").write_text('{"booking_id": "N1"}\n{"booking_id": "N')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        merge_folder(odd_lake, str(tmp_path / "cut.jsonl"))
    assert odd_lake.bookings.current().number == 1


def test_validation_detects_corrupted_table(spark, odd_lake):
    table = odd_lake.bookings
    base_version, df = table.current(), table.read()
    corrupted_df = df.filter("booking_id = 'B1'").replace(
        {True: False}, subset="is_confirmed"
    )
    table.publish(df.unionByName(corrupted_df))
    baseline = validation.record_baseline(odd_lake).first()
    assert (baseline.duplicate_ids, baseline.bad_flags, baseline.ok) == (1, 1, False)
    reconciliation_df = validation.check_merge(odd_lake, base_version, records(spark))
    assert {"bookings", "total_amount"} <= {
        row.measure for row in reconciliation_df.collect() if not row.ok
    }
    violations_df = validation.check_rules(odd_lake).filter("derived AND breaches > 0")
    assert_rows(
        violations_df.select("origin", "rule"), [("base", "flags"), ("base", "revenue")]
    )


def test_metric_and_row_checks_detect_corrupted_table(spark, odd_lake, odd_dir):
    validation.record_expected_metrics(odd_lake, Tables(spark, odd_dir))
    valid_df = materialize(odd_lake.bookings.read())
    assert validation.check_figures(odd_lake).filter("NOT ok").isEmpty()
    altered_revenue = F.expr("confirmed_revenue + if(booking_id = 'B1', 5, 0.0001)")
    odd_lake.bookings.publish(valid_df.withColumn("confirmed_revenue", altered_revenue))
    validation.record_baseline(odd_lake)

    mismatches_df = validation.check_figures(odd_lake).filter("NOT ok")
    assert_rows(mismatches_df.select("measure"), [("confirmed_revenue",)])
    expected_metrics_df = spark.sql("SELECT 15 AS bookings, 0 AS bad_flags")
    assert_rows(
        validation.check_figures(odd_lake, expected_metrics_df),
        [("bookings", 15.0, 14.0, False), ("bad_flags", 0.0, 0.0, True)],
    )
    comparison_df = validation.check_rows(
        odd_lake, valid_df.replace("B2", "gone", "booking_id")
    )
    assert_rows(
        comparison_df.filter("verdict != 'equal'"),
        [("B1", "different", ["confirmed_revenue"]), ("gone", "missing", None)],
    )


def test_validation_detects_schema_mismatch(odd_lake):
    df = odd_lake.bookings.read().drop("last_payment_method")
    odd_lake.bookings.publish(
        df.withColumn("booking_year", df["booking_year"].cast("bigint"))
    )
    mismatches_df = (
        validation.profile_columns(odd_lake)
        .filter("NOT ok")
        .select("column_name", "data_type")
    )
    assert_rows(
        mismatches_df, [("booking_year", "bigint"), ("last_payment_method", None)]
    )
