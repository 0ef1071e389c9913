"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from tests.support import LARGE_TABLE_SETTINGS, get_final_plan
from wayledger.catalog import discover_queries
from wayledger.documents import events, normalize, ocr
from wayledger.session import settings
from wayledger.sources.tables import read_table

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("table", "transformation"),
    [
        ("arrival_events", events.decode),
        ("ocr_documents", ocr.sheets),
        ("ocr_documents", ocr.table_cells),
        ("ocr_documents", ocr.dangling_references),
        ("document_grids", normalize.read_rows),
    ],
)
def test_row_transformations_avoid_shuffles_and_python_udfs(
    spark, odd_dir, table, transformation
):
    plan = get_final_plan(transformation(read_table(spark, odd_dir, table)))
    assert not re.search("Exchange|EvalPython|MapIn", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("workflow_outcome_windows", "EqualTo(namespace,workflow)"),
        ("alarm_windows", "EqualTo(metric_name,Errors)"),
        ("merge_log_counters", "EqualTo(source,merge)"),
        ("cold_starts", "StringStartsWith(message,REPORT"),
        ("destination_lookup", "booking_date:string,destination_city:string>"),
        (
            "check_document_headers",
            "ReadSchema: struct<run_id:string,header:array<string>>",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, odd_dir, name, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_final_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("product_mix", 1),
        ("status_comparison", 2),
        ("destination_lookup", 1),
        ("closed_domain_frequencies", 2),
        ("destination_pairs", 2),
        ("group_total_crosscheck", 5),
    ],
)
def test_each_source_is_scanned_once(spark, odd_dir, name, scans):
    result = QUERIES[name](spark, odd_dir)
    plan = get_final_plan(result)
    executed_plan = re.sub(
        r"(?m)^([ :]+)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan + "\n"
    )
    assert executed_plan.count("FileScan") == scans


def test_wide_rows_avoid_broadcast_and_shuffle_bookings_by_id_once(spark, odd_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(QUERIES["open_balances"](spark, odd_dir))
    assert "Broadcast" not in plan and "_salt" in plan
    booking_id_shuffles = re.findall(r"Exchange hashpartitioning\(booking_id", plan)
    assert len(booking_id_shuffles) == len(["bookings", "summed payments"])


def test_distinct_count_by_dimension_shuffles_only_keys(spark, odd_dir):
    plan = get_final_plan(QUERIES["metrics_by_dimension"](spark, odd_dir))
    customer_aggs = re.findall(
        r"\(keys?=\[[^]]*customer_id[^]]*\], functions=\[(.*?)\]", plan
    )
    assert customer_aggs and not any(customer_aggs)
    assert plan.count("FileScan") == 2 and "Join" not in plan
