"""Test that skew-resistant operators match Spark's built-ins and keep partitions balanced."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_rows,
    get_final_plan,
    collect_tuples,
)
from wayledger.metrics.customers import destination_pairs
from wayledger.operators.components import linked_components
from wayledger.operators.dedup import kept
from wayledger.operators.joins import anti_join, fetch_by_keys, join_dimension
from wayledger.operators.ordering import (
    exact_percentile,
    top_n_per_group,
    with_running_aggregates,
)
from wayledger.operators.sizing import repartition_if_small, fits_broadcast
from wayledger.session import settings
from wayledger.storage.scratch import materialize


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield spark


def make_skewed_df(spark, num_rows: int = 6_000) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 11 = 0, NULL, double(id * 7919 % 101)) AS value",
    )


def get_max_task_share(df: DataFrame) -> float:
    tagged_df = materialize(df.withColumn("task", F.spark_partition_id()))
    partition_sizes = [size for _, size in tagged_df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_splits_hot_keys(large, how):
    fact_df = make_skewed_df(large)
    dimension_df = large.range(0, 6_000, 2).selectExpr("id AS key", "-id AS detail")
    joined_df = join_dimension(fact_df, dimension_df, "key", spread_by=["id"], how=how)
    assert_rows(joined_df, collect_tuples(fact_df.join(dimension_df, "key", how)))
    assert "Broadcast" not in get_final_plan(joined_df)
    assert get_max_task_share(joined_df) < 0.2


def test_fits_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "size_unknown int"))


def test_anti_join_with_small_batch_avoids_shuffle(spark):
    new_df = anti_join(spark.range(1_999_998, 2_000_002), spark.range(2_000_000), "id")
    assert_rows(new_df, [(2_000_000,), (2_000_001,)])
    assert "hashpartitioning" not in get_final_plan(new_df)


@pytest.mark.parametrize("wanted", [[], [3, 10**6], [3, 999]])
def test_fetch_by_keys_skips_files_without_matching_keys(spark, wanted):
    table_df = materialize(
        spark.range(1_000, numPartitions=10).withColumn("bulk", F.col("id") * 2)
    )
    existing_keys = [key for key in wanted if key < 1_000]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        result = fetch_by_keys(
            table_df, spark.createDataFrame([(key,) for key in wanted], "id long"), "id"
        )
    for path in sorted(table_df.inputFiles())[1:-1]:
        Path(path.removeprefix("file://")).unlink()
    assert_rows(result, [(key, key * 2) for key in existing_keys])


def test_large_input_is_not_repartitioned(spark):
    df = spark.range(10**9)
    assert repartition_if_small(df, "id") is df


@pytest.mark.parametrize(
    "limited",
    [
        lambda df: kept(df.select("key", "value", "id")),
        lambda df: top_n_per_group(df, ["key"], 3, F.col("id")),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, limited):
    _, before_shuffle = get_final_plan(limited(make_skewed_df(spark))).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_span_range_partitions(large, by):
    df = make_skewed_df(large).withColumn("weight", F.col("id") % 5)
    window = Window.partitionBy(*by).orderBy("id")
    expected = df.select(
        "*",
        F.sum("weight").over(window),
        F.sum("weight").over(Window.partitionBy(*by)),
        F.lag("value").over(window),
    )
    result = with_running_aggregates(
        df,
        by,
        ["id"],
        sums={"a": "weight"},
        totals={"b": "weight"},
        previous={"c": "value"},
    )
    assert_rows(result, collect_tuples(expected))
    assert get_max_task_share(result) < 0.2


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_exact_percentile(large, fraction):
    df = make_skewed_df(large, 900).withColumn("key", F.col("key") % 4)
    expected = df.groupBy("key").agg(F.count("value"), F.percentile("value", fraction))
    assert_rows(
        exact_percentile(df, ["key"], "value", fraction), collect_tuples(expected)
    )


def test_connected_components_of_long_chain_hub_and_isolated_nodes(large):
    ids = [f"n{number}" for number in range(400)]
    random.Random(5).shuffle(ids)
    chain = ids[:150]
    hub = ids[150:350]
    isolated = ids[350:]
    memberships = [
        *[
            (node, f"link{n + offset}")
            for n, node in enumerate(chain)
            for offset in (0, 1)
        ],
        *[(node, "shared") for node in hub * 2],
        *[(node, node) for node in isolated],
    ]
    df = large.createDataFrame(memberships, "member string, via string")
    expected = [
        (node, min(group))
        for group in (chain, hub)
        for node in group
        if node != min(group)
    ]
    assert_rows(linked_components(df, "member", "via", edges_per_chunk=8), expected)


def test_destination_pairs_do_not_depend_on_tiling(spark):
    df = spark.range(600).selectExpr(
        "string(if(id % 2 = 0, 0, id % 37)) AS customer_id",
        "string(id % 23) AS destination_city",
    )
    pairs_df = (
        df.toDF("customer", "a")
        .join(df.toDF("customer", "b"), "customer")
        .filter("a < b")
    )
    expected = pairs_df.groupBy("a", "b").agg(
        F.count_distinct("customer"), F.count("*")
    )
    assert_rows(destination_pairs(df, cities_per_tile=4), collect_tuples(expected))
