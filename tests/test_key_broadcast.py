"""Test that large key sets are not broadcast, even when their compressed size is small."""

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_rows
from wayledger.operators.joins import anti_join
from wayledger.operators.sizing import fits_broadcast
from wayledger.storage.scratch import materialize

FEW, MANY = 100_000, 1_100_000


def materialize_ids(spark, start: int, end: int) -> DataFrame:
    ids_df = materialize(
        spark.range(start, end).selectExpr("concat('B', id) AS booking_id")
    )
    assert fits_broadcast(ids_df)
    return ids_df


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the row count of its largest broadcast exchange."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "BroadcastExchange":
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return max_rows


@pytest.mark.parametrize(
    ("held", "asked", "broadcast"), [(MANY, MANY, 0), (MANY, FEW, FEW), (FEW, 10, FEW)]
)
def test_anti_join_broadcasts_only_small_key_sets(spark, held, asked, broadcast):
    table_df = materialize_ids(spark, 0, held)
    batch_df = materialize_ids(spark, held + 2 - asked, held + 2)
    new_df = anti_join(batch_df, table_df, "booking_id")
    assert get_max_broadcast_rows(new_df) == broadcast
    assert_rows(new_df, [(f"B{held}",), (f"B{held + 1}",)])
