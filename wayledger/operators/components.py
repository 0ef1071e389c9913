"""Connected components of ids that are linked by a shared value.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which never increases the edge count and shortens paths
geometrically. An edge always points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.operators.joins import join_dimension
from wayledger.storage.scratch import ScratchTable

EDGES_PER_CHUNK = 1_000_000


def linked_components(
    df: DataFrame, node_col: str, link_col: str, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each string id in ``node_col`` to its ``root``, the minimum id in its component.

    Two ids are linked if they share a ``link_col`` value; neither column may be null. Roots have
    no row in the result. Ids that share a value are connected to their minimum rather than
    pairwise, so a value shared by millions of ids produces only one edge per id.
    """
    members = df.select(F.col(node_col).alias("node"), F.col(link_col).alias("link"))
    link_parents = (
        members.groupBy("link")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter("parent < last")
        .drop("last")
    )
    edges = join_dimension(
        members.distinct(),
        link_parents,
        "link",
        spread_by=["node"],
        how="inner",
        key_source=members,
    )
    return _contract_to_stars(_drop_loops_and_duplicates(edges), edges_per_chunk).toDF(
        node_col, "root"
    )


def connected_components(
    pairs: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Like ``linked_components``, for materialized id pairs. Returns ``node`` and ``root``."""
    num_chunks = pairs.count() // edges_per_chunk + 1
    edges = pairs.toDF("node", "parent").coalesce(num_chunks)
    return _contract_to_stars(edges, edges_per_chunk).toDF("node", "root")


def _contract_to_stars(initial_edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    edges = ScratchTable(_contract_locally(initial_edges, edges_per_chunk))
    while not _is_star_forest(edges.rows):
        with edges, ScratchTable(_large_star(edges.rows)) as large_star_edges:
            edges = ScratchTable(
                _contract_locally(
                    _drop_loops_and_duplicates(_small_star(large_star_edges)),
                    edges_per_chunk,
                )
            )
    return edges.rows


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").filter("node != parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.max("is_child").alias("child")
    )
    return degrees.filter("child AND edges > 1").isEmpty()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = join_dimension(edges, grandparents, "parent", spread_by=["node"])
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = join_dimension(
        edges, _min_parent_per_node(edges), "node", spread_by=["parent"], how="inner"
    )
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _contract_locally(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract the components within each bounded chunk of a partition's edges into stars.

    This preserves connectivity, and resolving paths locally saves distributed iterations.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ids = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
        node_indices = np.arange(len(ids))
        root = node_indices.copy()
        while pairs.size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        is_child = root != node_indices
        return pa.record_batch(
            {"node": ids.filter(is_child), "parent": ids.take(root[is_child])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
