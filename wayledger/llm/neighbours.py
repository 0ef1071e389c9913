"""Approximate cosine nearest neighbours using an IVF index and an adaptive dimension scan.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is excluded if its id is null or
its vector is null, empty, all zeros, or has a null or non-finite component. Shorter vectors are
zero-padded. Rows that share an id count once, with their best score. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm import dimension_scan as scan
from wayledger.llm.frames import write_checkpoint
from wayledger.llm.tasks import map_batches, map_groups
from wayledger.operators.ordering import top_n_per_group

MAX_LISTS = 4096

_QUERIES_PER_PACKET = 1024
_MAX_PAIR_ELEMENTS = 1 << 22
_PAIR_KEY = ["query_id", "vec_id"]


@dataclass(frozen=True)
class _IndexMetadata:
    """Metadata broadcast to tasks: up to ``MAX_LISTS`` centroids, a rotation and cell counts."""

    centroids: np.ndarray
    rotation: np.ndarray
    cells_per_list: np.ndarray


@dataclass(frozen=True)
class IvfIndex:
    """IVF index of all valid vectors. ``cells`` has one row per bounded-size shard of each list."""

    vectors: DataFrame
    size: int
    cells: DataFrame
    layout: Broadcast

    @property
    def lists(self) -> int:
        return len(self.layout.value.centroids)


def build_index(
    embeddings: DataFrame,
    *,
    sample_rows: int = 65_536,
    cell_rows: int = 16_384,
    seed: int = 0,
) -> IvfIndex:
    """Fit centroids on at most ``sample_rows`` vectors, then index every valid vector.

    To handle skew, such as from a heavily duplicated vector, a list larger than ``cell_rows`` or
    twice the average is sharded into several cells that different tasks scan.
    """
    vectors = _filter_valid_vectors(embeddings)
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample = (
        _sample_vectors(vectors, num_vectors, sample_rows, seed)
        .toArrow()
        .sort_by("vec_id")
    )
    points = scan.unit(
        _to_scaled_matrix(sample["embedding"].combine_chunks(), dimensions or 1)
    )
    centroids = _fit_centroids(points, min(math.isqrt(num_vectors), MAX_LISTS), seed)
    rotation = scan.random_rotation(centroids.shape[1], seed)

    def assign_lists(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _QUERIES_PER_PACKET):
            sub_batch = batch[start : start + _QUERIES_PER_PACKET]
            nearest = (
                _to_scaled_matrix(sub_batch["embedding"], len(rotation)) @ centroids.T
            ).argmax(axis=1)
            yield sub_batch.append_column("list", pa.array(nearest, pa.int32()))

    def build_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        ids = rows["vec_id"].to_numpy()
        originals = _to_scaled_matrix(rows["embedding"], len(rotation))
        dedup_keys = np.column_stack([ids, originals.view(np.int64)])
        unique_indices = np.unique(dedup_keys, axis=0, return_index=True)[1]
        ids = ids[unique_indices]
        originals = originals[unique_indices]
        yield pa.record_batch(
            {
                "list": rows["list"][:1],
                "cell": rows["cell"][:1],
                "ids": [ids.tobytes()],
                "blocks": [scan.to_column_blocks(originals, rotation).tobytes()],
                "originals": [originals.tobytes()],
            }
        )

    assigned = write_checkpoint(
        map_batches(
            vectors, assign_lists, "vec_id long, embedding array<double>, list int"
        )
    )
    cells_per_list = np.zeros(len(centroids), np.int64)
    for list_id, count in assigned.groupBy("list").count().collect():
        cells_per_list[list_id] = math.ceil(
            count / min(cell_rows, 2 * num_vectors / len(centroids))
        )
    num_cells_expr = f"array({', '.join(map(str, cells_per_list))})[list]"
    sharded = assigned.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_cells_expr})) AS cell"
    )
    schema = "list int, cell int, ids binary, blocks binary, originals binary"
    cells = write_checkpoint(map_groups(sharded, ["list", "cell"], build_cell, schema))
    metadata = _IndexMetadata(centroids, rotation, cells_per_list)
    return IvfIndex(
        vectors,
        num_vectors,
        cells,
        embeddings.sparkSession.sparkContext.broadcast(metadata),
    )


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    significance: float = 0.001,
) -> DataFrame:
    """Find each query's top ``k`` neighbours in its ``num_probes`` nearest lists, excluding itself.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id``, ``score`` (the
    double-precision cosine similarity of the original vectors) and ``probe`` (the number of lists
    probed to find the hit).

    The nearest few lists are scanned in full, and their k-th best score is the bound for pruning
    the rest. Each pruning test drops a true neighbour with probability ``significance``; with 0
    and all lists probed, the search is exact. A query with too few hits falls back to all lists.
    """
    valid_queries = _filter_valid_vectors(queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    initial_probes = max(num_probes // 8, 1)

    def select_top_k(hits: DataFrame) -> DataFrame:
        deduplicated = hits.groupBy(_PAIR_KEY).agg(
            F.max("score").alias("score"), F.min("probe").alias("probe")
        )
        return top_n_per_group(
            deduplicated, ["query_id"], k, F.desc("score"), F.asc("vec_id")
        )

    initial_queries = valid_queries.withColumns(
        {"bound": F.lit(-1.0), "probes": F.lit(initial_probes)}
    )
    initial_hits = write_checkpoint(
        select_top_k(_scan_lists(index, initial_queries, 0, k, 0))
    )
    bounds = initial_hits.filter(F.col("rank") == k).select("query_id", "score")
    bounded_queries = valid_queries.join(bounds, "query_id", "left").withColumns(
        {
            "bound": F.coalesce("score", F.lit(-1.0)),
            "probes": F.when(F.isnull("score"), index.lists).otherwise(num_probes),
        }
    )
    remaining_hits = _scan_lists(
        index, bounded_queries, initial_probes, k, significance
    )
    return select_top_k(initial_hits.drop("rank").unionByName(remaining_hits)).select(
        "query_id", "rank", "vec_id", "score", "probe"
    )


def probes_for_recall(
    index: IvfIndex, k: int, recall: float, max_queries: int = 400
) -> int:
    """Estimate the probes needed for ``recall`` by exact search on up to ``max_queries`` rows."""
    queries = write_checkpoint(
        _sample_vectors(index.vectors, index.size, max_queries, seed=1)
    )
    exact_hits = search(index, queries, k, index.lists, significance=0)
    required_probes = exact_hits.agg(F.percentile("probe", recall)).first()[0]
    return math.ceil(required_probes or index.lists)


def measure_recall(
    index: IvfIndex, queries: DataFrame, k: int, num_probes: int
) -> float:
    """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none."""
    exact_hits = search(index, queries, k, index.lists, significance=0).select(
        _PAIR_KEY
    )
    joined = exact_hits.join(search(index, queries, k, num_probes), _PAIR_KEY, "left")
    recall = joined.agg(F.avg(F.isnotnull("rank").cast("int"))).first()[0]
    return 1.0 if recall is None else recall


def _scan_lists(
    index: IvfIndex, queries: DataFrame, skip_probes: int, k: int, significance: float
) -> DataFrame:
    """Route query packets to the cells they probe, and scan each cell once per packet."""
    metadata_bc = index.layout

    def route_queries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _QUERIES_PER_PACKET):
            yield from _build_query_packets(
                batch[start : start + _QUERIES_PER_PACKET],
                metadata_bc.value,
                skip_probes,
            )

    def scan_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rotation = metadata_bc.value.rotation
        thresholds = scan.compute_pruning_thresholds(
            rotation.shape[1] // scan.BLOCK_DIMENSIONS, significance
        )
        for row in zip(*batch.columns):
            yield from _scan_cell(
                *(value.as_buffer() for value in row), rotation, thresholds, k
            )

    packets = map_batches(queries, route_queries, "list int, cell int, packet binary")
    joined = packets.join(index.cells, ["list", "cell"]).select(
        "packet", "ids", "blocks", "originals"
    )
    return map_batches(
        joined, scan_cells, "query_id long, vec_id long, score double, probe long"
    )


def _packet_dtype(dimensions: int) -> np.dtype:
    vector_field = ("vector", "f8", (dimensions,))
    return np.dtype([("id", "i8"), ("probe", "i8"), ("bound", "f8"), vector_field])


def _build_query_packets(
    batch: pa.RecordBatch, metadata: _IndexMetadata, skip_probes: int
) -> Iterator[pa.RecordBatch]:
    queries = np.zeros(len(batch), _packet_dtype(len(metadata.rotation)))
    queries["id"], queries["bound"] = batch["query_id"], batch["bound"]
    queries["vector"] = _to_scaled_matrix(batch["embedding"], len(metadata.rotation))
    probe_ranks = (-queries["vector"] @ metadata.centroids.T).argsort(
        kind="stable"
    ).argsort() + 1
    is_probed = (probe_ranks > skip_probes) & (
        probe_ranks <= batch["probes"].to_numpy()[:, None]
    )
    for list_id in np.flatnonzero(
        is_probed.any(axis=0) & (metadata.cells_per_list > 0)
    ):
        queries["probe"] = probe_ranks[:, list_id]
        packet = pa.array([queries[is_probed[:, list_id]].tobytes()])
        for cell in range(metadata.cells_per_list[list_id]):
            join_key = {"list": np.int32([list_id]), "cell": np.int32([cell])}
            yield pa.record_batch(join_key | {"packet": packet})


def _scan_cell(
    packet: pa.Buffer,
    ids: pa.Buffer,
    blocks: pa.Buffer,
    originals: pa.Buffer,
    rotation: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    all_queries = np.frombuffer(packet, _packet_dtype(len(rotation)))
    row_ids = np.frombuffer(ids, "i8")
    row_blocks = (
        np.frombuffer(blocks, np.float32)
        .reshape(len(thresholds), len(row_ids), -1)
        .copy()
    )
    vectors = np.frombuffer(originals).reshape(len(row_ids), -1)
    batch_size = max(_MAX_PAIR_ELEMENTS // vectors.size, 1)
    for start in range(0, len(all_queries), batch_size):
        queries = all_queries[start : start + batch_size].copy()
        radius = np.where(queries["bound"] > -1, 2 - 2 * queries["bound"], np.inf)
        query_blocks = scan.to_column_blocks(queries["vector"], rotation)
        query, row, distance = scan.find_candidate_pairs(
            query_blocks, row_blocks, radius, thresholds
        )
        not_self = queries["id"][query] != row_ids[row]
        candidates = np.flatnonzero(not_self)[
            scan.is_top_k_candidate(query[not_self], distance[not_self], k)
        ]
        query, row = query[candidates], row[candidates]
        scored = scan.Hits(
            query,
            row,
            scan.compute_cosine_similarities(queries["vector"][query], vectors[row]),
        )
        hits = scan.select_top_k_hits(scored, row_ids, k)
        yield pa.record_batch(
            {
                "query_id": queries["id"][hits.query],
                "vec_id": row_ids[hits.row],
                "score": hits.score,
                "probe": queries["probe"][hits.query],
            }
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    low = F.array_min(vector)
    high = F.array_max(vector)
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    is_finite = (low > -math.inf) & (high < math.inf) & ~F.exists(vector, F.isnull)
    return embeddings.filter(
        F.isnotnull("vec_id") & is_finite & ((low != 0) | (high != 0))
    ).select(F.col("vec_id").cast("long"), vector.cast("array<double>"))


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, max_rows: int, seed: int
) -> DataFrame:
    """Return at most ``max_rows`` rows, sampling larger inputs by id hash to about 90% of that."""
    if num_vectors <= max_rows:
        return vectors
    return vectors.filter(
        F.pmod(F.xxhash64("vec_id", F.lit(seed)), num_vectors) < 0.9 * max_rows
    ).limit(max_rows)


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, scaling each row by a power of two.

    The scaling prevents overflow without changing cosine similarities.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"A query has more than the {dimensions} dimensions of the index."
        )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _fit_centroids(
    points: np.ndarray, num_lists: int, seed: int, iterations: int = 8
) -> np.ndarray:
    """Fit centroids with spherical k-means. Centroids of empty clusters are left unchanged."""
    if not len(points):
        return np.ones((1, points.shape[1]))
    centroids = np.random.default_rng(seed).permutation(points)[:num_lists].copy()
    for _ in range(iterations):
        cluster_sums = np.zeros_like(centroids)
        for batch in np.array_split(points, len(points) // 2048 + 1):
            np.add.at(cluster_sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = cluster_sums.any(axis=1)
        centroids[is_nonzero] = scan.unit(cluster_sums[is_nonzero])
    return centroids
