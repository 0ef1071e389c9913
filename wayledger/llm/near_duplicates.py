"""Near-duplicate clustering with ProbMinHash, LSH, exact verification and connected components.

1. Documents with identical weighted shingles are deduplicated: each is linked to the one with the
   minimum id, and only that one is processed further.
2. Documents that share a band key are candidates. All buckets with the same minimum id, their
   leader, form one *candidate group*, so duplicates are compared a few times, not once per band.
3. Each candidate group is split into tiles of bounded size, and each tile is verified with the
   leader. This resolves all but the largest groups, and nearly all of a large set of duplicates.
4. In large groups, documents outside the main cluster are compared across tiles, skipping pairs
   with too much unique text to reach the threshold. Bucket sizes are never capped.

Tasks return a spanning forest of the verified edges, never a list of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm import probminhash
from wayledger.llm.arrays import to_list_column, get_parent_indices
from wayledger.llm.frames import (
    write_checkpoint,
    filter_by_ids,
    select_id_and_text,
    join_ids,
    working_tables,
)
from wayledger.llm.tasks import map_groups, map_texts
from wayledger.operators.components import connected_components

_SIGNATURE_BATCH_SIZE = 512
_DOCUMENTS_PER_TILE = (200, 4)
_ORIGINALITY_LEVELS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    The default bands miss a pair at the threshold with probability 0.00006, and almost never miss
    one at 0.9. ``tile_shingles`` bounds per-task memory and has no effect on the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = 200_000


def find_duplicate_clusters(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (its cluster's minimum id) and ``rows`` count.

    Texts match if the probability Jaccard similarity of their frequency-weighted shingles reaches
    the threshold. Case and whitespace are ignored; null, empty and blank texts are duplicates of
    each other. Rows that share an id are one document, linked to every match of any of its texts.
    Rows with a null id are excluded. Other columns are ignored.
    """
    texts = select_id_and_text(docs.filter(F.isnotnull("doc_id")))
    with working_tables() as materialize:
        signatures = materialize(_compute_signatures(texts, resemblance))
        with_leader = materialize(
            join_ids(
                signatures, materialize(_min_id_per_key(signatures, "digest")), "digest"
            )
        )
        is_duplicate = F.expr("doc_id > leader").eqNullSafe(True)
        band_keys = with_leader.filter(~is_duplicate).selectExpr(
            "doc_id", "load", "explode(buckets) AS bucket"
        )
        bucket_members = join_ids(
            band_keys,
            materialize(_min_id_per_key(band_keys, "bucket")),
            "bucket",
            "inner",
        )
        members = materialize(
            bucket_members.select("leader", "doc_id", "load").distinct()
        )

        candidates = materialize(filter_by_ids(texts, members))
        tiled = _with_tiles(members, resemblance)
        intra_tile_edges = _verify(
            _assign_tiles_with_leader(tiled), candidates, resemblance
        )
        duplicate_edges = with_leader.filter(is_duplicate).select("doc_id", "leader")
        roots = connected_components(
            materialize(intra_tile_edges.union(duplicate_edges))
        )

        if not (large_groups := tiled.filter("tiles > 1").drop("tiles")).isEmpty():
            tile_pairs = _assign_tile_pairs(
                large_groups, roots, candidates, resemblance
            )
            cross_tile_edges = _verify(tile_pairs, candidates, resemblance)
            roots = connected_components(materialize(cross_tile_edges.union(roots)))

        row_counts = signatures.groupBy("doc_id").agg(F.count("*").alias("rows"))
        return write_checkpoint(
            _with_cluster_id(row_counts, roots).select("doc_id", "class_id", "rows")
        )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, breaking ties by minimum text.

    All columns are preserved. Rows with a null id are always kept.
    """
    clusters = find_duplicate_clusters(docs, resemblance)
    duplicates = clusters.filter("doc_id != class_id OR rows > 1")
    unique_docs = filter_by_ids(docs, duplicates, "left_anti")
    if (repeated_ids := duplicates.filter("doc_id = class_id")).isEmpty():
        return unique_docs
    min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids)
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle digest, LSH band keys and ``load``.

    ``load`` is the shingle count, clipped so a tile holds neither too few nor too many documents.
    """
    load_limits = [
        resemblance.tile_shingles // num_docs for num_docs in _DOCUMENTS_PER_TILE
    ]

    def hash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
            sub_batch = batch[start : start + _SIGNATURE_BATCH_SIZE]
            shingles = probminhash.shingle(sub_batch["text"], resemblance.shingle_words)
            signatures = probminhash.compute_signatures(
                shingles, resemblance.bands * resemblance.band_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "digest": shingles.digests(),
                    "load": np.clip(np.diff(shingles.bounds), *load_limits),
                    "buckets": to_list_column(
                        probminhash.compute_band_keys(signatures, resemblance.bands)
                    ),
                }
            )

    return map_texts(
        texts, hash_batch, "doc_id long, digest binary, load long, buckets array<long>"
    )


def _min_id_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the minimum id, as ``leader``, for each key shared by multiple ids."""
    min_max_ids = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    return rows.groupBy(key).agg(*min_max_ids).filter("leader < last").drop("last")


def _with_cluster_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _with_tiles(members: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    num_tiles = (
        F.ceil(F.sum("load") / resemblance.tile_shingles).cast("int").alias("tiles")
    )
    multi_tile_groups = write_checkpoint(
        members.groupBy("leader").agg(num_tiles).filter("tiles > 1")
    )
    return join_ids(members, multi_tile_groups, "leader").fillna({"tiles": 1})


def _assign_tiles_with_leader(tiled: DataFrame) -> DataFrame:
    """Assign each member to one tile of its candidate group, and the leader to every tile."""
    tiles_expr = (
        "if(doc_id = leader, sequence(0, tiles - 1), array(pmod(hash(doc_id), tiles)))"
    )
    return tiled.selectExpr(
        "leader",
        "doc_id",
        "doc_id AS class_id",
        f"transform({tiles_expr}, tile -> struct(tile AS low, tile AS high)) AS seats",
    )


def _assign_tile_pairs(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Assign tile pairs so members outside the main cluster are compared with all possible matches.

    Those members fill the first tiles and the main cluster fills the rest, both ordered by
    originality level. A member is paired only with tiles whose level, added to its own, still
    allows a match, and two main-cluster tiles are never paired. This keeps the cost linear for a
    group of duplicates, and for many templated documents that are too dissimilar to match.
    """
    levels = _compute_originality_levels(filter_by_ids(texts, members), resemblance)
    with_level = members.join(levels, "doc_id", "left").fillna({"level": 0})
    clustered = write_checkpoint(
        _with_cluster_id(with_level.filter(F.col("level") < _ORIGINALITY_LEVELS), roots)
    )
    with_layout = join_ids(
        clustered, write_checkpoint(_build_tile_layouts(clustered)), "leader", "inner"
    )
    tile_size = resemblance.tile_shingles

    def tile_count_expr(loads_col: str, level: object) -> str:
        return f"int(({loads_col}[{level}] + {tile_size - 1}) div {tile_size})"

    def hashed_tile_expr(loads_col: str) -> str:
        offset = f"{loads_col}[level] + pmod(xxhash64(doc_id), {loads_col}[level + 1] - {loads_col}[level])"
        return f"int(({offset}) div {tile_size})"

    def candidate_tiles_expr(loads_col: str, first_tile: object) -> str:
        num_tiles = tile_count_expr(loads_col, f"{_ORIGINALITY_LEVELS} - level")
        return (
            f"slice(sequence({first_tile}, {first_tile} + {num_tiles}), 1, {num_tiles})"
        )

    first_main_tile = tile_count_expr("stray_loads", _ORIGINALITY_LEVELS)
    return with_layout.selectExpr(
        "*",
        f"if(class_id = main, {first_main_tile} + {hashed_tile_expr('main_loads')},"
        f" {hashed_tile_expr('stray_loads')}) AS own",
        f"{candidate_tiles_expr('stray_loads', 0)}"
        f" || if(class_id = main, array(), {candidate_tiles_expr('main_loads', first_main_tile)}) AS met",
    ).selectExpr(
        "leader",
        "doc_id",
        "class_id",
        "transform(met, tile -> struct(least(tile, own) low, greatest(tile, own) high)) AS seats",
    )


def _build_tile_layouts(clustered: DataFrame) -> DataFrame:
    """Return the ``main`` cluster and cumulative loads of each multi-cluster candidate group.

    ``main_loads`` holds the main cluster's total load below each level, and ``stray_loads`` holds
    the same for all other clusters combined.
    """
    cumulative_loads = {
        f"below_{level}": F.sum(
            F.when(F.col("level") < level, F.col("load")).otherwise(0)
        )
        for level in range(_ORIGINALITY_LEVELS + 1)
    }
    clusters = clustered.groupBy("leader", "class_id").agg(
        *(c.alias(n) for n, c in cumulative_loads.items())
    )
    by_load = F.struct(f"below_{_ORIGINALITY_LEVELS}", "class_id")
    return (
        clusters.groupBy("leader")
        .agg(
            F.max_by("class_id", by_load).alias("main"),
            F.max_by(F.array(*cumulative_loads), by_load).alias("main_loads"),
            F.array(*map(F.sum, cumulative_loads)).alias("loads"),
        )
        .filter("loads != main_loads")
        .selectExpr(
            "* EXCEPT (loads)",
            "zip_with(loads, main_loads, (a, b) -> a - b) stray_loads",
        )
    )


def _compute_originality_levels(
    texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compute an originality ``level`` per document, used to prune comparisons.

    Two documents can match only if their levels sum to less than ``_ORIGINALITY_LEVELS``.

    If ``e`` is the ratio of a text's unique to shared shingle weight, the similarity of two texts
    is at most ``1 / (1 + e + e')``, so the threshold limits ``e + e'``. The level is ``e`` as a
    fraction of that limit, scaled and rounded down. Documents missing from the result have level 0.
    """

    def explode_shingle_weights(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles = probminhash.shingle(batch["text"], resemblance.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(get_parent_indices(shingles.bounds)),
                "shingle": shingles.keys.view(np.int64),
                "weight": shingles.probabilities(),
            }
        )

    unique_weight = F.col("own")
    threshold = resemblance.threshold
    limit_fraction = (
        unique_weight
        * threshold
        / F.greatest((1 - unique_weight) * (1 - threshold), F.lit(1e-12))
    )
    level = F.greatest(
        F.floor(F.least(limit_fraction, F.lit(2)) * _ORIGINALITY_LEVELS - 1e-4),
        F.lit(0),
    )
    return (
        map_texts(
            texts, explode_shingle_weights, "doc_id long, shingle long, weight double"
        )
        .groupBy("shingle")
        .agg(
            *map(
                F.expr,
                ["count(*) AS texts", "min(doc_id) AS doc_id", "min(weight) AS weight"],
            )
        )
        .filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("own"))
        .join(texts.groupBy("doc_id").count().filter("count = 1"), "doc_id")
        .select("doc_id", level.cast("int").alias("level"))
    )


def _verify(
    seated: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compare documents assigned to the same tile pair and return edges between matching clusters."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        shingles = probminhash.shingle(rows["text"], resemblance.shingle_words)
        cluster_ids = rows["class_id"].to_numpy()
        merged_ids = _merge_clusters(shingles, cluster_ids, resemblance.threshold)
        nodes, first_indices = np.unique(cluster_ids, return_index=True)
        changed = merged_ids[first_indices] != nodes
        yield pa.record_batch(
            {"node": nodes[changed], "parent": merged_ids[first_indices][changed]}
        )

    tile_rows = seated.join(texts, "doc_id").select(
        "leader", "class_id", "text", F.inline("seats")
    )
    return map_groups(
        tile_rows, ["leader", "low", "high"], find_edges, "node long, parent long"
    )


def _merge_clusters(
    shingles: probminhash.Shingles, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of matching texts and return the updated cluster ids.

    Pairs are skipped if they are already connected or their upper bound is below the threshold.
    """
    cluster_ids = cluster_ids.copy()
    is_candidate = np.triu(
        probminhash.similarity_upper_bounds(shingles) >= threshold - 1e-3, 1
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            low, high = sorted(cluster_ids[[i, j]])
            if (
                low != high
                and probminhash.similarity(shingles, i, j) >= threshold - 1e-9
            ):
                cluster_ids[cluster_ids == high] = low
    return cluster_ids
