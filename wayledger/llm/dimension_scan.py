"""Inverted list scan that prunes candidates early using partial distances.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (2023). Under a random rotation, the fraction of a squared
distance in the first ``d`` of ``D`` dimensions follows Beta(d/2, (D-d)/2). A candidate is pruned
when its partial distance exceeds the bound given by that distribution's upper quantile.
"""

from typing import NamedTuple

import numpy as np

from wayledger.llm.arrays import is_run_start

BLOCK_DIMENSIONS = 16

# Well above the float32 rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


class Hits(NamedTuple):
    """Pairs of query index and inverted list row index, with their exact cosine similarity."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random distance-preserving matrix that pads vectors to a whole number of blocks."""
    padded_dim = -(-dimensions // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dim, padded_dim))
    )[0][:dimensions]


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return rotated unit vectors as ``[block, row, dimension]``, so each block is contiguous."""
    rotated = (unit(vectors) @ rotation).astype(np.float32)
    return np.ascontiguousarray(
        rotated.reshape(len(vectors), -1, BLOCK_DIMENSIONS).swapaxes(0, 1)
    )


def compute_pruning_thresholds(num_blocks: int, significance: float) -> np.ndarray:
    """Return the pruning threshold after each block, as a fraction of the squared distance.

    A partial distance exceeds its threshold only with probability ``significance``.
    """
    thresholds = np.ones(num_blocks)
    grid = np.linspace(0, 1, 4097)[1:-1]
    for num_scanned in range(1, num_blocks) if significance else ():
        a = num_scanned * BLOCK_DIMENSIONS / 2
        b = (num_blocks - num_scanned) * BLOCK_DIMENSIONS / 2
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds[num_scanned - 1] = grid[
            np.searchsorted(cumulative_mass, cumulative_mass[-1] * (1 - significance))
        ]
    return thresholds


def find_candidate_pairs(
    queries: np.ndarray, rows: np.ndarray, radius: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and squared distance of pairs not pruned at any block."""
    query_sq_norms, row_sq_norms = (
        np.square(blocks[0]).sum(axis=1) for blocks in (queries, rows)
    )
    partial_distance = (
        query_sq_norms[:, None] + row_sq_norms - 2 * queries[0] @ rows[0].T
    )
    query_idx, row_idx = np.nonzero(
        partial_distance <= (radius * thresholds[0] + _ROUNDING_TOLERANCE)[:, None]
    )
    distance = partial_distance[query_idx, row_idx]
    for block in range(1, len(thresholds)):
        diff = queries[block].take(query_idx, axis=0) - rows[block].take(
            row_idx, axis=0
        )
        distance += np.einsum("ij,ij->i", diff, diff)
        is_candidate = (
            distance <= radius[query_idx] * thresholds[block] + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        distance = distance[is_candidate]
    return query_idx, row_idx, distance


def is_top_k_candidate(
    query_idx: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Flag pairs that may be among their query's ``k`` nearest, allowing for rounding error."""
    order = np.lexsort((distance, query_idx))
    kth_nearest = order[_rank_within_groups(query_idx[order]) == k - 1]
    max_distance = np.full(query_idx.max(initial=0) + 1, np.inf)
    max_distance[query_idx[kth_nearest]] = distance[kth_nearest] + _ROUNDING_TOLERANCE
    return distance <= max_distance[query_idx]


def compute_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity, summing in a fixed order so equal vectors tie exactly."""
    norms = np.sqrt(np.square(left).sum(axis=1)) * np.sqrt(np.square(right).sum(axis=1))
    return (left * right).sum(axis=1) / norms


def select_top_k_hits(hits: Hits, row_ids: np.ndarray, k: int) -> Hits:
    """Return the ``k`` highest-scoring hits per query, breaking ties by the smaller row id."""
    order = np.lexsort((row_ids[hits.row], -hits.score, hits.query))
    top_k_idx = order[_rank_within_groups(hits.query[order]) < k]
    return Hits(*(column[top_k_idx] for column in hits))


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    position = np.arange(len(groups))
    return position - np.maximum.accumulate(np.where(is_run_start(groups), position, 0))
