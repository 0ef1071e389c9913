"""Test adaptive nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import frame, write_corpus
from tests.support import assert_rows, collect_tuples
from wayledger.llm import dimension_scan as scan
from wayledger.llm import neighbours, queries


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int]
) -> list[tuple]:
    arrays = {
        vec_id: np.float32(vector).astype(float) for vec_id, vector in vectors.items()
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in arrays.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: float((unit_vectors[query_id] * v).sum())
            for vec_id, v in unit_vectors.items()
            if vec_id != query_id
        }
        nearest = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return rows


def test_recall_on_generated_vectors(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    embeddings = pq.read_table(f"{sf_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    result = collect_tuples(queries.nearest_neighbours(spark, sf_dir))
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in result}
    hits = [
        (actual[q, vec_id], score)
        for q, _, vec_id, score in expected
        if (q, vec_id) in actual
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(abs(score - exact) < 1e-12 for score, exact in hits)


def test_splits_skewed_lists_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(0).normal(size=(300, 20)).tolist()
    vectors = {
        vec_id: points[0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    embeddings = frame(spark, [*vectors.items(), *[(3, points[0])] * 9], "embeddings")
    index = neighbours.build_index(embeddings, cell_rows=25)
    assert index.layout.value.cells_per_list.max() >= 4
    query_vectors = embeddings.filter("vec_id % 50 = 0")
    exact = neighbours.search(
        index, query_vectors, 5, index.lists, significance=0
    ).drop("probe")
    assert_rows(exact, brute_force_neighbours(vectors, list(range(0, 300, 50))))
    assert neighbours.measure_recall(index, query_vectors, 5, index.lists) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [-2.0]), (-50, [1.0, 1.0]), (None, [1.0, 0.0])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    result = queries.nearest_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert_rows(
        result, brute_force_neighbours({0: [1, 0], 1: [-2, 0], -50: [1, 1]}, [0, -50])
    )


def test_empty_input_returns_no_neighbours(spark, empty_corpus):
    assert queries.nearest_neighbours(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("significance", [0.001, 0.02])
def test_prunes_far_candidates_early_and_rarely_prunes_near_candidates(significance):
    rng = np.random.default_rng(1)
    query = rng.normal(size=(1, 128))
    near = query + 0.3 * rng.normal(size=(2_000, 128))
    far = rng.normal(size=(2_000, 128))
    radius = (
        np.square(scan.unit(near) - scan.unit(query)).sum(axis=1).max(keepdims=True)
    )
    rotation = scan.random_rotation(128, 0)
    thresholds = scan.compute_pruning_thresholds(8, significance)

    def count_unpruned(candidates: np.ndarray, num_blocks: int) -> int:
        column_blocks = (
            scan.to_column_blocks(vectors, rotation) for vectors in (query, candidates)
        )
        return len(
            scan.find_candidate_pairs(*column_blocks, radius, thresholds[:num_blocks])[
                0
            ]
        )

    assert count_unpruned(far, num_blocks=2) < 20
    assert count_unpruned(near, num_blocks=8) >= 2_000 * (1 - 7 * significance)
