"""Test near-duplicate detection against brute-force pairwise similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import replace_random_words, frame, generate_text, read_texts
from tests.support import assert_rows
from wayledger.llm import near_duplicates, probminhash, queries
from wayledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)


def weighted_shingles(text: str, width: int = 5) -> Counter:
    words = re.findall(r"[^ \t-\r]+", text.lower())
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        is_candidate = clusters[a] != clusters[b] and not shingles[a].keys().isdisjoint(
            shingles[b].keys()
        )
        if (
            is_candidate
            and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return clusters


def test_signatures_and_upper_bounds_are_consistent_with_exact_similarity():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(12)]
    shingles = probminhash.shingle(pa.array(texts), 1)
    signatures = probminhash.compute_signatures(shingles, 4_096)
    upper_bounds = probminhash.similarity_upper_bounds(shingles)
    for a, b in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            weighted_shingles(texts[a], 1), weighted_shingles(texts[b], 1)
        )
        assert probminhash.similarity(shingles, a, b) == pytest.approx(exact)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.04)
        assert upper_bounds[a, b] >= exact - 1e-5


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(n, 10**n) for n in range(4)])
    batched = probminhash.compute_signatures(probminhash.shingle(texts, 5), 192)
    for n, signature in enumerate(batched):
        unbatched = probminhash.compute_signatures(
            probminhash.shingle(texts[n : n + 1], 5), 192
        )
        assert (unbatched[0] == signature).all()


def test_clusters_match_brute_force(spark, any_corpus):
    expected = brute_force_clusters(read_texts(any_corpus))
    result = queries.near_duplicate_classes(spark, any_corpus)
    assert_rows(
        result, [(doc_id, root, doc_id == root) for doc_id, root in expected.items()]
    )


@pytest.mark.parametrize("tile_shingles", [1_500, 200_000])
def test_finds_all_duplicates_in_large_mixed_groups(spark, tile_shingles):
    base = generate_text("base", 150)
    texts = [replace_random_words(base, n, n % 7) for n in range(70)]
    texts += [
        replace_random_words(text, f"again{n}", 1) for n, text in enumerate(texts[::3])
    ]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(n, 40)}" for n in range(50)
    ]
    texts += [generate_text("edge", num_words) for num_words in (84, 104, 130)]
    texts = dict(enumerate(random.Random(1).sample(texts, len(texts))))
    config = SimilarityConfig(tile_shingles=tile_shingles)
    result = find_duplicate_clusters(frame(spark, texts.items()), config)
    assert_rows(result.drop("rows"), brute_force_clusters(texts).items())


def test_template_variants_cluster_without_all_pairs_comparison(spark, monkeypatch):
    template = generate_text("template", 100)
    original_verify = near_duplicates._verify
    avg_assignments = []

    def verify_spy(assignments, *args):
        avg_assignments.append(assignments.selectExpr("avg(size(seats))").first()[0])
        return original_verify(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    # Variants have similarity 0.86 to the template (never a bucket leader) and 0.76 to each other.
    texts = dict(
        enumerate(
            [
                *(f"{template} own{n} {generate_text(n, 14)}" for n in range(300)),
                template,
            ]
        )
    )
    result = find_duplicate_clusters(
        frame(spark, texts.items()), SimilarityConfig(tile_shingles=1_500)
    )
    assert_rows(result.drop("rows"), [(doc_id, 0) for doc_id in texts])
    assert len(avg_assignments) == 2 and max(avg_assignments) < 2


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 0, 1).upper()),
        (3, other_text),
        (None, other_text),
    ]
    docs = frame(spark, [*rows, (4, None), (5, " ")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, text), (3, other_text), (None, other_text), (4, None)],
    )
