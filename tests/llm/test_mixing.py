"""Test source mixing against targets computed by iteratively redistributing the excess budget."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, generate_text, read_texts
from tests.support import collect_dicts, get_final_plan, collect_tuples
from wayledger.llm import queries
from wayledger.llm.mixing import (
    assign_round_robin_weights,
    explode_copies,
    mix_sources,
    word_count,
)


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while remaining_weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            s
            for s, weight in remaining_weights.items()
            if budget_per_weight * weight > 3 * sizes[s]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                budget_per_weight * remaining_weights.pop(source), 3 * sizes[source]
            )
    return targets


def test_each_source_is_within_one_document_of_target(spark, any_corpus):
    rows = collect_dicts(queries.source_mix(spark, any_corpus))
    by_source = defaultdict(list)
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(re.findall(r"[^ \t-\r]+", text))
        for doc_id, text in read_texts(any_corpus).items()
    }
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_skewed_source_sampling_meets_target_regardless_of_partitioning(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id < 6000, 'hot', 'rest') AS source"
    )

    def sample_copy_counts(df, seed: int = 0) -> list[tuple]:
        mixed = mix_sources(df, F.lit(1), assign_round_robin_weights(1, 2), seed=seed)
        return sorted(collect_tuples(mixed.select("row.doc_id", "copies")))

    copy_counts = sample_copy_counts(docs)
    assert sum(count for doc_id, count in copy_counts if doc_id < 6_000) == 3_000
    assert (
        copy_counts
        == sample_copy_counts(docs.repartition(5))
        != sample_copy_counts(docs, seed=1)
    )


def test_mixing_preserves_columns_and_avoids_python_udfs(spark):
    rows = [(1, generate_text(1, 10), None, "a")] * 29 + [
        (None, generate_text(2, 10), None, None)
    ]
    docs = frame(spark, rows)
    mixed = explode_copies(
        mix_sources(docs, word_count(), assign_round_robin_weights(1, 2, 3))
    )
    assert mixed.columns == docs.columns
    assert Counter(row["source"] for row in collect_dicts(mixed)) == {"a": 27, None: 3}
    assert not re.search("Python|Arrow|Pandas", get_final_plan(mixed))
