"""Test the Bloom filter language model against SQL and dict-based reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_text, stated, read_texts
from tests.support import assert_rows, collect_dicts, get_final_plan, collect_tuples
from wayledger.llm import count_tables, queries
from wayledger.llm.arrays import lengths_to_offsets, mix64
from wayledger.llm.count_tables import (
    KEY_COUNT_DTYPE,
    LogFrequencyFilter,
    count_keys,
    merge_counts,
)
from wayledger.llm.language_model import fit_language_model, score_documents


def test_unigram_scores_match_reference_sql(spark, any_corpus):
    held_out = [
        doc_id
        for doc_id in read_texts(any_corpus)
        if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    ids = pa.table({"doc_id": pa.array(held_out, pa.int64())})
    result = queries.language_scores(spark, any_corpus)
    assert_rows(
        result.drop("score"), stated(any_corpus, "unigram_scores", held_out_ids=ids)
    )
    assert all(-math.inf < row["score"] <= 0 for row in collect_dicts(result))


def test_filter_never_underestimates_and_rarely_overestimates():
    records = np.zeros(50_000, KEY_COUNT_DTYPE)
    records["key"] = mix64(np.arange(1, 50_001, dtype=np.uint64))
    records["count"] = np.random.default_rng(0).zipf(2, 50_000)
    cells = LogFrequencyFilter.build(records, 10)
    bloom_filter = LogFrequencyFilter(cells, lengths_to_offsets([len(cells)]))
    quantized = 1.5 * 2 ** np.floor(np.log2(records["count"])) - 0.5
    estimates = bloom_filter.counts(records["key"])
    assert (estimates >= quantized).all() and (estimates > quantized).mean() < 0.03
    assert (bloom_filter.counts(mix64(records["key"])) > 0).mean() < 0.03


def test_merges_partial_counts_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(count_tables, "_MERGE_RECORDS", 20)
    keys = np.random.default_rng(0).integers(0, 40, (30, 25)).astype(np.uint64)
    assert dict(merge_counts(map(count_keys, keys)).tolist()) == Counter(
        keys.ravel().tolist()
    )


def test_scores_match_quantized_bigram_model(spark):
    training = [generate_text(n % 25, 30) for n in range(60)]
    sequences = [[None, *text.split(), None] for text in training]
    unigrams = Counter(word for sequence in sequences for word in sequence[1:])
    bigrams = Counter(
        pair for sequence in sequences for pair in zip(sequence, sequence[1:])
    )
    interpolation_weight = min(
        1 - list(bigrams.values()).count(1) / bigrams.total(), 0.95
    )

    def log_probability(context: str | None, word: str | None) -> float:
        quantized = (
            bigrams[context, word]
            and 1.5 * 2 ** (bigrams[context, word].bit_length() - 1) - 0.5
        )
        count = min(quantized, unigrams[context], unigrams[word])
        weight = interpolation_weight / (unigrams[context] + 1)
        unigram_prob = (unigrams[word] + 1) / (unigrams.total() + len(unigrams) + 1)
        return math.log10(
            weight * count + (1 - weight * unigrams[context]) * unigram_prob
        )

    texts = [
        training[0],
        " ".join(sorted(training[0].split())),
        generate_text(99, 30),
        "",
    ]
    expected = [
        (n, sum(map(log_probability, [None, *text.split()], [*text.split(), None])))
        for n, text in enumerate(texts)
    ]
    model = fit_language_model(frame(spark, enumerate(training)), bits_per_entry=4_000)
    scored = score_documents(model, frame(spark, enumerate(texts)))
    assert_rows(scored.select("doc_id", "score"), expected)
    assert expected[0][1] > expected[1][1]


@pytest.mark.parametrize("training", [[], ["word"], EDGE_CASE_TEXTS])
def test_shuffle_scoring_matches_broadcast_scoring(spark, training):
    model = fit_language_model(frame(spark, enumerate(training)), order=3)
    docs = frame(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(7, 50)), (3, "word")]
    )
    shuffle_scores = score_documents(model, docs, broadcast_bytes=-1)
    assert "FlatMapGroups" in get_final_plan(shuffle_scores)
    assert_rows(shuffle_scores, collect_tuples(score_documents(model, docs)))
