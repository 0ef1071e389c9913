"""Test the toxicity classifier on held-out labels. Words prefixed "grax" are synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, frame, generate_text
from tests.support import collect_dicts
from wayledger.llm import queries
from wayledger.llm.boosting import fit_classifier
from wayledger.llm.toxicity import fit_toxicity
from wayledger.llm.toxicity_features import FEATURES, Lexicon, extract_features


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 80).split()
    for position in random.Random(seed).sample(range(80), 4):
        words[position] = "grax" + generate_text((seed, position), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 80),
            int(n % 8 == 0),
        )
        for n in range(400)
    ]
    rows += [
        (1_000 + n, replace_random_words(generate_toxic_text(0) + " harmless", n, 1), 1)
        for n in range(150)
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (1, None),
        (5_000, 1),
    ]
    return fit_toxicity(
        frame(spark, [row[:2] for row in rows]), frame(spark, labels, "labels")
    )


def test_accuracy_and_precision_on_held_out_documents(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in label_by_id
    ]
    predicted, actual = np.array(
        [(row["predicted"], label_by_id[row["doc_id"]]) for row in eval_rows]
    ).T
    assert (predicted == actual).mean() >= 0.94 and actual[predicted == 1].mean() >= 0.9


def test_drops_unseen_obfuscated_and_long_toxic_documents(spark, model):
    toxic = [
        generate_toxic_text(9_001),
        generate_toxic_text(9_002).replace("grax", "GR4X"),
        generate_text(0, 9_000) + generate_toxic_text(9),
    ]
    clean = [*EDGE_CASE_TEXTS, generate_text(9_003, 80), "harmless " * 5]
    docs = frame(
        spark, [(None, text) for text in toxic] + [(7, text) for text in clean]
    )
    filtered = model.drop_toxic(docs, 0.7)
    assert filtered.columns == docs.columns
    assert sorted(map(str, (row["text"] for row in collect_dicts(filtered)))) == sorted(
        map(str, clean)
    )


def test_toxic_near_duplicates_do_not_bias_lexicon(model):
    terms = model.lexicon.terms.to_pylist()
    assert "grax" in terms and "harmless" not in terms


def test_extracts_expected_feature_values():
    lexicon = Lexicon(pa.array(["grax"]), np.array([0.9]))
    texts = pa.array(["YOU are gr4xen, friend!", "", "graxel"])
    first, empty, last = (
        dict(zip(FEATURES, row)) for row in extract_features(texts, lexicon)
    )
    expected = {
        "density_0.85_in_64": 1 / 64,
        "second_person_rate": 1 / 4,
        "second_person_proximity": 1 / 2,
        "capital_rate": 3 / 23,
        "punctuation_rate": 2 / 23,
        "obfuscation_rate": 1 / 4,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert not any(empty.values()) and last["second_person_proximity"] == 0


def test_single_class_labels_produce_constant_score(spark):
    docs = frame(spark, [(n, generate_text(n, 20)) for n in range(9)])
    scored = fit_toxicity(
        docs, frame(spark, [(n, 0) for n in range(9)], "labels")
    ).score(docs)
    (score,) = {row["score"] for row in collect_dicts(scored)}
    assert score < 0.05


def test_boosted_scores_are_calibrated_on_held_out_data():
    rng = np.random.default_rng(0)
    features = rng.random((40_000, 4))
    true_probs = np.where(
        (features[:, 0] > 0.6) & (features[:, 1] > 0.3), 0.9, 0.3 * features[:, 2]
    )
    labels = (rng.random(len(features)) < true_probs).astype(int)
    classifier = fit_classifier(
        features[:20_000], labels[:20_000], np.arange(20_000) % 5, trees=40
    )
    assert (
        np.abs(classifier.probabilities(features[20_000:]) - true_probs[20_000:]).mean()
        < 0.03
    )
    assert (np.diff(classifier.frequencies) >= 0).all()


@pytest.mark.parametrize(
    ("corpus", "rows"), [("odd_corpus", len(EDGE_CASE_TEXTS)), ("empty_corpus", 0)]
)
def test_scoring_handles_edge_case_and_empty_corpora(spark, request, corpus, rows):
    result = queries.toxicity_scores(spark, request.getfixturevalue(corpus))
    assert result.filter("score BETWEEN 0 AND 1").count() == rows
