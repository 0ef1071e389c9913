"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The density features use a lexicon of word stems learned from the labels, so they work in any
language that the labels cover. To prevent target leakage, each training document's features are
computed with an out-of-fold lexicon.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayledger.llm import probminhash
from wayledger.llm.arrays import (
    lengths_to_offsets,
    to_list_column,
    get_parent_indices,
    concat_ranges,
)
from wayledger.llm.boosting import CalibratedClassifier, fit_classifier
from wayledger.llm.frames import sanitize_text, working_tables
from wayledger.llm.tasks import map_texts, make_text_udf
from wayledger.llm.toxicity_features import (
    FEATURES,
    SEED_INSULTS,
    STRENGTH_TIERS,
    WORD_END,
    Lexicon,
    extract_features,
    extract_terms,
)
from wayledger.llm.words import split_words
from wayledger.operators.sizing import repartition_if_small

NUM_FOLDS = 5
MAX_TERMS = 100_000

_MENTIONS_PER_DOCUMENT = 3
_SEED_MENTIONS = 40
_CLEAN_PER_TOXIC = 9
_WILSON_Z = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: CalibratedClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``score``, nesting its columns in ``row`` to avoid name collisions.

        The score is the probability of toxicity, computed from the full text only. Null text is
        scored as an empty string, and duplicate rows are preserved.
        """
        score_udf = make_text_udf(docs.sparkSession, self._probabilities, "double")
        scores = score_udf(sanitize_text()).alias("score")
        return repartition_if_small(docs, "doc_id").select(
            F.struct("*").alias("row"), scores
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return self.score(docs).filter(F.col("score") < threshold).select("row.*")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.probabilities(extract_features(texts, self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000, trees: int = 40
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` label is 0 or 1.

    Documents are sampled by id hash. Null labels are ignored, and conflicting labels resolve to
    toxic. Near-duplicates are removed, as repetition would make all their words look like insults.
    A single-class training set always predicts that class; an empty one always scores 0.5.
    """
    with working_tables() as materialize:
        sample = materialize(_sample_labelled_docs(docs, labels, max_examples))
        examples = materialize(_deduplicate_examples(sample))
        return _fit_model(
            examples.withColumn("fold", F.pmod(F.hash("doc_id"), NUM_FOLDS)), trees
        )


def _fit_model(examples: DataFrame, trees: int) -> ToxicityModel:
    class_counts = np.zeros((2, NUM_FOLDS))
    for label, fold, count in examples.groupBy("label", "fold").count().collect():
        class_counts[label, fold] = count
    terms, mentions = _count_mentions(examples)
    lexicon = _build_lexicon(terms, mentions.sum(axis=2), class_counts.sum(axis=1))
    train_masks = ~np.eye(NUM_FOLDS, dtype=bool)
    oof_lexicons = [
        _build_lexicon(terms, mentions @ m, class_counts @ m) for m in train_masks
    ]

    table = _featurize_examples(examples, oof_lexicons).toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    classifier = fit_classifier(
        features, table["label"].to_numpy(), table["fold"].to_numpy(), trees
    )
    return ToxicityModel(lexicon, classifier)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduplicated.select(F.col("doc_id").cast("long"), sanitize_text(), "label")


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep examples that have the lowest id for their label in all their MinHash LSH buckets."""

    def assign_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        signatures = probminhash.compute_signatures(
            probminhash.shingle(batch["text"], 5), 48
        )
        keys = probminhash.compute_band_keys(signatures, 16)
        yield batch.select(["doc_id", "label"]).append_column(
            "buckets", to_list_column(keys)
        )

    partitioned = repartition_if_small(sample, "doc_id")
    bucketed = map_texts(
        partitioned, assign_buckets, "doc_id long, label int, buckets array<long>"
    )
    duplicates = (
        bucketed.select("doc_id", "label", F.explode("buckets").alias("bucket"))
        .withColumn(
            "least", F.min("doc_id").over(Window.partitionBy("label", "bucket"))
        )
        .filter("doc_id > least")
    )
    return sample.join(
        F.broadcast(duplicates.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def _count_mentions(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return candidate toxic terms and their mention counts, indexed by ``[term, label, fold]``."""
    count_cols = [f"cell_{i}" for i in range(2 * NUM_FOLDS)]

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"])
        terms, word_indices = extract_terms(words.vocabulary)
        terms = terms.dictionary_encode()
        by_word = terms.indices.to_numpy()[np.argsort(word_indices)]
        n_terms = np.bincount(word_indices, minlength=len(words.vocabulary))
        term_ids = by_word[
            concat_ranges(lengths_to_offsets(n_terms)[words.ids], n_terms[words.ids])
        ]
        doc_indices = np.repeat(get_parent_indices(words.bounds), n_terms[words.ids])
        pairs, freqs = np.unique(doc_indices << 32 | term_ids, return_counts=True)
        col_idx = (batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy())[
            pairs >> 32
        ]
        counts = np.zeros((len(count_cols), len(terms.dictionary)), np.int64)
        np.add.at(
            counts,
            (col_idx, pairs & 0xFFFFFFFF),
            np.minimum(freqs, _MENTIONS_PER_DOCUMENT),
        )
        yield pa.record_batch([terms.dictionary, *counts], ["term", *count_cols])

    schema = ", ".join(["term string", *(f"{col} long" for col in count_cols)])
    clean, toxic = (
        F.expr(" + ".join(cols))
        for cols in (count_cols[:NUM_FOLDS], count_cols[NUM_FOLDS:])
    )
    is_seed = F.col("term").isin(_seed_terms().to_pylist())
    table = (
        map_texts(repartition_if_small(examples, "doc_id"), count_batch, schema)
        .groupBy("term")
        .agg(*(F.sum(col).alias(col) for col in count_cols))
        .filter(is_seed | (toxic > _MENTIONS_PER_DOCUMENT))
        .orderBy(
            is_seed.desc(), (toxic / (toxic + clean + _WILSON_Z**2)).desc(), "term"
        )
        .limit(MAX_TERMS)
        .toArrow()
    )
    terms = pc.unique(pa.concat_arrays([*table["term"].chunks, _seed_terms()]))
    mentions = np.zeros((len(terms), len(count_cols)))
    mentions[: len(table)] = np.column_stack(
        [table[col].to_numpy() for col in count_cols]
    )
    return terms, mentions.reshape(-1, 2, NUM_FOLDS)


def _seed_terms() -> pa.Array:
    return pa.array([insult + WORD_END for insult in SEED_INSULTS])


def _build_lexicon(
    terms: pa.Array, mentions: np.ndarray, class_counts: np.ndarray
) -> Lexicon:
    """Build a lexicon, scoring each term by the Wilson lower bound on its share of toxic mentions.

    Mentions are reweighted as if one example in ten were toxic, so strengths are comparable
    regardless of class balance.
    """
    is_seed = pc.is_in(terms, _seed_terms()).to_numpy(zero_copy_only=False)
    toxic = mentions[:, 1] + _SEED_MENTIONS * is_seed
    clean = (
        mentions[:, 0]
        * _CLEAN_PER_TOXIC
        * max(class_counts[1], 1)
        / max(class_counts[0], 1)
    )
    total = np.maximum(toxic + clean, 1)
    margin = _WILSON_Z * np.sqrt(toxic * clean / total + _WILSON_Z**2 / 4)
    strengths = (toxic + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)
    meets_threshold = strengths >= STRENGTH_TIERS[0]
    return Lexicon(terms.filter(meets_threshold), strengths[meets_threshold])


def _featurize_examples(examples: DataFrame, oof_lexicons: list[Lexicon]) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for fold in pc.unique(batch["fold"]).to_pylist():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = to_list_column(
                extract_features(fold_batch["text"], oof_lexicons[fold])
            )
            yield fold_batch.drop_columns("text").append_column("features", features)

    schema = "doc_id long, label int, fold int, features array<double>"
    return map_texts(repartition_if_small(examples, "doc_id"), featurize_batch, schema)
