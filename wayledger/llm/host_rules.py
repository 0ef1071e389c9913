"""Document-level quality rules and host-level rejection based on failure rates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.llm.arrays import (
    is_run_start,
    get_parent_indices,
    mix64,
    is_singleton_run,
    sum_segments,
)
from wayledger.llm.frames import write_checkpoint, select_id_and_text
from wayledger.llm.tasks import map_texts
from wayledger.llm.words import Words, split_words, hash_ngrams
from wayledger.operators.joins import join_dimension

REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document thresholds (word count and percentages) and the maximum host failure rate."""

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbol_pct: int = 25
    max_dup_line_pct: int = 60
    max_host_failure_rate: float = 0.5


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if absent."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def apply_host_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the quality rules to each document, then flag all documents from rejected hosts.

    Returns ``doc_id``, ``host``, the metrics from ``compute_text_metrics``, and

    - ``base_failed``: too short, or too many words in repeated n-grams;
    - ``failed``: ``base_failed``, or too many symbols or duplicate lines;
    - ``host_failure_rate`` and ``host_rejected``, from ``evaluate_hosts``;
    - ``kept``: neither ``failed`` nor from a rejected host.

    A null or empty text has no words and fails. Documents without a host have a null rate and are
    evaluated on their text alone. Duplicate rows are each counted and returned. Other columns are
    ignored, and empty input produces empty output.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_pct * n_words
    )
    failed = (
        base_failed
        | (100 * F.col("n_symbols") > thresholds.max_symbol_pct * n_words)
        | (100 * F.col("n_dup_lines") > thresholds.max_dup_line_pct * F.col("n_lines"))
    )
    metrics_df = compute_text_metrics(
        select_id_and_text(docs, host.cast("string").alias("host"))
    )
    flagged_df = write_checkpoint(
        metrics_df.withColumns({"base_failed": base_failed, "failed": failed})
    )
    host_status_df = evaluate_hosts(flagged_df, thresholds.max_host_failure_rate).drop(
        "documents", "failures"
    )
    return (
        join_dimension(
            flagged_df, host_status_df, "host", spread_by=["doc_id", "word_chars"]
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
    )


def evaluate_hosts(flagged_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected`` per host.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a host is not
    rejected or accepted on the basis of a small sample.
    """
    host_counts_df = write_checkpoint(
        flagged_df.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts_df)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_counts_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > max_failure_rate,
        }
    )


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments.

    Hosts are weighted equally, so a very large one doesn't dominate. Only the variance in excess
    of sampling noise counts as variance between hosts.
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, variance, mean_inverse_count = (moment or 0.0 for moment in moments)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    if excess_variance <= 1e-12:
        return mean, max_strength
    return mean, min(
        max(
            mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1,
            min_strength,
        ),
        max_strength,
    )


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Compute the quality metrics of ``text`` and return them with ``doc_id`` and ``host``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by 5-grams that occur more than once in the text).
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"])
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        symbol_counts = pc.count_substring_regex(batch["text"], SYMBOL_PATTERN).cast(
            pa.int64()
        )
        metrics = [
            words.counts,
            sum_segments(word_lengths[words.ids], words.bounds),
            symbol_counts,
            *_count_lines_and_duplicates(batch["text"]),
            _count_words_in_repeats(words),
        ]
        keys = {"doc_id": batch["doc_id"], "host": batch["host"]}
        yield pa.record_batch(keys | dict(zip(_METRIC_COLUMNS, metrics)))

    schema = ", ".join(
        ["doc_id long, host string", *(f"{name} long" for name in _METRIC_COLUMNS)]
    )
    return map_texts(texts, compute_batch_metrics, schema)


def _count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    doc_idx = get_parent_indices(lines_by_doc.offsets.to_numpy())[has_word]
    distinct_line_doc_idx = np.unique(doc_idx << 32 | line_ids[has_word]) >> 32
    line_counts = np.bincount(doc_idx, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_line_doc_idx, minlength=len(texts)
    )


def _count_words_in_repeats(words: Words) -> np.ndarray:
    doc_idx = get_parent_indices(words.bounds)
    doc_word_hashes = mix64((doc_idx << 32 | words.ids).astype(np.uint64) + 1)
    ngram_hashes = hash_ngrams(doc_word_hashes, REPEAT_NGRAM_SIZE)
    # An n-gram that spans two documents hashes both document indices, so it matches no other.
    order = np.argsort(ngram_hashes)
    repeat_starts = order[~is_singleton_run(is_run_start(ngram_hashes[order]))]
    in_repeat = np.zeros(len(doc_idx), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        in_repeat[repeat_starts + offset] = True
    return sum_segments(in_repeat, words.bounds)
