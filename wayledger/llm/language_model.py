"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Texts are tokenized into ASCII-lowercased words followed by one end token. Tokens and n-grams are
identified by 64-bit fingerprints. Unigrams are counted exactly, longer n-grams go into one filter
per order, and rare n-grams are never pruned.

A model within ``broadcast_bytes`` is broadcast, and scoring is a single pass without a shuffle. A
larger one stays sharded and lookup keys are shuffled to the shards. Both produce the same scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_ragged_bytes,
    mix64,
    sum_segments,
)
from wayledger.llm.count_tables import (
    KEY_COUNT_DTYPE,
    ExactCounts,
    LogFrequencyFilter,
    count_keys,
    merge_counts,
    assign_shards,
)
from wayledger.llm.frames import write_checkpoint, select_id_and_text, count_text_bytes
from wayledger.llm.tasks import (
    PACKET_SCHEMA,
    map_batches,
    map_groups,
    map_texts,
    pack_by_shard,
)
from wayledger.llm.words import hash_strings, split_words
from wayledger.operators.joins import union_all

_BATCH_BYTES = 2 << 20
_MIN_SHARDS = 8
_END_TOKEN_HASH = hash_strings(pa.array(["\n"]))[0]
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramTotals:
    """Total, distinct and singleton n-gram counts for one order."""

    occurrences: int = 0
    distinct: int = 0
    singletons: int = 0

    @property
    def trust(self) -> float:
        """Good-Turing probability that an n-gram in new text is known, clamped to [0.05, 0.95]."""
        return min(max(1 - self.singletons / max(self.occurrences, 1), 0.05), 0.95)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted, sharded n-gram model.

    ``cells`` has one row per ``shard``. Shard ids for order ``n`` start at ``(n-1) * shards``.
    """

    cells: DataFrame
    shards: int
    size_bytes: int
    totals: Sequence[NgramTotals]


class _NgramBatch:
    """Keys of the n-grams ending at each token of a batch, for every order.

    The previous text's end token serves as the context for a text's first token.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        tokens = np.insert(
            hash_strings(words.vocabulary)[words.ids], words.bounds[1:], _END_TOKEN_HASH
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.place = np.arange(len(tokens)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        self.keys = [tokens]
        for _ in range(1, order):
            self.keys.append(
                mix64(np.roll(self.keys[-1], 1) * GOLDEN_RATIO_64 + tokens)
            )

    def whole(self, order_idx: int) -> np.ndarray:
        """Return a mask of the n-grams in ``keys[order_idx]`` that don't cross a text boundary."""
        return self.place >= order_idx - 1


def fit_language_model(
    docs: DataFrame,
    *,
    order: int = 2,
    bits_per_entry: int = 10,
    shard_text_bytes: int = 6 << 20,
) -> LanguageModel:
    """Count all n-grams up to ``order`` in each document's full text, treating null as empty.

    Batches are pre-aggregated before the shuffle, so even the most frequent word costs one record
    per batch. Duplicate rows are each counted. Empty input produces an empty model.
    """
    num_shards = count_text_bytes(docs) // shard_text_bytes + _MIN_SHARDS

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ngrams = _NgramBatch(batch["text"], order)
        for order_idx, keys in enumerate(ngrams.keys):
            records = count_keys(keys[ngrams.whole(order_idx)])
            yield pack_by_shard(
                records,
                order_idx * num_shards + assign_shards(records["key"], num_shards),
            )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        shard = first_batch["shard"][0].as_py()
        partial_counts = (
            to_ragged_bytes(b["records"])[0].view(KEY_COUNT_DTYPE)
            for b in chain([first_batch], batches)
        )
        records = merge_counts(partial_counts)
        if shard < num_shards:
            cells = ExactCounts.build(records)
        else:
            cells = LogFrequencyFilter.build(records, bits_per_entry)
        counts = records["count"]
        totals = int(counts.sum()), len(counts), int((counts == 1).sum())
        row = [shard, cells.tobytes(), len(cells), *totals]
        yield pa.record_batch(
            [[value] for value in row], ["shard", "cells", *stat_cols]
        )

    stat_cols = ["size", *(field.name for field in fields(NgramTotals))]
    schema = ", ".join(
        ["shard long, cells binary", *(f"`{name}` long" for name in stat_cols)]
    )
    partial_counts_df = map_texts(
        select_id_and_text(docs), count_ngrams, PACKET_SCHEMA, _BATCH_BYTES
    )
    cells_df = write_checkpoint(
        map_groups(partial_counts_df, ["shard"], build_shard, schema)
    )

    total_size, totals = 0, [NgramTotals()] * order
    order_stats_df = cells_df.groupBy(F.expr(f"shard div {num_shards}")).sum(*stat_cols)
    for order_idx, order_size, *order_totals in order_stats_df.collect():
        total_size, totals[order_idx] = total_size + order_size, NgramTotals(
            *order_totals
        )
    return LanguageModel(
        cells_df.select("shard", "cells", "size"), num_shards, 8 * total_size, totals
    )


def score_documents(
    model: LanguageModel, docs: DataFrame, broadcast_bytes: int = 192 << 20
) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` (unigrams
    with add-one smoothing) and ``score``. For ``score``, each order's relative frequency is
    interpolated with the order below, weighted by its ``NgramTotals.trust`` and the context count.

    A null or empty text is scored as just the end token. Rows are scored independently, even if
    their id is null or duplicated. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    totals = model.totals
    if model.size_bytes > broadcast_bytes:
        return _score_by_shard(model, texts)
    tables = [
        _broadcast_count_table(model, order_idx) for order_idx in range(len(totals))
    ]

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ngrams = _NgramBatch(batch["text"], len(totals))
        distinct = [np.unique(keys, return_inverse=True) for keys in ngrams.keys]
        counts = [
            t.value.counts(keys)[inverse]
            for t, (keys, inverse) in zip(tables, distinct)
        ]
        yield _compute_scores(batch["doc_id"], ngrams, counts, totals)

    return map_texts(texts, score_batch, _SCORE_SCHEMA, _BATCH_BYTES)


def _make_count_table(
    order_idx: int, cells: np.ndarray, offsets: np.ndarray
) -> ExactCounts | LogFrequencyFilter:
    return (
        LogFrequencyFilter(cells, offsets) if order_idx else ExactCounts(cells, offsets)
    )


def _broadcast_count_table(model: LanguageModel, order_idx: int) -> Broadcast:
    """Broadcast one order's count table, fetching it to the driver a few shards at a time."""
    shards_df = model.cells.withColumn(
        "shard", F.col("shard") - order_idx * model.shards
    )
    shards_df = shards_df.filter(F.col("shard").between(0, model.shards - 1))
    sizes = np.zeros(model.shards, np.int64)
    for shard, size in shards_df.select("shard", "size").collect():
        sizes[shard] = size
    offsets = lengths_to_offsets(sizes)
    cells = np.empty(sizes.sum(), np.uint64)
    for shard, payload in shards_df.select("shard", "cells").toLocalIterator():
        cells[offsets[shard] : offsets[shard + 1]] = np.frombuffer(payload, np.uint64)
    return shards_df.sparkSession.sparkContext.broadcast(
        _make_count_table(order_idx, cells, offsets)
    )


def _score_by_shard(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """Score blocks of texts by shuffling their distinct keys to the shards to look up counts."""
    totals = model.totals
    order = len(model.totals)
    num_shards = model.shards

    def to_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        list_arrays = [
            pa.ListArray.from_arrays([0, len(batch)], column)
            for column in batch.columns
        ]
        yield pa.record_batch(list_arrays, ["doc_ids", "texts"])

    def build_requests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block, block_texts in zip(batch["block"], batch["texts"]):
            for order_idx, keys in enumerate(
                _NgramBatch(block_texts.values, order).keys
            ):
                keys = count_keys(keys)["key"]
                requests = pack_by_shard(
                    keys, order_idx * num_shards + assign_shards(keys, num_shards)
                )
                columns = [*requests.columns, pa.repeat(block, len(requests))]
                yield pa.record_batch(columns, ["shard", "cells", "block"])

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up counts. Expects rows grouped by shard, with the model row (null block) first."""
        loaded_shard, table = None, None
        for batch in batches:
            responses = []
            for shard, payload, block in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                cells = np.frombuffer(payload, np.uint64)
                if block is None:
                    loaded_shard = shard
                    table = _make_count_table(
                        shard // num_shards, cells, lengths_to_offsets([len(cells)])
                    )
                else:
                    counts = (
                        table.counts(cells)
                        if shard == loaded_shard
                        else np.zeros(len(cells))
                    )
                    responses.append(
                        {"block": block, "shard": shard, "counts": counts.tobytes()}
                    )
            if responses:
                yield pa.RecordBatch.from_pylist(responses)

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by("shard")
        remaining_counts = to_ragged_bytes(rows["counts"][:-1])[0].view(np.float64)
        ngrams = _NgramBatch(rows["texts"][-1].values, order)
        counts = []
        for keys in ngrams.keys:
            distinct, inverse = np.unique(keys, return_inverse=True)
            order_counts, remaining_counts = np.split(remaining_counts, [len(distinct)])
            counts.append(order_counts[inverse])
        yield _compute_scores(rows["doc_ids"][-1].values, ngrams, counts, totals)

    blocks_df = map_texts(
        texts, to_block, "doc_ids array<long>, texts array<string>", _BATCH_BYTES
    )
    blocks_df = write_checkpoint(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    requests_df = map_batches(
        blocks_df.drop("doc_ids"),
        build_requests,
        "shard long, cells binary, block long",
    )
    responses_df = (
        union_all([requests_df, model.cells.drop("size")])
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(look_up_counts, "block long, shard long, counts binary")
    )
    return map_groups(
        union_all([blocks_df, write_checkpoint(responses_df)]),
        ["block"],
        score_block,
        _SCORE_SCHEMA,
    )


def _compute_scores(
    doc_ids: pa.Array,
    ngrams: _NgramBatch,
    counts: list[np.ndarray],
    totals: Sequence[NgramTotals],
) -> pa.RecordBatch:
    unigram_probability = (counts[0] + 1) / (
        totals[0].occurrences + totals[0].distinct + 1
    )
    probability = unigram_probability
    clipped_counts = counts[0]
    for order_idx in range(1, len(counts)):
        context_counts = np.roll(clipped_counts, 1) * ngrams.whole(order_idx)
        # An n-gram's count can't exceed that of its prefix or suffix. Clipping also removes many
        # Bloom filter false positives.
        clipped_counts = np.minimum(
            counts[order_idx], np.minimum(context_counts, clipped_counts)
        )
        weight = totals[order_idx].trust / (context_counts + 1)
        probability = (
            weight * clipped_counts + (1 - weight * context_counts) * probability
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(ngrams.bounds),
            "n_known": sum_segments(counts[0] > 0, ngrams.bounds),
            "base_score": sum_segments(np.log10(unigram_probability), ngrams.bounds),
            "score": sum_segments(np.log10(probability), ngrams.bounds),
        }
    )
