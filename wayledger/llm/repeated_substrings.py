"""Exact substring deduplication across a corpus using prefix-free parsing.

Suffixes that share their first ``min_length`` bytes are adjacent in the corpus suffix array, and all
but the earliest occurrence start a repeat. They also share their first trigger, the *anchor*, so the
suffix array splits into independent blocks, one per anchor, which are sorted only where needed:

1. *Parse.* The suffixes of one phrase form a *run*, keyed by its anchor and a hash of its
   *context*: the phrase and the bytes that follow it, up to the comparison length. Inside a long
   phrase with no trigger in range, the window with the minimum hash is used as the anchor.
2. *Deduplicate runs.* Runs with the same context compare equal, so the earliest is kept and the
   rest are marked as repeats. An anchor with only one distinct context needs no sorting.
3. *Sort the remaining runs.* Their context bytes are fetched and sharded by anchor. Each shard
   combines the suffix arrays of its dictionary and its parse, and compares adjacent suffixes.
4. *Merge.* A skewed anchor too frequent for one shard is spread across all shards. The first
   occurrences from each shard are then shuffled again and deduplicated by hash, as in step 2.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wayledger.functions.arrays import bind
from wayledger.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    is_run_start,
    get_parent_indices,
    concat_ranges,
    mix64,
    is_singleton_run,
)
from wayledger.llm.frames import write_checkpoint, count_text_bytes
from wayledger.llm.prefix_free import ParsingConfig, build_suffix_array, rolling_hashes
from wayledger.llm.tasks import (
    PACKET_SCHEMA,
    map_groups,
    map_texts,
    pack_by_shard,
    slice_by_size,
)
from wayledger.operators.joins import join_dimension
from wayledger.operators.sizing import repartition_if_small

# A run is ``count`` consecutive suffixes from ``start``. A zero count marks its anchor for sorting.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("context", "u8"),
        ("doc_id", "i8"),
        ("version", "i4"),
        ("start", "i4"),
        ("count", "u1"),
        ("state", "u1"),
    ]
)
_UNDECIDED, _REPEAT, _TO_SORT = range(3)
_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]

_MAX_RUN_LENGTH = 128
_CHUNK_BYTES = 1 << 17
_BATCH_BYTES = 8 << 20
_SHARD_TEXT_BYTES = 8 << 20
_MAX_RUNS_IN_MEMORY = 1 << 19


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    parsing: ParsingConfig = ParsingConfig(),
    shard_runs: int = 3000,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same text.
    Matches never cross documents, may overlap, and are evaluated against the original input.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, with ``start`` and ``end``
    as UTF-8 byte offsets) and ``kept`` (the remaining bytes, which may contain partial characters).
    ``shard_runs``, the target number of runs per shard, limits task memory without affecting the
    result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Rows with a null id keep their
    full text and are excluded from matching. Other columns are ignored. Empty input returns no rows.
    """
    if min_length <= parsing.window:
        raise ValueError("Repeats must be longer than the parsing window.")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text")), "doc_id"
    )
    texts = texts.withColumn("version", F.hash("text"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = count_text_bytes(docs) // _SHARD_TEXT_BYTES + parallelism

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for runs in _resolve_run_batches(_iter_suffix_runs(batch, min_length, parsing)):
            yield _route_to_shards(runs, num_shards)

    def sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _route_to_shards(
            _sort_shard(pa.concat_batches(list(batches)), min_length, parsing),
            num_shards,
        )

    parsed_runs = _shuffle_and_resolve_runs(
        map_texts(
            texts.dropna(subset="doc_id"), parse_batch, PACKET_SCHEMA, _BATCH_BYTES
        )
    )
    contexts = _fetch_contexts(
        parsed_runs.filter(F.col("state") == _TO_SORT), texts, min_length, shard_runs
    )
    sorted_runs = _shuffle_and_resolve_runs(
        map_groups(contexts, ["shard"], sort_contexts, PACKET_SCHEMA)
    )

    repeats = parsed_runs.union(sorted_runs).filter(F.col("state") == _REPEAT)
    covered_span = F.struct(
        "start", (F.col("start") + F.col("count") + min_length - 1).alias("end")
    )
    spans_by_doc = repeats.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(covered_span).alias("covered")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        texts.join(spans_by_doc, _DOCUMENT_KEY, "left"), _remove_covered_spans, schema
    )


def _iter_suffix_runs(
    batch: pa.RecordBatch, min_length: int, parsing: ParsingConfig
) -> Iterator[np.ndarray]:
    """Yield runs for all suffixes of at least ``min_length`` bytes, processing long texts in chunks."""
    data, offsets = to_ragged_bytes(batch["text"])
    chunks = _split_into_chunks(
        np.maximum(np.diff(offsets) - min_length + 1, 0), _CHUNK_BYTES
    )
    for chunk_slice in slice_by_size(chunks[-1] + min_length, _CHUNK_BYTES):
        doc_idx, chunk_offsets, suffix_counts = (
            column[chunk_slice] for column in chunks
        )
        sizes = suffix_counts + min_length - 1
        chunk_data = np.concatenate(
            [
                data[start : start + n]
                for start, n in zip(offsets[doc_idx] + chunk_offsets, sizes)
            ]
        )
        runs, chunk_idx, is_periodic = _parse_runs(
            chunk_data, lengths_to_offsets(sizes), min_length, parsing
        )
        runs["start"] += chunk_offsets[chunk_idx]
        for name in _DOCUMENT_KEY:
            runs[name] = batch[name].to_numpy()[doc_idx[chunk_idx]]
        yield np.concatenate([runs, _build_anchor_markers(runs["anchor"][is_periodic])])


def _split_into_chunks(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into chunks of at most ``max_size``. Return their item indices, offsets and sizes."""
    chunk_counts = -(-sizes // max_size)
    item_idx = get_parent_indices(lengths_to_offsets(chunk_counts))
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_size
    return item_idx, offsets, np.minimum(sizes[item_idx] - offsets, max_size)


def _parse_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int, parsing: ParsingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse texts and return the runs, their text indices, and a mask of the periodic runs.

    A run is periodic if its anchor recurs within it. It may contain repeats of itself, so it must
    be sorted even if no other run matches it.
    """
    suffix_counts = np.diff(offsets) - min_length + 1
    suffixes = concat_ranges(offsets[:-1], suffix_counts)
    hashes = rolling_hashes(data[1:], parsing.window)
    anchor_positions = _find_anchor_positions(hashes, min_length, parsing)[suffixes]
    is_group_start = is_run_start(hashes.take(anchor_positions))
    is_group_start[lengths_to_offsets(suffix_counts)[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    group_idx, run_offsets, counts = _split_into_chunks(
        np.diff(group_starts, append=len(is_group_start)), _MAX_RUN_LENGTH
    )
    first_idx = group_starts[group_idx] + run_offsets

    runs = np.zeros(len(first_idx), _RUN_DTYPE)
    starts = suffixes[first_idx]
    content = data.tobytes()
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    context_ranges = zip(starts.tolist(), (starts + counts + min_length - 1).tolist())
    runs["context"] = [
        xxh3_64_intdigest(content[start:end]) for start, end in context_ranges
    ]
    runs["anchor"], runs["count"] = hashes[anchor_positions[first_idx]], counts
    runs["start"] = starts - offsets[text_idx]
    return (
        runs,
        text_idx,
        anchor_positions[first_idx] != anchor_positions[first_idx + counts - 1],
    )


def _find_anchor_positions(
    hashes: np.ndarray, min_length: int, parsing: ParsingConfig
) -> np.ndarray:
    """Find each suffix's next trigger within ``min_length`` bytes, or else its minimum-hash window."""
    min_keys = (hashes * ~parsing.is_trigger(hashes)) >> 32 << 32 | np.arange(
        len(hashes), dtype="u8"
    )
    num_covered = 1
    num_windows = min_length - parsing.window
    while num_covered < num_windows:
        step = min(num_covered, num_windows - num_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered = num_covered + step
    return min_keys.astype(np.uint32)


def _build_anchor_markers(anchors: np.ndarray) -> np.ndarray:
    markers = np.zeros(len(anchors), _RUN_DTYPE)
    markers["anchor"] = anchors
    return markers


def _resolve_run_batches(run_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Resolve runs incrementally, leaving at most one undecided run per anchor.

    Used both as a map-side combiner and after the shuffle, so frequent anchors do not cause skew.
    """
    buffer = [np.empty(0, _RUN_DTYPE)]
    num_buffered = 0
    for runs in run_batches:
        is_undecided = runs["state"] == _UNDECIDED
        if not is_undecided.all():
            yield runs.compress(~is_undecided)
        buffer.append(runs.compress(is_undecided))
        if (num_buffered := num_buffered + len(buffer[-1])) >= _MAX_RUNS_IN_MEMORY:
            resolved, undecided = _resolve_runs(np.concatenate(buffer))
            buffer, num_buffered = [undecided], 0
            yield resolved
    yield np.concatenate(_resolve_runs(np.concatenate(buffer)))


def _resolve_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(runs["anchor"])
    has_unique_anchor = is_singleton_run(is_run_start(runs["anchor"][order]))
    sort_keys = ["anchor", "context", *_POSITION_KEY]
    candidates = runs.take(order[~has_unique_anchor])
    candidates = candidates.take(
        np.lexsort([candidates[key] for key in reversed(sort_keys)])
    )
    candidates = candidates.compress(
        is_run_start(*(candidates[key] for key in sort_keys))
    )

    is_earliest = is_run_start(candidates["anchor"], candidates["context"])
    repeats = candidates.compress(~is_earliest)
    first_runs = candidates.compress(is_earliest)
    is_group_start = is_run_start(first_runs["anchor"])
    has_multiple_contexts = ~is_singleton_run(is_group_start)
    to_sort = first_runs.compress(has_multiple_contexts & (first_runs["count"] > 0))
    repeats["state"], to_sort["state"] = _REPEAT, _TO_SORT
    repeats["anchor"] = repeats["context"] = to_sort["context"] = 0
    markers = _build_anchor_markers(
        first_runs["anchor"][has_multiple_contexts & is_group_start]
    )
    undecided = [
        runs.take(np.sort(order[has_unique_anchor])),
        first_runs.compress(~has_multiple_contexts),
        markers,
    ]
    return np.concatenate([repeats, to_sort]), np.concatenate(undecided)


def _route_to_shards(runs: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Shard undecided runs by anchor. Resolved runs only pass through, balanced by ``doc_id``."""
    shard_key = np.where(
        runs["state"] == _UNDECIDED, runs["anchor"], runs["doc_id"].view(np.uint64)
    )
    return pack_by_shard(runs, mix64(shard_key) % num_shards)


def _shuffle_and_resolve_runs(packed_runs: DataFrame) -> DataFrame:
    """Shuffle runs by shard and return the resolved runs as rows.

    Runs still undecided after comparison with all runs of their anchor are unique and are dropped.
    """

    def resolve_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _resolve_run_batches(
            to_ragged_bytes(batch["records"])[0].view(_RUN_DTYPE) for batch in batches
        ):
            resolved = runs.compress(runs["state"] != _UNDECIDED)
            yield pa.record_batch(
                {name: resolved[name].astype(np.int64) for name in columns}
            )

    columns = [name for name in _RUN_DTYPE.names if name != "context"]
    schema = ", ".join(f"{name} long" for name in columns)
    return write_checkpoint(map_groups(packed_runs, ["shard"], resolve_shard, schema))


def _fetch_contexts(
    runs: DataFrame, texts: DataFrame, min_length: int, shard_runs: int
) -> DataFrame:
    """Fetch each run's context bytes and assign it to a shard for sorting."""
    num_shards = runs.count() // shard_runs + 1
    skewed_anchors = (
        runs.groupBy("anchor")
        .agg((F.count("*") > shard_runs).alias("dealt"))
        .filter("dealt")
    )
    flagged_runs = join_dimension(
        runs, write_checkpoint(skewed_anchors), "anchor", spread_by=_POSITION_KEY
    )
    run_struct = F.struct(
        "anchor", "start", "count", F.isnotnull("dealt").alias("dealt")
    )
    runs_by_doc = flagged_runs.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(run_struct).alias("runs")
    )

    def extract_contexts(text: Column) -> Column:
        def add_context(run: Column) -> Column:
            context = F.substring(text, run["start"] + 1, run["count"] + min_length - 1)
            return run.withField("context", context).dropFields("count")

        return F.transform("runs", add_context)

    shard_hash = F.when(F.col("dealt"), F.xxhash64(*_POSITION_KEY)).otherwise(
        F.xxhash64("anchor")
    )
    return (
        texts.join(runs_by_doc, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, F.inline(bind(F.col("text"), extract_contexts)))
        .withColumn("shard", F.pmod(shard_hash, F.lit(num_shards)))
    )


def _sort_shard(
    contexts: pa.RecordBatch, min_length: int, parsing: ParsingConfig
) -> np.ndarray:
    """Sort a shard's suffixes and return the repeats among them.

    Also returns first occurrences with a skewed anchor, since another shard may hold earlier ones.
    """
    contexts = contexts.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    data, offsets = to_ragged_bytes(contexts["context"])
    columns = {
        name: contexts[name].to_numpy(zero_copy_only=False)
        for name in (*_POSITION_KEY, "anchor", "dealt")
    }
    context_idx = get_parent_indices(offsets)
    starts = concat_ranges(columns["start"], np.diff(offsets))
    doc_ranks = np.cumsum(is_run_start(columns["doc_id"], columns["version"]))

    suffix_array = build_suffix_array(data, offsets, parsing)
    suffix_array = suffix_array[
        suffix_array + min_length <= offsets[context_idx[suffix_array] + 1]
    ]
    hashes = rolling_hashes(data, min_length)
    is_group_start = is_run_start(hashes[suffix_array])
    hash_matches = np.flatnonzero(~is_group_start)
    prefixes = sliding_window_view(data, min_length)
    is_group_start[hash_matches] = (
        prefixes[suffix_array[hash_matches]] != prefixes[suffix_array[hash_matches - 1]]
    ).any(axis=1)
    positions = doc_ranks[context_idx[suffix_array]] << 32 | starts[suffix_array]
    min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    def build_runs(suffixes: np.ndarray) -> np.ndarray:
        runs = np.zeros(len(suffixes), _RUN_DTYPE)
        runs["start"], runs["count"] = starts[suffixes], 1
        for name in _DOCUMENT_KEY:
            runs[name] = columns[name][context_idx[suffixes]]
        return runs

    repeated_suffixes = np.sort(suffix_array[positions > min_positions])
    run_starts = np.flatnonzero(
        is_run_start(repeated_suffixes - np.arange(len(repeated_suffixes)))
    )
    repeats = build_runs(repeated_suffixes[run_starts])
    repeats["count"], repeats["state"] = (
        np.diff(run_starts, append=len(repeated_suffixes)),
        _REPEAT,
    )

    first_suffixes = np.sort(
        suffix_array[
            (positions == min_positions) & columns["dealt"][context_idx[suffix_array]]
        ]
    )
    first_runs = build_runs(first_suffixes)
    first_runs["anchor"] = hashes[first_suffixes]
    first_runs["context"] = columns["anchor"][context_idx[first_suffixes]].view(
        np.uint64
    )
    return np.concatenate([repeats, first_runs])


def _remove_covered_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent ``covered`` ranges and remove them from each text."""
    data, offsets = to_ragged_bytes(batch["text"])
    doc_idx = batch["covered"].value_parent_indices().to_numpy()
    starts, ends = (
        offsets[doc_idx] + field.to_numpy()
        for field in batch["covered"].flatten().flatten()
    )
    order = np.argsort(starts)
    doc_idx, starts, ends = (
        doc_idx[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_span_start = is_run_start(doc_idx) | (starts > np.roll(ends, 1))
    doc_idx, starts, ends = (
        doc_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_column(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
