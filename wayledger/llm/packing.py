"""Split documents into chunks and pack them into as few training sequences as possible."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    get_parent_indices,
)
from wayledger.llm.frames import select_id_and_text, assign_row_ids
from wayledger.llm.packing_plan import Layout, find_best_plan
from wayledger.llm.tasks import map_texts
from wayledger.llm.tokenizing import TOKEN_BATCH_BYTES, Encoding
from wayledger.operators.ordering import with_running_aggregates

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "times",
    "first_sequence",
    "slot_offset",
)


def split_into_chunks(docs: DataFrame, encoding: Encoding, capacity: int) -> DataFrame:
    """Tokenize documents and split those over ``capacity``, with the remainder in the first chunk.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit token ids). A null or empty text yields one chunk
    containing the end token. Each row is split independently, even if its id is null or
    duplicated. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        token_ids, doc_offsets = encoding.encode(batch["text"])
        first_chunk = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_index = get_parent_indices(first_chunk)
        chunk_index = np.arange(len(doc_index))
        chunk_ends = (
            doc_offsets[doc_index + 1]
            - (first_chunk[doc_index + 1] - 1 - chunk_index) * capacity
        )
        chunk_offsets = np.concatenate([[0], chunk_ends])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": (chunk_index - first_chunk[doc_index]).astype(np.int32),
                "start": chunk_offsets[:-1] - doc_offsets[doc_index],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_column(token_ids, chunk_offsets),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_id_and_text(docs), split_batch, schema, TOKEN_BATCH_BYTES)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    num_groups: int = 256,
    cutoff_fractions: Sequence[float] = (1 / 4, 1 / 16),
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Chunks longer than a cutoff fraction of the capacity are rounded up within ``num_groups`` groups
    of equal cardinality and packed optimally; smaller chunks then fill the gaps by best fit. Each
    of ``cutoff_fractions`` is tried, and the plan with the fewest sequences is used. The plan
    covers the whole corpus but needs only one histogram of ``capacity`` counts. Chunks are mapped
    to its slots by their rank among chunks of equal length, ordered by ``doc_id`` and ``piece``.

    Each row is a separate chunk. Existing ``sequence_id`` and ``offset`` columns are replaced and
    all others are preserved. Empty input gives empty output. Raises ``ValueError`` if a length is
    null or not between 1 and ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    with_row_ids = assign_row_ids(
        chunks, F.col("length"), F.col("doc_id"), F.col("piece")
    )
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in with_row_ids.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )

    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(find_best_plan(histogram, num_groups, cutoff_fractions))
    )
    ranked = with_running_aggregates(
        with_row_ids.drop("row").withColumn("one", F.lit(1)),
        ["length"],
        ["doc_id", "piece", "row_id"],
        sums={"rank": "one"},
    )
    assignments = ranked.join(
        F.broadcast(slots),
        F.expr("length = slot_length AND rank BETWEEN first_rank AND last_rank"),
    ).selectExpr(
        "row_id",
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "slot_offset + (rank - first_rank) % times * length AS offset",
    )
    return with_row_ids.join(assignments, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table with one row per layout part and the rank range of its chunks."""
    rows = []
    last_rank_by_length = {}
    first_sequence = 0
    for parts, num_sequences in layouts:
        offset = 0
        for length, repeats in parts:
            prev_rank = last_rank_by_length.get(length, 0)
            last_rank_by_length[length] = prev_rank + repeats * num_sequences
            rows.append(
                (
                    length,
                    prev_rank + 1,
                    last_rank_by_length[length],
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            offset += repeats * length
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
