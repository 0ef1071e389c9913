"""On-disk token store that compresses each document separately with a shared zstandard dictionary.

Short documents compress poorly on their own. The dictionary supplies corpus-wide statistics while
still allowing any document to be read with a single seek. Directory layout::

    dictionary.zdict    the dictionary, trained on serialized token id arrays
    shards/*.zst        a skippable frame with the dictionary's SHA-256, then a frame per document
    index/              Parquet: doc_id, shard, file, position, size, tokens_before, n_tokens
    manifest.json       dictionary hash, token id dtype and tokens per shard; written last

Shards are range-partitioned and sorted by ``doc_id``. They are standard zstandard streams, so
``zstd -d -D dictionary.zdict`` outputs the raw token ids. Each task attempt writes to a unique file
name, and only files listed in the committed index are read, so retries after executor loss are safe.
"""

import json
import struct
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.arrays import to_binary_column, lengths_to_offsets, to_ragged_bytes
from wayledger.llm.frames import select_id_and_text, count_text_bytes
from wayledger.llm.tasks import BATCH_BYTES, map_batches, map_texts, slice_by_size
from wayledger.llm.tokenizing import ID_TYPE, TOKEN_BATCH_BYTES, Encoding
from wayledger.storage import files

# Past this limit, shards get larger instead. They are streamed, so size does not affect memory use.
MAX_SHARDS = 1 << 16

# Magic number and payload size of a zstandard skippable frame.
_HEADER = struct.pack("<II", 0x184D2A50, 32)
_INDEX_SCHEMA = (
    "doc_id long, shard int, file string, position long, size long, tokens_before long,"
    " n_tokens long"
)
_SAMPLED_IDS_PER_SHARD = 32


def write_store(
    docs: DataFrame,
    store_path: str,
    encoding: Encoding,
    *,
    shard_text_bytes: int = 64 << 20,
    dictionary_bytes: int = 110 << 10,
    sample_documents: int = 2048,
    sample_tokens: int = 2048,
    level: int = 3,
) -> None:
    """Tokenize each document in full and write a new store. ``store_path`` must not contain one.

    The dictionary is trained on up to ``sample_tokens`` tokens from each of up to
    ``sample_documents`` documents, sampled by a hash of ``doc_id``. Null or empty text is stored as
    just the EOS token. All rows are stored: null ids sort first, and duplicate ids are ordered by
    their compressed frames. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    store_path = files.qualify_path(spark, store_path)
    id_dtype = np.dtype("<u2" if encoding.id_count <= 1 << 16 else "<u4")
    num_shards = min(count_text_bytes(docs) // shard_text_bytes + 1, MAX_SHARDS)
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism)

    hash_ordered_ids = (
        docs.select(F.col("doc_id").cast("long")).dropna().orderBy(F.xxhash64("doc_id"))
    )
    sample_size = max(sample_documents, num_shards * _SAMPLED_IDS_PER_SHARD)
    sampled_ids = hash_ordered_ids.limit(sample_size).toArrow()["doc_id"].to_numpy()
    shard_starts = np.sort(sampled_ids)[:: len(sampled_ids) // num_shards + 1][1:]

    training_ids = spark.createDataFrame(
        pa.table({"doc_id": sampled_ids[:sample_documents]})
    )
    training_docs = select_id_and_text(
        docs.join(F.broadcast(training_ids), "doc_id", "left_semi")
    )
    token_arrays = _serialize_token_ids(
        training_docs, encoding, id_dtype, sample_tokens
    )
    dictionary = _train_dictionary(
        token_arrays.limit(sample_documents).toArrow()["ids"], dictionary_bytes, level
    )
    files.create_bytes(spark, store_path, "dictionary.zdict", dictionary)
    digest = sha256(dictionary).digest()

    def compress_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        tokens, offsets = encoding.encode(batch["text"])
        doc_tokens = np.split(tokens.astype(id_dtype), offsets[1:-1])
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        yield pa.record_batch(
            {
                "shard": np.searchsorted(shard_starts, doc_ids, side="right").astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "frame": pa.array(map(compressor.compress, doc_tokens), pa.binary()),
            }
        )

    schema = "shard int, doc_id long, n_tokens long, frame binary"
    frames = map_texts(
        select_id_and_text(docs), compress_batch, schema, TOKEN_BATCH_BYTES
    )
    sorted_frames = frames.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "frame"
    )
    index = sorted_frames.mapInArrow(
        lambda batches: _write_shard(batches, store_path, digest), _INDEX_SCHEMA
    )
    index.write.parquet(f"{store_path}/index")

    tokens_by_shard = dict(
        _index(spark, store_path).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "dictionary_sha256": digest.hex(),
        "id_type": id_dtype.str,
        "end_id": encoding.end_id,
        "shard_tokens": [tokens_by_shard.get(shard, 0) for shard in range(num_shards)],
    }
    files.create_text(spark, store_path, "manifest.json", json.dumps(manifest))


def read_store(
    spark: SparkSession, store_path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents from a store, or only those in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian 32-bit). The read fails on a corrupt frame or a dictionary mismatch.
    """
    store_path = files.qualify_path(spark, store_path)
    manifest = json.loads(files.read_text(spark, f"{store_path}/manifest.json"))
    dictionary = files.read_bytes(spark, f"{store_path}/dictionary.zdict")
    digest = sha256(dictionary).digest()
    if digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {store_path} is not the one that its manifest names."
        )
    id_dtype = np.dtype(manifest["id_type"])
    shard_token_offsets = lengths_to_offsets(manifest["shard_tokens"])

    def read_batch(index_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in _group_contiguous_frames(index_batch):
            frames = _read_frames(entries, store_path, digest)
            data, offsets = to_ragged_bytes(
                pa.array(map(decompressor.decompress, frames), pa.binary())
            )
            offsets = offsets // id_dtype.itemsize
            tokens_before = entries["tokens_before"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": shard_token_offsets[entries["shard"].to_numpy()]
                    + tokens_before,
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_column(
                        data.view(id_dtype).astype(ID_TYPE), offsets
                    ),
                }
            )

    index = _index(spark, store_path)
    if doc_ids is not None:
        index = index.filter(F.col("doc_id").isin(list(doc_ids)))
    return map_batches(
        index, read_batch, "doc_id long, start long, n_tokens long, ids binary"
    )


def _index(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_path}/index")


def _serialize_token_ids(
    texts: DataFrame, encoding: Encoding, id_dtype: np.dtype, max_tokens: int
) -> DataFrame:
    def serialize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, offsets = encoding.encode(batch["text"])
        doc_tokens = np.split(tokens.astype(id_dtype), offsets[1:-1])
        yield pa.record_batch(
            {"ids": [ids[:max_tokens].tobytes() for ids in doc_tokens]}
        )

    return map_texts(texts, serialize_batch, "ids binary", TOKEN_BATCH_BYTES)


def _train_dictionary(
    token_arrays: pa.ChunkedArray, dictionary_bytes: int, level: int
) -> bytes:
    """Train a zstandard dictionary, falling back to raw content if there are too few samples."""
    samples = sorted(token_arrays.to_pylist())
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[:dictionary_bytes]


def _resolve_shard_folder(store_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(store_path.replace("s3a:", "s3:", 1), safe=":/@") + "/shards"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], store_path: str, digest: bytes
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's frames to a file and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, shard_dir = _resolve_shard_folder(store_path)
    fs.create_dir(shard_dir)
    file_name = f"{first_batch['shard'][0].as_py():07}-{uuid4().hex}.zst"
    with fs.open_output_stream(f"{shard_dir}/{file_name}", compression=None) as stream:
        bytes_written, tokens_written = stream.write(_HEADER + digest), 0
        for batch in chain([first_batch], batches):
            data, byte_offsets = to_ragged_bytes(batch["frame"])
            token_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            stream.write(data)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(file_name, batch.num_rows),
                    "position": bytes_written + byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "tokens_before": tokens_written + token_offsets[:-1],
                    "n_tokens": batch["n_tokens"],
                }
            )
            bytes_written, tokens_written = (
                bytes_written + byte_offsets[-1],
                tokens_written + token_offsets[-1],
            )


def _group_contiguous_frames(index_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into size-limited groups whose frames are contiguous in one file."""
    shard_ids, positions, sizes = (
        index_batch[name].to_numpy() for name in ("shard", "position", "size")
    )
    split_points = (
        np.flatnonzero((np.diff(shard_ids) != 0) | (np.diff(positions) != sizes[:-1]))
        + 1
    )
    for start, stop in zip([0, *split_points], [*split_points, len(index_batch)]):
        entries = index_batch[start:stop]
        for row_slice in slice_by_size(entries["n_tokens"].to_numpy(), BATCH_BYTES):
            yield entries[row_slice]


def _read_frames(
    entries: pa.RecordBatch, store_path: str, digest: bytes
) -> list[bytes]:
    fs, shard_dir = _resolve_shard_folder(store_path)
    file_name = entries["file"][0].as_py()
    offsets = lengths_to_offsets(entries["size"].to_numpy()).tolist()
    with fs.open_input_file(f"{shard_dir}/{file_name}") as stream:
        if stream.read(len(_HEADER + digest)) != _HEADER + digest:
            raise ValueError(f"Shard {file_name} was written with another dictionary.")
        content = stream.read_at(offsets[-1], entries["position"][0].as_py())
    return [content[start:stop] for start, stop in zip(offsets, offsets[1:])]
