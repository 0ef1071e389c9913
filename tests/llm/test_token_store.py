"""Test that token data round-trips losslessly through the token store."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import frame, generate_text, read_texts
from tests.support import assert_rows, collect_dicts
from wayledger.llm import queries
from wayledger.llm.token_store import read_store, write_store

ROWS = [
    (None, "nameless"),
    (0, None),
    (0, None),
    *((n, generate_text(n, 12)) for n in range(1, 1500)),
]


@pytest.fixture
def store(spark, encoding, tmp_path) -> Path:
    store_dir = tmp_path / "token store"
    write_store(frame(spark, ROWS), str(store_dir), encoding, dictionary_bytes=8_000)
    return store_dir


def test_round_trip_preserves_token_ids_and_offsets(spark, any_corpus, plain_ids):
    expected, offset = [], 0
    for doc_id, text in read_texts(any_corpus).items():
        token_ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(queries.stored_tokens(spark, any_corpus), expected)


def test_shards_are_standard_zstd_in_id_order_and_dictionary_improves_compression(
    store, plain_ids
):
    dictionary = zstandard.ZstdCompressionDict(
        (store / "dictionary.zdict").read_bytes()
    )
    compressed = b"".join(
        shard.read_bytes() for shard in sorted(store.glob("shards/*.zst"))
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    arrays = [np.array(plain_ids(text), "<u2").tobytes() for _, text in ROWS]
    assert reader.readall() == b"".join(arrays)
    assert len(compressed) < 0.8 * sum(
        len(zstandard.compress(array)) for array in arrays
    )


def test_reads_documents_by_id_and_detects_corruption(spark, store, plain_ids):
    # Simulate a partial file left by a task whose executor was lost.
    (store / "shards" / "0000000-lost.zst").write_bytes(b"cut off")
    rows = collect_dicts(read_store(spark, str(store), [7, 8, 900, 5_000]))
    assert {
        row["doc_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in rows
    } == {n: plain_ids(generate_text(n, 12)) for n in (7, 8, 900)}
    for shard in store.glob("shards/*.zst"):
        shard.write_bytes(bytes(16) + shard.read_bytes()[16:])
    with pytest.raises(Exception, match="another dictionary"):
        read_store(spark, str(store), [7]).collect()
    (store / ".dictionary.zdict.crc").write_bytes(b"")
    (store / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="manifest"):
        read_store(spark, str(store))
