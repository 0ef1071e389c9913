"""Test prefix-free parsing against a naive suffix sort, and substring dedup against brute force."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import replace_random_words, frame, generate_text, read_texts
from tests.support import assert_rows, collect_dicts
from wayledger.llm import queries
from wayledger.llm.arrays import to_ragged_bytes
from wayledger.llm.prefix_free import ParsingConfig, build_suffix_array
from wayledger.llm.repeated_substrings import remove_repeated_substrings


def brute_force_repeated_substrings(
    texts: dict[int, str], min_length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0", max_size=40).map(lambda text: text * 3), min_size=1, max_size=6
    ),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_suffix_array_matches_naive_sort(texts, window, spacing):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = build_suffix_array(
        *to_ragged_bytes(pa.array(texts)), ParsingConfig(window, spacing)
    )
    assert [suffixes[position] for position in suffix_array] == sorted(suffixes)


def test_removal_matches_brute_force(spark, any_corpus):
    texts, expected = read_texts(any_corpus), []
    for doc_id, (spans, kept_bytes) in brute_force_repeated_substrings(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert_rows(queries.repeat_removal(spark, any_corpus), expected)


@pytest.mark.parametrize(
    ("length", "parsing", "shard_runs"),
    [
        (100, ParsingConfig(), 40),
        (12, ParsingConfig(3, 5), 150),
        (30, ParsingConfig(8, 500), 3_000),
    ],
)
def test_handles_frequent_passages_duplicates_and_periodic_text(
    spark, length, parsing, shard_runs
):
    rng = random.Random(0)
    passage = generate_text("passage", 40)
    texts = [
        f"{generate_text(n, 25)} {passage[: 60 + n]}{generate_text(-n, 25)}"
        for n in range(120)
    ]
    texts += [
        replace_random_words(generate_text("copy", 150), n, n % 4) for n in range(20)
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(4)]
    texts += [
        "é" * 300,
        "abc" * 200,
        passage[:70],
        passage[70:],
        generate_text("long", 30_000) * 2,
    ]
    texts += [f"{generate_text(n, 1)}{n} " * (length // 4) for n in range(10)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    result = collect_dicts(
        remove_repeated_substrings(
            frame(spark, texts.items()), length, parsing, shard_runs
        )
    )
    assert {
        row["doc_id"]: ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in result
    } == brute_force_repeated_substrings(texts, length)


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs = frame(
        spark, [(1, text), (1, text), (None, text), (2, text), (2, other_text)]
    )
    expected = [(1, text), (1, text), (None, text), (2, ""), (2, other_text)]
    assert_rows(
        remove_repeated_substrings(docs).selectExpr("doc_id", "string(kept)"), expected
    )
