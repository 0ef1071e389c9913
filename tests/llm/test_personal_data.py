"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import frame, read_texts
from tests.support import assert_rows, collect_dicts
from wayledger.llm import personal_data, queries
from wayledger.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)

OBFUSCATED_PII = {
    "jo.doe [at] mail [dot] example [dot] com": "email",
    "jo(AT)example(DOT)org": "email",
    "jo at example dot com": "email",
    "jo.7 at mail.example.com": "email",
    "ana arroba ejemplo punto es": "email",
    "jо@ехаmple.cоm": "email",
    "j​o＠example．com": "email",
    "192[.]0[.]2[.]44": "ip",
    "one nine two dot zero dot two dot four four": "ip",
    "１９２.０.２.４４": "ip",
    "four one one one " + "one " * 11 + "one": "card",
    "4111 1111 one one one one 1111": "card",
    "٤١١١ ١١١١ ١١١١ ١١١١": "card",
    "plus one five five five zero one zero nine nine nine nine": "phone",
    "five five five dash oh one oh dash nine nine nine nine": "phone",
    "one point two point three point four": "ip",
    "+34 seis-cero-cero uno dos tres 456": "phone",
}
NON_PII_TEXTS = [
    "look at example.com or meet at noon, on the dot",
    "un deux trois, one or two of the dos",
    "version 2.0.1 of 300.1.1.1 and 4111 1111 1111 1112",
    "oh, count one two three four five six seven eight nine for order 5550109999",
    "Привет, это просто текст",
]


def find_pii_with_regex(text: str) -> list[tuple]:
    def is_valid_card(digits: list[int]) -> bool:
        luhn_digits = [
            d * 2 - 9 * (d > 4) if n % 2 else d for n, d in enumerate(reversed(digits))
        ]
        return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card(digits)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


FRAGMENTS = [
    *"a@.+- ()é😀​",
    "0",
    "25",
    "256",
    "1.2",
    "a@b.c",
    "4111111111111111",
    " at ",
    "one",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_regex_reference(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if span.plain] == find_pii_with_regex(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def _joined_text_strategy(
    tokens: list[str], separators: list[str], min_size: int
) -> st.SearchStrategy[str]:
    segments = st.tuples(st.sampled_from(tokens), st.sampled_from(separators)).map(
        "".join
    )
    return st.lists(segments, min_size=min_size, max_size=min_size + 6).map("".join)


DIGIT_FREE_TEXTS = st.one_of(
    _joined_text_strategy(
        ["one", "Two", "oneoh", "zéro un", "FÜNF-acht"],
        [".", " point ", " dot ", "(.)"],
        4,
    ),
    _joined_text_strategy(
        ["five", "oh-oh", "dos tres"], ["", " ", "-", ", ", " dash ", " plus "], 8
    ),
    _joined_text_strategy(
        ["jo", "A_b", "x-y", "six"], [".", " at ", " AT ", "(at)", "_at_", " punkt "], 3
    ),
)


@settings(max_examples=1_500, deadline=None, database=None)
@given(DIGIT_FREE_TEXTS)
def test_prefilter_has_no_false_negatives(text):
    batch_spans = personal_data._find_spans_batch(pa.array([text]))[0].as_py()
    assert batch_spans == [span._asdict() for span in find_spans(text)]


def test_counts_and_digests_match_regex_reference(spark, any_corpus):
    expected = []
    for doc_id, text in read_texts(any_corpus).items():
        spans = find_pii_with_regex(text)
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows(queries.personal_data_spans(spark, any_corpus).drop("spans"), expected)


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁve​ two [dot] três: "
    texts = [f"{prefix}{obfuscated} (end)" for obfuscated in OBFUSCATED_PII] + [
        *OBFUSCATED_PII,
        *NON_PII_TEXTS,
    ]
    actual = {
        doc_id: [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in find_personal_data(
            frame(spark, enumerate(texts))
        ).collect()
    }
    expected = [[(kind, obfuscated)] for obfuscated, kind in OBFUSCATED_PII.items()] * 2
    assert actual == dict(enumerate(expected + [[]] * len(NON_PII_TEXTS)))


def test_redaction_preserves_rows_and_schema(spark):
    adjacent_pii = "4111111111111111 192.0.2.44 +1 (555) 010-9999 4111111111111111"
    rows = [(1, "to jo (at) example.com!", "en", "s", 23)] * 2
    docs = frame(
        spark, [*rows, (None, None), (2, "plain", None, None, 99), (3, adjacent_pii)]
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert_rows(
        redacted.select("doc_id", "text", "n_chars"),
        [(1, "to [EMAIL]!", 11)] * 2
        + [(None, None, None), (2, "plain", 99), (3, "[CARD] [IP] [PHONE] [CARD]", 26)],
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", " ", "one ", "x at ", "+1", "о"]
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10
