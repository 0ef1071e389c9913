"""Detect and redact PII, including obfuscated forms: emails, IPs, card and phone numbers."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, NormalizedText
from wayledger.llm.frames import select_id_and_text, sanitize_text
from wayledger.llm.tasks import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, plain: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match, as end-exclusive code point offsets into the source text.

    ``plain`` is true if the match was found without normalization.
    """

    kind: str
    start: int
    end: int
    plain: bool


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_card(match: str) -> bool:
    if not 16 <= len(digits := _extract_digits(match)) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda match: "@" in match,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda match: 8 <= len(_extract_digits(match)) <= 15,
}

# The optional domain and the lookbehind don't affect the results. They stop the search from
# restarting at every character of a long run, which would take quadratic time.
_PLAIN_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Common formats, used to find where a number ends when another immediately follows it.
_COMMON_FORMAT_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}([ -])(?:[0-9]{4}\1){2}[0-9]{4})\b"
    ),
    "phone": re.compile(
        r"\+[0-9]{1,3}[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{4}\b"
    ),
}
_LOCAL_NUMBER_PATTERN = re.compile(
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){9,14}+(?![ -]?[0-9])"
)


def _find_valid_matches(
    kind: str, pattern: re.Pattern, text: str
) -> list[tuple[int, int]]:
    if kind == "email" and "@" not in text:
        return []
    return [
        match.span() for match in pattern.finditer(text) if _VALIDATORS[kind](match[0])
    ]


def _filter_uncovered_spans(
    candidates: list[tuple[int, int]], known: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the candidate spans not contained in any known span. ``known`` must be sorted."""

    def is_covered(start: int, end: int) -> bool:
        index = bisect_right(known, start, key=lambda span: span[0])
        return index > 0 and end <= known[index - 1][1]

    return [span for span in candidates if not is_covered(*span)]


def _find_spelled_out_numbers(
    source: str, normalized: NormalizedText
) -> list[tuple[int, int]]:
    """Find phone numbers with no country code, which count only if spelled out in the source."""
    source_spans = (
        normalized.source_span(*m.span())
        for m in _LOCAL_NUMBER_PATTERN.finditer(normalized.text)
    )
    return [
        span for span in source_spans if any(map(str.isalpha, source[slice(*span)]))
    ]


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, ordered by kind and then by position."""
    normalized, spans = NormalizedText(text), []
    for kind in PII_KINDS:
        known = _find_valid_matches(kind, _PLAIN_PATTERNS[kind], text)
        plain_spans = set(known)
        for pattern in filter(
            None, [_PLAIN_PATTERNS[kind], _COMMON_FORMAT_PATTERNS.get(kind)]
        ):
            normalized_spans = _find_valid_matches(kind, pattern, normalized.text)
            source_spans = [normalized.source_span(*span) for span in normalized_spans]
            known = sorted(known + _filter_uncovered_spans(source_spans, known))
        if kind == "phone" and normalized.text != text:
            known = sorted(
                known
                + _filter_uncovered_spans(
                    _find_spelled_out_numbers(text, normalized), known
                )
            )
        spans += [Span(kind, *span, span in plain_spans) for span in known]
    return spans


def redact_text(text: str) -> str:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share the first tag."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts that may contain PII, prefiltered in one linear scan."""
    is_candidate = pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}")
    for index in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        yield index, texts[index].as_py()


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    spans_by_index = {
        index: find_spans(text) for index, text in _find_candidate_texts(texts)
    }
    return pa.array(
        [spans_by_index.get(index, []) for index in range(len(texts))],
        _ARROW_SPANS_TYPE,
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    changed = {
        index: redacted
        for index, text in _find_candidate_texts(texts)
        if (redacted := redact_text(text)) != text
    }
    return pa.array([changed.get(index) for index in range(len(texts))], pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``plain``).

    Plain spans are the leftmost, non-overlapping matches of each kind in the original text that
    pass validation (Luhn checksum, IP octet range, digit count). Homoglyphs, spelled-out digits and
    at/dot obfuscation are then normalized, the search is repeated, and new matches are mapped back
    to offsets in the source text.

    A null or empty text has no spans. Runtime is linear in text length. Each row is searched
    independently, including duplicates, and other columns are ignored.
    """
    spans_udf = make_text_udf(docs.sparkSession, _find_spans_batch, _SPANS_TYPE)
    return select_id_and_text(docs).select("doc_id", spans_udf("text").alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the spans found by ``find_personal_data`` with tags, keeping all rows and columns.

    ``n_chars``, if present, is recomputed for redacted texts. Null texts stay null.
    """
    redacted = make_text_udf(docs.sparkSession, _redact_batch, "string")(
        sanitize_text()
    )
    updates = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)
