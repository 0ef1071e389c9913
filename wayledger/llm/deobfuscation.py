"""Transducers that normalize obfuscated identifiers and track offsets into the original text."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and dots, mapped to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝӏ", "aeopcyxijsdhqwl")),
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。·・", "."),
}

# The digits from 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_DIGIT_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
_ENGLISH_DIGITS = _DIGIT_NAMES[0].split()

_UNUSUAL_CHAR_PATTERN = "[^\x00-\x7fÀ-ɏ]"
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_LETTER_PATTERN = r"[^\W\d_]"
_AT, _DOT = "at|arroba|arobase", "dot|punto|punkt"


def _build_bracketed_pattern(words: str) -> str:
    return rf" {{0,2}}[\[({{<_] ?(?:{words}) ?[\])}}>_] {{0,2}}"


_OBFUSCATED_DOT_PATTERN = (
    rf"{_build_bracketed_pattern(_DOT + r'|point|\.')}| (?:{_DOT}) "
)

# Prefilter in RE2 syntax: normalizing a text that doesn't match reveals no new identifiers.
OBFUSCATION_HINT_PATTERN = (
    rf"{_UNUSUAL_CHAR_PATTERN}|(?i:{_OBFUSCATED_DOT_PATTERN}|{_build_bracketed_pattern(_AT)}| (?:{_AT}) [a-z-]+\.[a-z]"
    rf"|(?:(?:{_DIGIT_NAME_PATTERN})(?:[^a-z]{{0,3}}| (?:dash|hyphen|point) )){{4}})"
)


class _Edit(NamedTuple):
    """The output span of a replacement and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites the matches of a pattern in one pass from left to right."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits: list[_Edit] = []

        def replace_and_record(match: re.Match) -> str:
            if (replacement := self.replace(match)) != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


@lru_cache(maxsize=1 << 14)
def _normalize_character(character: str) -> str:
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _normalize_digits(match: re.Match) -> str:
    """Convert spelled-out digits to numerals.

    A single non-English name such as ``un`` or ``dos`` is left as is, since it is usually prose.
    """
    names = re.findall(_DIGIT_NAME_PATTERN, match[0].lower())
    if not names or len(names) == 1 and names[0] not in _ENGLISH_DIGITS:
        return match[0]
    return "".join(_DIGIT_BY_NAME[name] for name in names)


def _normalize_at_sign(match: re.Match) -> str:
    """Replace a bare ``at`` before a domain with ``@`` if the context suggests an email address.

    Otherwise it is treated as prose, as in "look at example.com".
    """
    local_part = match.string[max(match.start() - 64, 0) : match.start()].split()[-1]
    is_obfuscated = match[0].isupper() or re.search(r"[ \[({<_]", match["domain"])
    return "@" if is_obfuscated or re.search(r"[0-9_]|\.\w", local_part) else match[0]


def _compile_rule(pattern: str, replace: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE), replace)


TRANSDUCERS = (
    Transducer(
        re.compile(_UNUSUAL_CHAR_PATTERN), lambda match: _normalize_character(match[0])
    ),
    _compile_rule(
        rf"(?<!{_LETTER_PATTERN})(?:{_DIGIT_NAME_PATTERN})(?:(?:, |[ -])?(?:{_DIGIT_NAME_PATTERN}))*(?!{_LETTER_PATTERN})",
        _normalize_digits,
    ),
    _compile_rule(r"\bplus ?(?=[0-9])", lambda match: "+"),
    _compile_rule("(?<=[0-9]) (?:dash|hyphen) (?=[0-9])", lambda match: "-"),
    _compile_rule("(?<=[0-9]) point (?=[0-9])", lambda match: "."),
    _compile_rule(
        rf"(?<=[a-z0-9]) (?:{_AT}) "
        rf"(?=(?P<domain>(?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT_PATTERN})){{1,6}}[a-z]{{2,24}}\b))",
        _normalize_at_sign,
    ),
    _compile_rule(rf"{_build_bracketed_pattern(_AT + '|@')}| @ ", lambda match: "@"),
    _compile_rule(_OBFUSCATED_DOT_PATTERN, lambda match: "."),
)


class NormalizedText:
    """Text with all transducers applied, whose spans can be mapped back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._passes: list[list[_Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced ``text[start:end]``."""
        for edits in reversed(self._passes):
            if index := bisect_right(edits, start, key=attrgetter("start")):
                edit = edits[index - 1]
                within_edit = start < edit.end
                start = (
                    edit.source_start
                    if within_edit
                    else edit.source_end + start - edit.end
                )
            if index := bisect_left(edits, end, key=attrgetter("start")):
                edit = edits[index - 1]
                end = edit.source_end + max(end - edit.end, 0)
        return start, end
