"""Whitespace cleanup, accent removal and text key normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as a regex character class and as literal characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARACTERS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Spark has no built-in Unicode normalization function, but bundles ICU for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARACTERS))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")


def has_non_ascii(text: Column) -> Column:
    return F.octet_length(text) > F.length(text)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace to one space. Blank text becomes null."""
    return null_if_empty(F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def _decompose(text: Column, compatibility: bool) -> Column:
    """Apply NFKD if ``compatibility``, else NFD. ASCII is unaffected, so it skips the ICU call."""
    decomposed = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), text, F.lit(compatibility)
    )
    return F.when(has_non_ascii(text), decomposed).otherwise(text)


def strip_accents(text: Column) -> Column:
    """Remove precomposed and combining diacritics, preserving case and whitespace."""
    return F.regexp_replace(_decompose(text, compatibility=False), r"\p{M}+", "")


def fold(text: Column) -> Column:
    """Normalize text to a snake-case ASCII key: ``" Método-Pago: "`` becomes ``metodo_pago``.

    Folds accents, character width, ligatures and case. Whitespace, hyphens, dots, slashes and
    underscores separate words; other non-alphanumerics are removed. Null becomes an empty string.
    """
    decomposed = _decompose(text, compatibility=True)
    cleaned = F.regexp_replace(
        decomposed, rf"[^A-Za-z0-9_./\-{WHITESPACE_PATTERN}]+", ""
    )
    underscored = F.regexp_replace(cleaned, "[^A-Za-z0-9]+", "_")
    return F.coalesce(F.lower(F.btrim(underscored, F.lit("_"))), F.lit(""))
