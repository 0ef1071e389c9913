"""Parsing, aggregation and comparison of monetary amounts."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayledger.functions.text import has_non_ascii

_END_OF_SCRIPT_PLANES = 0x20000


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, keeping the double type."""
    return F.round(amount * 100)


def money_sum(amount_col: str, where: str = "true") -> Column:
    """Sum a column over the rows matching a SQL predicate and round the result to cents.

    Over billions of rows, a plain sum of doubles accumulates whole cents of nondeterministic
    floating-point error. Whole cents sum exactly in a double regardless of order, so they are
    aggregated separately from fractional cents. Returns null if there are no values.
    """
    cents_expr = f"if({where}, {amount_col} * 100, NULL)"
    whole_sum = f"sum(rint({cents_expr}))"
    fractional_sum = f"sum({cents_expr} - rint({cents_expr}))"
    return F.expr(f"round({whole_sum} + nanvl({fractional_sum}, 0D)) / 100")


def money_sum_or_zero(amount_col: str, where: str = "true") -> Column:
    return F.zeroifnull(money_sum(amount_col, where))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(part * 100.0, total)


def sums_match(actual: Column, expected: Column) -> Column:
    """Check whether the sums match within one cent or 1e-9 of ``actual``, whichever is larger."""
    return F.abs(to_cents(actual - expected)) <= F.greatest(
        F.lit(1.0), F.abs(to_cents(actual)) * 1e-9
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(
        filter(str.isdecimal, map(chr, range(0x80, _END_OF_SCRIPT_PLANES)))
    )
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def parse_sheet_amount(text: Column) -> Column:
    """Parse an amount, ignoring currency symbols. Return null if it is not numeric.

    A comma is the decimal separator when it is the last separator and either follows a dot or has
    at most two characters after it. Otherwise the dot is, and commas are thousands separators.
    """
    translated = F.when(
        has_non_ascii(text), F.translate(text, *_build_digit_translation())
    )
    numeric_text = F.regexp_replace(translated.otherwise(text), r"[^0-9,.\-]+", "")
    has_decimal_comma = numeric_text.rlike(r",[^.,]{0,2}\z|\A[^.]*+\..*,[^.,]*+\z")
    normalized = F.when(
        has_decimal_comma, F.translate(numeric_text, ",.", ".")
    ).otherwise(F.replace(numeric_text, F.lit(",")))
    return F.round(normalized.try_cast("double"), 2)
