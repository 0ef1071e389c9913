"""Date parsing, and time bucketing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayledger.functions.text import strip

WINDOW_SECONDS = 300
_DAY_SECONDS = 86_400

# Supported sheet date formats. Year first: year-month-day and year/month/day. Day first:
# day/month/year, day-month-year and day.month.year.
_YEAR_FIRST_PATTERN = r"\A((?!0000)\d{4})([-/])(\d\d?)\2(\d\d?)\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)([-/.])(\d\d?)\2((?!0000)\d{4})\z"


def parse_source_date(text: Column) -> Column:
    """Parse ``yyyy[-M[-d]]``, ignoring padding and a trailing time. Return null if invalid."""
    return F.when(text.rlike(r"\A\s*\d{4}(?!\d)"), text.try_cast("date"))


def parse_sheet_date(text: Column) -> Column:
    """Parse a calendar date in one of the five sheet formats. Return null if invalid."""
    trimmed = strip(text)
    iso_date = F.when(
        trimmed.rlike(_YEAR_FIRST_PATTERN), F.replace(trimmed, F.lit("/"), F.lit("-"))
    ).when(
        trimmed.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$4-$3-$1"),
    )
    return iso_date.try_cast("date")


def window_start(ts: Column | str) -> Column:
    """Return the start of the epoch-aligned five-minute window containing the timestamp."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, WINDOW_SECONDS))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))
