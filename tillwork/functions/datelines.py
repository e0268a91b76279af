"""Parsing of newspaper datelines: a weekday name, then a date in a newspaper-specific format.

Spark's date patterns can't parse weekday names and map every two-digit year to the 2000s, so the
formats are regular expressions. Names are case-insensitive, a space matches any run of Unicode
whitespace, and the weekday must be a valid name but does not have to match the date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.dates import parse_iso_date

# English weekday and month names, in calendar order.
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
MONTHS = (
    "january february march april may june july august september october november december"
).split()

# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s (the POSIX rule).
CENTURY_PIVOT = 69

_DAY = "(?<day>[0-9]{1,2})"
_MONTH = "(?<month>[0-9]{1,2})"
_MONTH_NAME = "(?<month>[a-z]++)"
_YEAR = "(?<year>[0-9]{4})"
_SHORT_YEAR = "(?<year>[0-9]{2})"

# Pattern for the text after the weekday and comma, by format name.
DATE_FORMATS = {
    "month_first": f"{_MONTH_NAME} {_DAY}, {_YEAR}",
    "dotted": rf"{_DAY}\.{_MONTH}\.{_SHORT_YEAR}",
    "day_first": f"{_DAY} {_MONTH_NAME} {_YEAR}",
}


def _build_format_regex(format_name: str) -> str:
    pattern = f"(?:{'|'.join(WEEKDAYS)}), {DATE_FORMATS[format_name]}".replace(
        " ", r"\p{IsWhite_Space}++"
    )
    return rf"(?i)\A{pattern}\z"


def _extract_ymd(text: Column, format_name: str) -> Column:
    """Extract the raw date parts as ``year-month-day`` if ``text`` matches the named format."""
    pattern = _build_format_regex(format_name)
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    )


def _position_in(names: list[str], name: Column) -> Column:
    return F.find_in_set(F.lower(name), F.lit(",".join(names)))


def parse_ymd(ymd: Column) -> Column:
    """Parse a ``normalize_to_ymd`` result into a date, or null if the date is invalid."""
    year, month, day = (F.get(F.split(ymd, "-"), index) for index in range(3))
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= str(CENTURY_PIVOT), "19")
        .otherwise("20")
    )
    month_from_name = _position_in(MONTHS, month).cast("string")
    month_no = F.when(F.length(month) <= 2, month).otherwise(month_from_name)
    return parse_iso_date(
        F.concat(century, year, F.lit("-"), month_no, F.lit("-"), day)
    )


def parse_month_first(text: Column) -> Column:
    """Parse a date like ``Tuesday, March 5, 1996``; return null if invalid."""
    return parse_ymd(_extract_ymd(text, "month_first"))


def parse_dotted(text: Column) -> Column:
    """Parse a date like ``Tuesday, 05.03.96`` (day, month, year); return null if invalid."""
    return parse_ymd(_extract_ymd(text, "dotted"))


def parse_day_first(text: Column) -> Column:
    """Parse a date like ``Tuesday, 5 March 1996``; return null if invalid."""
    return parse_ymd(_extract_ymd(text, "day_first"))


def normalize_to_ymd(text: Column, format_name: Column) -> Column:
    """Return the raw date parts as ``year-month-day``, or null if ``text`` isn't in the format.

    Store the result in its own column before calling ``parse_ymd``, which references it many times.
    """
    return F.coalesce(
        *(
            F.when(format_name == name, _extract_ymd(text, name))
            for name in DATE_FORMATS
        )
    )


def detect_date_format(text: Column) -> Column:
    """Return the name of the format that ``text`` matches, even if the date itself is invalid."""
    return F.coalesce(
        *(F.when(text.rlike(_build_format_regex(name)), name) for name in DATE_FORMATS)
    )


def has_matching_weekday(text: Column, day: Column) -> Column:
    """Check whether the weekday at the start of ``text`` matches the weekday of ``day``."""
    return _position_in(WEEKDAYS, F.substring_index(text, ",", 1)) == F.weekday(day) + 1
