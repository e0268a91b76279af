"""Strict parsing of individual CSV and JSON lines.

Spark's readers are permissive: they skip blank lines, repair malformed quotes, ignore content after
a JSON object and coerce numbers to strings. A load has to detect such lines to quarantine them, so
it reads raw text and parses it with these expressions.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in spreadsheet exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Patterns for a JSON string literal and for a stringified array, object, boolean or number.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRINGIFIED_VALUE = r'\A(?:[\[{"]|(?:true|false|[-+.eE0-9]++)\z)'

_CORRUPT_RECORD_COL = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}


def csv_fields(line: Column, separator: str = ",", multi_line: bool = False) -> Column:
    """Split one RFC 4180 line into an array of unquoted, untrimmed fields.

    Returns an empty array for an empty line and null for malformed quoting. Fields may contain LF
    only with ``multi_line``, which is slower.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} can't separate CSV fields")
    sep_regex = re.escape(separator)
    # Group 1 captures the contents of a quoted field, group 2 an unquoted field.
    field_regex = f'(?:"((?:[^"]++|"")*+)"|([^"{sep_regex}]*+))'
    # A single line contains no LF, so LF can safely replace the separators outside quotes.
    lf_delimited = F.regexp_replace(
        F.concat(F.lit(separator), line), sep_regex + field_regex, "\n$1$2"
    )
    unquoted = F.replace(F.substr(lf_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    fields = F.split(unquoted, "\n")
    if multi_line:
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(separator), line), F.lit(f"{sep_regex}({field_regex})")
        )
        fields = F.transform(raw_fields, _unquote)
    return (
        F.when(line == "", F.array())
        .when(~line.contains('"'), F.split(line, sep_regex))
        .when(line.rlike(rf"\A{field_regex}(?:{sep_regex}{field_regex})*+\z"), fields)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def to_csv_line(values: Sequence[Column], quote_all: bool = False) -> Column:
    """Build an RFC 4180 record, quoting values with a comma, quote or line break. Null is empty."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = reduce(or_, (text.contains(char) for char in ',"\r\n'))
        return quoted if quote_all else F.when(needs_quotes, quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))


def has_odd_quotes(line: Column) -> Column:
    """Check whether a CSV line leaves a quoted field open or closes one from an earlier line."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def null_if_missing(field: Column, words: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace ``field`` with null if it exactly matches one of the null markers in ``words``."""
    return F.when(~field.isin(*words), field)


def parse_json_fields(line: Column, schema: str) -> Column:
    """Parse the top-level fields of the JSON object that starts ``line`` into a ``schema`` struct.

    Duplicate keys resolve to the last value. The checks below use this struct as a fast path and
    re-parse only ambiguous lines.
    """
    return F.from_json(
        line, f"{schema}, {_CORRUPT_RECORD_COL} string", _STRICT_JSON_OPTIONS
    )


def is_json_object(line: Column, fields: Column) -> Column:
    """Check whether ``line`` is exactly one well-formed JSON object."""
    ends_at_first_brace = (
        F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1
    )
    is_simple_object = line.startswith("{") & ends_at_first_brace
    # Trailing content invalidates a wrapping array, extends it, or closes it before the appended 0.
    is_single_value = _has_json_array_length(line, "]", 1) & _has_json_array_length(
        line, ",0]", 2
    )
    return fields[_CORRUPT_RECORD_COL].isNull() & (
        is_simple_object | (line.rlike(r"\A[ \t\r\n]*\{") & is_single_value)
    )


def _has_json_array_length(line: Column, suffix: str, length: int) -> Column:
    return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix))).eqNullSafe(
        length
    )


def has_json_key(line: Column, fields: Column, key: str) -> Column:
    """Check whether the object has a top-level ``key``, even if its value is ``null``."""
    return fields[key].isNotNull() | F.array_contains(F.json_object_keys(line), key)


def is_json_string(line: Column, fields: Column, key: str) -> Column:
    """Check whether ``key`` holds a JSON string rather than a value Spark coerced to a string."""
    # Prefix every string literal, including keys, with an underscore; coerced values won't have it.
    prefixed = F.from_json(
        F.regexp_replace(line, _JSON_STRING, '"_$1"'), f"`_{key}` string"
    )
    is_ambiguous = fields[key].rlike(_STRINGIFIED_VALUE)
    return fields[key].isNotNull() & (
        ~is_ambiguous | prefixed[f"_{key}"].startswith("_")
    )
