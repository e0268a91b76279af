"""Compare line parsing with Python's csv and json modules. All malformed lines are synthetic."""

import csv
import io
import json

from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import apply_column_function, make_df, numbered
from tillwork.functions.records import csv_fields, null_if_missing
from tillwork.sources.purchase_log import decode_purchases

FIELDS = st.lists(
    st.text('a, "\\$1\t\x00я\U0001f600', max_size=6), min_size=1, max_size=4
)


def reference_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@given(st.lists(FIELDS, min_size=80, max_size=120))
def test_csv_fields_unquotes_values(records):
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        reference_csv_line(fields, quoting)
        for quoting in quoting_modes
        for fields in records
    ]
    assert apply_column_function(csv_fields, lines) == records * 2


def test_csv_fields_handles_blank_and_malformed_lines():
    assert apply_column_function(csv_fields, ["", "  ", "a,"]) == [
        [],
        ["  "],
        ["a", ""],
    ]
    assert (
        apply_column_function(csv_fields, ['a,"b', 'a,b"', '"a"b,c', 'a, "b"'])
        == [None] * 4
    )


def test_csv_fields_handles_very_long_line():
    fields = ['x",' * 100_000, *map(str, range(20_000))]
    assert apply_column_function(
        csv_fields, [reference_csv_line(fields, csv.QUOTE_MINIMAL)]
    ) == [fields]


def test_null_if_missing_matches_exact_null_markers_only():
    assert (
        apply_column_function(null_if_missing, ["", "NA", "N/A", "NULL", "null", "NaN"])
        == [None] * 6
    )
    assert apply_column_function(null_if_missing, [" ", "na", " NA", "None"]) == [
        " ",
        "na",
        " NA",
        "None",
    ]


def refuse_constant(name):
    raise ValueError(name)


def reference_decode(line):
    if not line.strip(" \t"):
        return "blank", None, None
    try:
        record = json.loads(line, parse_constant=refuse_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    if not {"user_id", "category"} <= record.keys():
        return "missing_key", None, None
    if not isinstance(record["user_id"], str) or not isinstance(
        record["category"], str | None
    ):
        return "wrong_type", None, None
    return "ok", record["user_id"], record["category"]


VALID_JSON = '{"user_id": "u", "category": "c"}'
KEYS = [
    '"user_id"',
    '"category"',
    '"user\\u005fid"',
    '"Category"',
    '"_corrupt_record"',
    "x",
]
VALUES = [
    '"a"',
    '""',
    '"}"',
    '"\\"\\n\\u044f"',
    '"7"',
    '"null"',
    "null",
    "7",
    "1e999",
    "true",
]
VALUES += ["[]", "-1e999", "1E5", '"1e5"', '"[1]"', '"_x"']
VALUES += [
    '{"category": "x"}',
    '{"a": 1, "a": 2}',
    "NaN",
    "01",
    "'a'",
    '"\t"',
    '"\\x"',
    "1.",
    "+1",
]
TRAILERS = [
    " ",
    "\t",
    ",",
    "]",
    "}",
    "] x",
    ",1",
    ", {}",
    VALID_JSON,
    " // note",
    "\x0c",
    "\x00",
    "null",
]
EDGE_CASE_LINES = [VALID_JSON + trailer for trailer in TRAILERS] + [
    trailer + VALID_JSON for trailer in TRAILERS
]
EDGE_CASE_LINES += [
    f"{VALID_JSON[:-1]}, {key}: {value}}}" for key in KEYS for value in VALUES
]
EDGE_CASE_LINES += [
    f"{{{key}: {value}, {VALID_JSON[1:]}" for key in KEYS for value in VALUES
]
EDGE_CASE_LINES += [f"{{{key}: {value}}}" for key in KEYS for value in VALUES]
EDGE_CASE_LINES += [
    VALID_JSON[:end] + suffix
    for end in range(len(VALID_JSON))
    for suffix in ("", "}", VALID_JSON)
]
EDGE_CASE_LINES += [
    *VALUES,
    *TRAILERS,
    VALID_JSON[:-1] + ",}",
    "\N{BYTE ORDER MARK}" + VALID_JSON,
]

JSON_MEMBERS = st.tuples(
    st.sampled_from(KEYS[:2] * 3 + KEYS), st.sampled_from(VALUES)
).map(": ".join)
JSON_OBJECTS = st.lists(JSON_MEMBERS, max_size=4).map(
    lambda pairs: "{" + ", ".join(pairs) + "}"
)


@example(EDGE_CASE_LINES)
@given(st.lists(JSON_OBJECTS, min_size=100, max_size=200))
def test_decode_purchases_matches_standard_json_parser(lines):
    decoded = decode_purchases(
        make_df("purchase_log", numbered({"log": [VALID_JSON, *lines]}))
    )
    actual = [
        (row.status, row.user_id, row.category) for row in sorted(decoded.collect())
    ]
    assert list(zip(lines, actual)) == [
        (line, reference_decode(line)) for line in lines
    ]
