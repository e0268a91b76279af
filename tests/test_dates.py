"""Tests for dateline and ISO date parsing, period labels, date ranges and format inference."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import apply_column_function, as_multiset, make_df
from tillwork.functions.datelines import (
    parse_day_first,
    parse_dotted,
    parse_month_first,
)
from tillwork.functions.dates import (
    date_range,
    month_label,
    parse_iso_date,
    quarter_label,
)
from tillwork.operators.date_guessing import convert_dates, rank_date_formats
from tillwork.operators.date_ranges import expand_date_ranges, ranges_per_day
from tillwork.operators.newspapers import repair_centuries
from tillwork.queries.dates import purchase_date_format_guess

DATE_LISTS = st.lists(st.dates(), min_size=50, max_size=100)


def test_each_parser_accepts_only_its_format():
    texts = [
        "Wednesday, October 2, 2002",
        "Friday, 11.10.13",
        "Thursday, 18 August 1977",
    ]
    assert apply_column_function(parse_month_first, texts) == [
        date(2002, 10, 2),
        None,
        None,
    ]
    assert apply_column_function(parse_dotted, texts) == [
        None,
        date(2013, 10, 11),
        None,
    ]
    assert apply_column_function(parse_day_first, texts) == [
        None,
        None,
        date(1977, 8, 18),
    ]


@given(DATE_LISTS)
def test_formatted_dates_round_trip(days):
    assert (
        apply_column_function(
            parse_month_first, [f"{d:%A, %B} {d.day}, {d.year:04}" for d in days]
        )
        == days
    )
    assert (
        apply_column_function(
            parse_day_first, [f"{d:%A,  %d %B} {d.year:04}".upper() for d in days]
        )
        == days
    )


def test_two_digit_years_pivot_at_69():
    texts = [f"Monday, 18.08.{year}" for year in ("68", "69", "99", "00")]
    assert [day.year for day in apply_column_function(parse_dotted, texts)] == [
        2068,
        1969,
        1999,
        2000,
    ]


def test_weekday_must_be_valid_but_need_not_match_date():
    texts = ["Monday, October 2, 2002", "Funday, October 2, 2002", "October 2, 2002"]
    assert apply_column_function(parse_month_first, texts) == [
        date(2002, 10, 2),
        None,
        None,
    ]


def test_iso_parser_accepts_unpadded_and_rejects_invalid_dates():
    assert apply_column_function(parse_iso_date, ["2022-1-3", "0001-01-01"]) == [
        date(2022, 1, 3),
        date.min,
    ]
    invalid_dates = [
        "2022",
        "2022-02-30",
        "2022-001-003",
        "0000-01-03",
        "2022-01-03T",
        "2022-01-03\n",
        None,
    ]
    assert apply_column_function(parse_iso_date, invalid_dates) == [None] * len(
        invalid_dates
    )


def test_period_labels():
    texts = ["2023-9-30", "2023-10-01", "0099-01-01", None]
    months = apply_column_function(
        lambda text: month_label(parse_iso_date(text)), texts
    )
    quarters = apply_column_function(
        lambda text: quarter_label(parse_iso_date(text)), texts
    )
    assert months == ["2023-09", "2023-10", "0099-01", None]
    assert quarters == ["2023Q3", "2023Q4", "0099Q1", None]


def test_date_range_is_inclusive_and_empty_for_invalid_bounds():
    end_dates = ["2022-01-03", "2022-1-1", "2021-12-31", "soon", None]
    three_days = ["2022-01-01", "2022-01-02", "2022-01-03"]
    actual = apply_column_function(
        lambda end: date_range(F.lit("2022-01-01"), end), end_dates
    )
    assert actual == [three_days, three_days[:1], [], [], []]


def test_expands_maximum_date_range():
    ranges_df = make_df("date_ranges", [(1, "0001-01-01", "9999-12-31")])
    stats_df = expand_date_ranges(ranges_df).agg(
        F.count("*"),
        F.count_distinct("calendar_day"),
        F.max("day_no"),
        F.max("calendar_day"),
    )
    assert tuple(stats_df.first()) == (*[date.max.toordinal()] * 3, date.max)


@given(
    st.lists(st.tuples(st.integers(0, 80), st.integers(-2, 6)), min_size=5, max_size=25)
)
def test_ranges_per_day_matches_brute_force(spans):
    base_date = date(2024, 2, 1)
    periods = [
        (base_date + timedelta(offset), base_date + timedelta(offset + length))
        for offset, length in spans
    ]
    valid_periods = [(start, end) for start, end in periods if start <= end]
    expected = [
        (
            day,
            sum(start <= day <= end for start, end in valid_periods),
            sum(start == day for start, _ in valid_periods),
            sum(end == day for _, end in valid_periods),
        )
        for day in (base_date + timedelta(offset) for offset in range(90))
    ]
    ranges_df = make_df(
        "date_ranges", [(i, *map(str, bounds)) for i, bounds in enumerate(periods)]
    )
    assert as_multiset(ranges_per_day(ranges_df)) == as_multiset(
        row for row in expected if row[1]
    )


@pytest.mark.parametrize(
    ("texts", "best"),
    [
        (["01/02/2024", "03/04/2024"], "MM/dd/yyyy"),
        (["01/02/2024", "03/04/2024", "13/04/2024"], "dd/MM/yyyy"),
        (["2024-01-01", "2024-01-02", "20240103", "20240103", "20240103"], "yyyyMMdd"),
        (
            ["2024-01-01T10:30", "2024-01-01 23:59:59.5", "2024-01-01"],
            "yyyy-MM-dd HH:mm:ss",
        ),
    ],
)
def test_format_inference_uses_all_rows(texts, best):
    assert rank_date_formats(make_df("text string", zip(texts)), "text")[0] == best


def test_nonmatching_values_are_reported_instead_of_converted():
    expected = [
        ("31.01.2024", "dd.MM.yyyy", date(2024, 1, 31), None, "converted"),
        ("1.2.2024", "dd.MM.yyyy", date(2024, 2, 1), None, "converted"),
        ("2024-01-31", "dd.MM.yyyy", None, "yyyy-MM-dd", "other_format"),
        ("30.02.2024", "dd.MM.yyyy", None, None, "unreadable"),
        ("", "dd.MM.yyyy", None, None, "missing"),
        (None, "dd.MM.yyyy", None, None, "missing"),
    ]
    input_df = make_df("text string", [row[:1] for row in expected])
    assert as_multiset(convert_dates(input_df, "text")) == as_multiset(expected)


def test_inferred_format_is_null_when_none_matches():
    converted_df = convert_dates(make_df("text string", [("soon",)]), "text")
    assert as_multiset(converted_df) == as_multiset(
        [("soon", None, None, None, "unreadable")]
    )


def test_infers_iso_format_for_sample_purchase_dates(spark, shop_dir):
    rows = purchase_date_format_guess(spark, shop_dir).collect()
    converted = [row for row in rows if row.status == "converted"]
    assert {row.date_format for row in rows} == {"yyyy-MM-dd"}
    assert len(converted) > 0.9 * len(rows)
    for row in converted:
        assert row.parsed_date == date(*map(int, row.purchase_date.split("-")))


def test_repairs_century_of_dotted_dates_only_after_as_of_date():
    # 12 October was a Saturday in 2013 and a Sunday in 1913.
    texts = ["Friday, 11.10.13", "Sunday, 12.10.13", "Saturday, 12.10.13"]
    datelines_df = make_df(
        "datelines", [(i, "Post", text) for i, text in enumerate(texts)]
    )
    assert as_multiset(
        repair_centuries(datelines_df, as_of=date(2013, 10, 11))
    ) == as_multiset(
        [
            (1, "Post", date(2013, 10, 12), date(1913, 10, 12), "repaired"),
            (2, "Post", date(2013, 10, 12), None, "unresolved"),
        ]
    )
