"""ISO dates, calendar periods and date ranges. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day; month and day may be unpadded, and year 0000 is rejected.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse the entire, untrimmed ``text`` as year-month-day; return null if invalid.

    A plain cast would also accept a year on its own, padding and trailing text.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def month_label(day: Column) -> Column:
    """Return the month of ``day`` as a sortable label such as ``2024-03``."""
    return F.substring(day.cast("string"), 1, 7)


def quarter_label(day: Column) -> Column:
    """Return the calendar quarter of ``day`` as a sortable label such as ``2024Q1``."""
    year = F.lpad(F.year(day).cast("string"), 4, "0")
    return F.concat(year, F.lit("Q"), F.quarter(day).cast("string"))


PERIOD_LABELS = {"month": month_label, "quarter": quarter_label}


def calendar_periods(day: Column) -> Column:
    """Return the month and quarter of ``day`` as an array of (``grain``, ``label``) structs."""
    return F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), label_fn(day).alias("label"))
            for grain, label_fn in PERIOD_LABELS.items()
        )
    )


def month_index(day: Column) -> Column:
    """Return a sequential month index for ``day``; consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def days_between_inclusive(start_date: Column, end_date: Column) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def date_range(start: Column, end: Column) -> Column:
    """Return the dates between the strings ``start`` and ``end`` as an array of ``YYYY-MM-DD``.

    Both bounds are inclusive. An unparseable bound or a reversed range gives an empty array.
    """
    start_date = parse_iso_date(start)
    end_date = parse_iso_date(end)
    days = F.when(start_date <= end_date, F.sequence(start_date, end_date)).otherwise(
        F.array()
    )
    return days.cast("array<string>")
