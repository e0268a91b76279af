"""Operations on date ranges given as ``start_date`` and ``end_date`` strings.

A range is valid if both bounds are valid ISO dates and the start is not after the end. Bounds are
inclusive, and there is no limit on range length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import (
    date_range,
    days_between_inclusive,
    month_index,
    parse_iso_date,
)
from tillwork.operators.orders import with_period
from tillwork.plans.skew import repartition_across_tasks

# Long ranges are exploded in blocks of this many days, which are distributed across tasks.
DAYS_PER_BLOCK = 1024


def _parse_bounds(ranges: DataFrame) -> DataFrame:
    return ranges.select(
        "range_id",
        parse_iso_date(F.col("start_date")).alias("start_day"),
        parse_iso_date(F.col("end_date")).alias("end_day"),
    )


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Return each range's parsed ``start_day`` and ``end_day`` with a validation ``status``."""
    start, end = F.col("start_day"), F.col("end_day")
    status = (
        F.when(start.isNull() & end.isNull(), "bad_both")
        .when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(start > end, "reversed")
        .otherwise("ok")
    )
    return _parse_bounds(ranges).withColumn("status", status)


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Return the valid ranges with their parsed ``start_day`` and ``end_day``."""
    return _parse_bounds(ranges).filter(F.col("start_day") <= F.col("end_day"))


def list_days(ranges: DataFrame) -> DataFrame:
    """Return each range's ``days`` as an array of date strings, empty if the range is invalid."""
    days = date_range(F.col("start_date"), F.col("end_date"))
    return repartition_across_tasks(ranges, "range_id").select(
        "range_id", days.alias("days")
    )


def expand_date_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each valid range into one row per ``calendar_day``, with a 1-based ``day_no``."""
    day_count = days_between_inclusive(F.col("start_day"), F.col("end_day"))
    block_starts = F.sequence(F.lit(1), day_count, F.lit(DAYS_PER_BLOCK))
    blocks = filter_valid_ranges(ranges).withColumn(
        "block_start", F.explode(block_starts)
    )
    block_end = F.least(F.col("block_start") + (DAYS_PER_BLOCK - 1), day_count)
    calendar_day = F.date_add("start_day", F.col("day_no") - 1)
    return (
        repartition_across_tasks(blocks, "range_id", "block_start")
        .withColumn("day_no", F.explode(F.sequence("block_start", block_end)))
        .select("range_id", calendar_day.alias("calendar_day"), "day_no")
    )


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split each valid range into one row per month, with its day count and share of the range."""
    offsets = F.sequence(
        F.lit(0), month_index(F.col("end_day")) - month_index(F.col("start_day"))
    )
    month = F.add_months(F.trunc("start_day", "month"), F.col("months_in"))
    first_day = F.greatest("start_day", month)
    last_day = F.least("end_day", F.last_day(month))
    day_count = days_between_inclusive(F.col("first_day"), F.col("last_day"))
    monthly_ranges = (
        repartition_across_tasks(filter_valid_ranges(ranges), "range_id")
        .withColumn("months_in", F.explode(offsets))
        .withColumns({"first_day": first_day, "last_day": last_day})
    )
    return with_period(monthly_ranges, "first_day", "month", "quarter").select(
        "range_id",
        "month_label",
        "quarter_label",
        "first_day",
        "last_day",
        day_count.alias("day_count"),
        (
            day_count / days_between_inclusive(F.col("start_day"), F.col("end_day"))
        ).alias("range_share"),
    )


def ranges_per_day(ranges: DataFrame) -> DataFrame:
    """Count the valid ranges that cover, start on and end on each day, omitting uncovered days.

    Uses a sweep line instead of exploding the ranges. Starts and ends are counted per day, and a
    running sum over those days (at most 3.7 million) gives the number of ranges still open.
    """
    endpoints = F.posexplode(F.array("start_day", "end_day")).alias("is_end", "day")
    events = (
        filter_valid_ranges(ranges)
        .select(endpoints)
        .groupBy("day")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    day_window = Window.orderBy("day")
    until = F.when(F.col("still_open") > 0, F.date_sub("next_day", 1)).otherwise(
        F.col("day")
    )
    is_event_day = F.col("calendar_day") == F.col("day")
    start_count = F.when(is_event_day, F.col("starts")).otherwise(0)
    end_count = F.when(is_event_day, F.col("ends")).otherwise(0)
    return (
        events.withColumn(
            "still_open", F.sum(F.col("starts") - F.col("ends")).over(day_window)
        )
        .withColumn("next_day", F.lead("day").over(day_window))
        .withColumn("calendar_day", F.explode(F.sequence("day", until)))
        .select(
            "calendar_day",
            (F.col("still_open") + end_count).alias("covering"),
            start_count.alias("starting"),
            end_count.alias("ending"),
        )
    )
