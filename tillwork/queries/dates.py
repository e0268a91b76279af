"""Queries for newspaper dateline parsing, date ranges and date format inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.jobs.dates import list_range_days, normalize_newspaper_dates
from tillwork.operators import date_ranges, newspapers
from tillwork.operators.date_guessing import convert_dates
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import PARSED_RANGES, RANGE_DAYS
from tillwork.sources.tables import read_table, read_tables, table_path

_READINGS = r"""spaced AS (
    SELECT *, regexp_replace(date_text, '[\t-\r\x85\pZ]+', ' ', 'g') AS printed,
           regexp_extract(printed, '^[A-Za-z]+, (.*)$', 1) AS rest,
           lower(split_part(printed, ',', 1)) AS weekday
    FROM datelines
), shaped AS (
    SELECT *, CASE
               WHEN regexp_full_match(rest, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN 'month_first'
               WHEN regexp_full_match(rest, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{2}') THEN 'dotted'
               WHEN regexp_full_match(rest, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN 'day_first'
           END AS fitted,
           try_strptime(rest, ['%B %d, %Y', '%d.%m.%y', '%d %B %Y'])::DATE AS issue_date
    FROM spaced WHERE regexp_full_match(weekday, '(mon|tues|wednes|thurs|fri|satur|sun)day')
), readings AS (
    SELECT dateline_id, fitted, issue_date, weekday
    FROM shaped WHERE fitted IS NOT NULL AND year(issue_date) >= 1
)"""


def newspaper_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dateline using its newspaper's date format."""
    input_paths = table_path(data_dir, "datelines"), table_path(data_dir, "newspapers")
    return normalize_newspaper_dates(
        spark, *input_paths, new_scratch_path(spark, "newspaper-dates")
    )


NEWSPAPER_DATES_JOB_SQL = f"""
WITH {_READINGS}
SELECT dateline_id, source, layout, CASE WHEN fitted = layout THEN issue_date END AS issue_date
FROM datelines LEFT JOIN newspapers USING (source) LEFT JOIN readings USING (dateline_id)
"""


def newspaper_dates_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dateline using whichever supported date format matches."""
    parsed_df = newspapers.normalize_any_layout(
        read_table(spark, data_dir, "datelines")
    )
    return parsed_df.select("dateline_id", "layout", "issue_date")


NEWSPAPER_DATES_ANY_LAYOUT_SQL = f"""
WITH {_READINGS}
SELECT dateline_id, fitted AS layout, issue_date
FROM datelines LEFT JOIN readings USING (dateline_id)
"""


def newspaper_issue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no archived issue for each newspaper."""
    return newspapers.issue_gaps(
        *read_tables(spark, data_dir, "datelines", "newspapers")
    )


NEWSPAPER_ISSUE_GAPS_SQL = f"""
WITH issues AS (
    SELECT source, issue_date,
           lead(issue_date) OVER (PARTITION BY source ORDER BY issue_date) AS next_date
    FROM ({NEWSPAPER_DATES_JOB_SQL}) WHERE issue_date IS NOT NULL
)
SELECT source, issue_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - issue_date - 1)::INT AS missing_days
FROM issues WHERE next_date - issue_date > 1
"""


def newspaper_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed dates, unparseable dates, and format and weekday mismatches per newspaper."""
    return newspapers.audit_dates(
        *read_tables(spark, data_dir, "datelines", "newspapers")
    )


NEWSPAPER_DATE_AUDIT_SQL = f"""
WITH {_READINGS}
SELECT source, count(dateline_id) AS dateline_count, count(*) FILTER (fitted = layout) AS parsed,
       count(*) FILTER (fitted <> layout) AS other_layout,
       count(dateline_id) - count(fitted) AS unreadable,
       count(*) FILTER (fitted = layout AND weekday <> lower(dayname(issue_date))) AS wrong_weekday
FROM newspapers LEFT JOIN datelines USING (source) LEFT JOIN readings USING (dateline_id)
GROUP BY 1
"""


def newspaper_layout_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each newspaper's date format from its datelines, including unlisted newspapers."""
    return newspapers.infer_layouts(
        *read_tables(spark, data_dir, "datelines", "newspapers")
    )


NEWSPAPER_LAYOUT_GUESS_SQL = f"""
WITH {_READINGS}, votes AS (
    SELECT source, fitted, count(*) OVER (PARTITION BY source, fitted) AS agreeing
    FROM datelines JOIN readings USING (dateline_id) WHERE source IS NOT NULL
)
SELECT source, first(fitted ORDER BY agreeing DESC, fitted) AS guessed_layout, count(*) AS readable,
       max(agreeing) / count(*) AS agreement, layout AS listed_layout
FROM votes LEFT JOIN newspapers USING (source) GROUP BY source, layout
"""


def newspaper_century_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift future dates parsed from two-digit years back a century if the weekday matches."""
    return newspapers.repair_centuries(
        read_table(spark, data_dir, "datelines"), date.today()
    )


NEWSPAPER_CENTURY_REPAIR_SQL = f"""
WITH {_READINGS}, future AS (
    SELECT *, (issue_date - INTERVAL 100 YEAR)::DATE AS earlier
    FROM readings WHERE fitted = 'dotted' AND issue_date > current_date
)
SELECT dateline_id, source, issue_date,
       CASE WHEN weekday = lower(dayname(earlier)) THEN earlier END AS repaired_date,
       if(repaired_date IS NULL, 'unresolved', 'repaired') AS status
FROM datelines JOIN future USING (dateline_id)
"""


def date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the days in each date range and return them as a comma-separated list."""
    ranges_folder = table_path(data_dir, "date_ranges")
    return list_range_days(
        spark, ranges_folder, new_scratch_path(spark, "range-days")
    ).select(
        "range_id",
        F.array_size("days").alias("day_count"),
        F.array_join("days", ",").alias("day_list"),
    )


DATE_RANGE_JOB_SQL = f"""
WITH {RANGE_DAYS}
SELECT range_id, count(day_no)::INT AS day_count,
       coalesce(string_agg(calendar_day::VARCHAR, ',' ORDER BY day_no), '') AS day_list
FROM date_ranges LEFT JOIN range_days USING (range_id) GROUP BY 1
"""


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date range's parsed start date, end date and validation status."""
    return date_ranges.validate_ranges(read_table(spark, data_dir, "date_ranges"))


DATE_RANGE_CHECK_SQL = f"""
WITH {PARSED_RANGES}
SELECT *, CASE WHEN start_day <= end_day THEN 'ok' WHEN start_day > end_day THEN 'reversed'
               WHEN end_day IS NOT NULL THEN 'bad_start' WHEN start_day IS NOT NULL THEN 'bad_end'
               ELSE 'bad_both' END AS status
FROM parsed_ranges
"""


def date_range_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each date range into one row per day."""
    return date_ranges.expand_date_ranges(read_table(spark, data_dir, "date_ranges"))


DATE_RANGE_DAYS_SQL = (
    f"WITH {RANGE_DAYS} SELECT range_id, calendar_day, day_no FROM range_days"
)


def date_ranges_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date ranges that cover, start on and end on each day."""
    return date_ranges.ranges_per_day(read_table(spark, data_dir, "date_ranges"))


DATE_RANGES_PER_DAY_SQL = f"""
WITH {RANGE_DAYS}
SELECT calendar_day, count(*) AS covering, count(*) FILTER (calendar_day = start_day) AS starting,
       count(*) FILTER (calendar_day = end_day) AS ending
FROM range_days GROUP BY 1
"""


def date_range_month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each date range at month boundaries and compute each month's share of its days."""
    return date_ranges.split_by_month(read_table(spark, data_dir, "date_ranges"))


DATE_RANGE_MONTH_SPLIT_SQL = f"""
WITH {RANGE_DAYS}
SELECT range_id, left(calendar_day::VARCHAR, 7) AS month_label,
       left(calendar_day::VARCHAR, 4) || 'Q' || quarter(calendar_day) AS quarter_label,
       min(calendar_day) AS first_day, max(calendar_day) AS last_day, count(*)::INT AS day_count,
       count(*) / any_value(end_day - start_day + 1) AS range_share
FROM range_days GROUP BY 1, 2, 3
"""


def purchase_date_format_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates with the format inferred from all orders and report unparseable values."""
    orders = read_table(spark, data_dir, "shop_orders")
    return convert_dates(orders.select("seq", "purchase_date"), "purchase_date")
