"""Jobs that parse human-readable date strings into calendar dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.date_ranges import list_days
from tillwork.operators.newspapers import normalize_dates
from tillwork.plans.scratch import cached
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.tables import read_with_table_schema, write_table


def normalize_newspaper_dates(
    spark: SparkSession,
    datelines_folder: str,
    newspapers_folder: str,
    output_folder: str,
) -> DataFrame:
    """Parse datelines into calendar dates using each newspaper's date format.

    Writes ``dates`` (all datelines) and ``unreadable`` (the strings that failed to parse).
    """
    require_no_overlap(spark, output_folder, datelines_folder, newspapers_folder)
    datelines = read_with_table_schema(spark, datelines_folder, "datelines")
    newspapers = read_with_table_schema(spark, newspapers_folder, "newspapers")
    is_unparseable = F.col("issue_date").isNull()
    normalized = normalize_dates(datelines, newspapers).select(
        "dateline_id",
        "source",
        "layout",
        "issue_date",
        F.when(is_unparseable, F.col("date_text")).alias("date_text"),
    )
    with cached(normalized):
        write_table(
            normalized.filter(is_unparseable).drop("issue_date"),
            f"{output_folder}/unreadable",
        )
        return write_table(normalized.drop("date_text"), f"{output_folder}/dates")


def list_range_days(
    spark: SparkSession, ranges_folder: str, output_folder: str
) -> DataFrame:
    """Expand each date range into a list of days; an invalid range gives an empty list.

    Writes ``days``.
    """
    require_no_overlap(spark, output_folder, ranges_folder)
    ranges = read_with_table_schema(spark, ranges_folder, "date_ranges")
    return write_table(list_days(ranges), f"{output_folder}/days")
