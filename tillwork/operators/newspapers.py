"""Date parsing, layout inference and data quality checks for a newspaper archive."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.basics import most_frequent, total
from tillwork.functions.datelines import (
    has_matching_weekday,
    detect_date_format,
    parse_dotted,
    parse_ymd,
    normalize_to_ymd,
)
from tillwork.functions.dates import days_between_inclusive
from tillwork.plans.joins import Lookup
from tillwork.plans.projection import with_computed


def _with_issue_date(datelines: DataFrame, layout_col: str) -> DataFrame:
    ymd_text = normalize_to_ymd(F.col("date_text"), F.col(layout_col))
    normalized_df = datelines.withColumn("issue_date", ymd_text)
    return with_computed(normalized_df, "issue_date", parse_ymd(F.col("issue_date")))


def _layout_lookup(newspapers: DataFrame) -> Lookup:
    return Lookup(newspapers.select("source", "layout"), "source")


def _distinct_texts(datelines: DataFrame, newspapers: DataFrame) -> DataFrame:
    """Deduplicate and count each listed newspaper's date strings so that each is parsed once."""
    text_counts = datelines.groupBy("source", "date_text").count()
    return _layout_lookup(newspapers).join(
        text_counts, "inner", spread_by=["date_text"]
    )


def normalize_dates(datelines: DataFrame, newspapers: DataFrame) -> DataFrame:
    """Add each newspaper's ``layout`` and use it to parse ``date_text`` into ``issue_date``.

    All rows are kept. Both columns are null for an unlisted newspaper, and ``issue_date`` is null
    if the text doesn't match the layout.
    """
    joined_df = _layout_lookup(newspapers).join(
        datelines, "left", spread_by=["dateline_id"]
    )
    return _with_issue_date(joined_df, "layout")


def normalize_any_layout(datelines: DataFrame, layout_col: str = "layout") -> DataFrame:
    """Add ``issue_date`` and the detected layout as ``layout_col``, both null if parsing fails."""
    df = _with_issue_date(
        datelines.withColumn(layout_col, detect_date_format(F.col("date_text"))),
        layout_col,
    )
    return df.withColumn(
        layout_col, F.when(F.col("issue_date").isNotNull(), F.col(layout_col))
    )


def issue_gaps(datelines: DataFrame, newspapers: DataFrame) -> DataFrame:
    """Find the date ranges with no issue between each newspaper's first and last issue.

    The window runs over distinct dates, so partition size is bounded even for the largest paper.
    """
    next_issue = F.lead("issue_date").over(
        Window.partitionBy("source").orderBy("issue_date")
    )
    return (
        _with_issue_date(_distinct_texts(datelines, newspapers), "layout")
        .filter(F.col("issue_date").isNotNull())
        .select("source", "issue_date")
        .distinct()
        .select(
            "source",
            F.date_add("issue_date", 1).alias("gap_start"),
            F.date_sub(next_issue, 1).alias("gap_end"),
        )
        .withColumn(
            "missing_days", days_between_inclusive(F.col("gap_start"), F.col("gap_end"))
        )
        .filter(F.col("missing_days") > 0)
    )


def audit_dates(datelines: DataFrame, newspapers: DataFrame) -> DataFrame:
    """Count parsed, other-layout, unparseable and wrong-weekday datelines per listed newspaper."""
    is_parsed = F.col("fitted") == F.col("layout")
    checks = {
        "dateline_count": F.lit(True),
        "parsed": is_parsed,
        "other_layout": ~is_parsed,
        "unreadable": F.col("fitted").isNull(),
        "wrong_weekday": is_parsed
        & ~has_matching_weekday(F.col("date_text"), F.col("issue_date")),
    }
    counts = (
        normalize_any_layout(_distinct_texts(datelines, newspapers), "fitted")
        .groupBy("source")
        .agg(
            *(
                total(F.when(check, F.col("count"))).alias(name)
                for name, check in checks.items()
            )
        )
    )
    return newspapers.select("source").join(counts, "source", "left").fillna(0)


def infer_layouts(datelines: DataFrame, newspapers: DataFrame) -> DataFrame:
    """Infer each newspaper's most common date layout, to backfill and validate ``newspapers``.

    ``listed_layout`` is null for an unlisted newspaper. Those with no parseable date are omitted.
    """
    counts = (
        datelines.filter(F.col("source").isNotNull())
        .groupBy("source", "date_text")
        .count()
    )
    layout = F.col("layout")
    match_count = F.col("votes")
    inferred_layouts = (
        normalize_any_layout(counts)
        .filter(layout.isNotNull())
        .groupBy("source", "layout")
        .agg(F.sum("count").alias("votes"))
        .groupBy("source")
        .agg(
            most_frequent(layout, match_count, layout).alias("guessed_layout"),
            F.sum(match_count).alias("readable"),
            (F.max(match_count) / F.sum(match_count)).alias("agreement"),
        )
    )
    listed_layouts = newspapers.select("source", layout.alias("listed_layout"))
    return inferred_layouts.join(listed_layouts, "source", "left")


def repair_centuries(datelines: DataFrame, as_of: date) -> DataFrame:
    """Return century corrections for datelines whose two-digit year parses to after ``as_of``.

    ``68`` parses as 2068, but in an archive it means 1968. If the printed weekday matches the date
    100 years earlier, that date is the ``repaired_date`` and ``status`` is ``repaired``. Otherwise
    the dateline has some other error, so ``repaired_date`` is null and ``status`` is ``unresolved``.
    """
    text = F.col("date_text")
    day = F.col("issue_date")
    candidate = F.add_months(day, -100 * 12)
    is_match = has_matching_weekday(text, candidate) & (
        F.dayofmonth(candidate) == F.dayofmonth(day)
    )
    return (
        with_computed(datelines, "issue_date", parse_dotted(text))
        .filter(day > as_of)
        .select(
            "dateline_id",
            "source",
            "issue_date",
            F.when(is_match, candidate).alias("repaired_date"),
            F.when(is_match, "repaired").otherwise("unresolved").alias("status"),
        )
    )
