"""Format inference and parsing for date columns of unknown format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import is_non_empty, total
from tillwork.functions.date_formats import DATE_FORMATS, parse_date


def rank_date_formats(df: DataFrame, column: str) -> list[str]:
    """Return the known formats that parse any value in ``column``, by descending match count.

    All rows are checked, so a single day above 12 distinguishes day-first from month-first. Each
    distinct string is parsed only once.
    """
    count_exprs = [
        total(F.when(parse_date(F.col(column), fmt).isNotNull(), F.col("count")))
        for fmt in DATE_FORMATS
    ]
    counts = dict(
        zip(DATE_FORMATS, df.groupBy(column).count().agg(*count_exprs).first())
    )
    return sorted((fmt for fmt in counts if counts[fmt]), key=lambda fmt: -counts[fmt])


def convert_dates(df: DataFrame, column: str) -> DataFrame:
    """Infer the best-matching ``date_format`` for ``column`` and add it with the ``parsed_date``.

    ``status`` is ``converted``, ``missing`` (null or empty), ``other_format`` or ``unreadable``.
    Values in other formats are not converted, since ``01/02/2024`` on its own is ambiguous.
    For these, ``suggested_format`` is the most common format that would parse the value.
    """
    text = F.col(column)
    parsed_date = F.col("parsed_date")
    best_fmt, *other_fmts = rank_date_formats(df, column) or [None]
    null_fmt = F.lit(None).cast("string")
    matches = [F.when(parse_date(text, fmt).isNotNull(), fmt) for fmt in other_fmts]
    status = (
        F.when(parsed_date.isNotNull(), "converted")
        .when(~is_non_empty(text), "missing")
        .when(F.col("suggested_format").isNotNull(), "other_format")
        .otherwise("unreadable")
    )
    return (
        df.withColumn("date_format", F.lit(best_fmt).cast("string"))
        .withColumn(
            "parsed_date",
            parse_date(text, best_fmt) if best_fmt else F.lit(None).cast("date"),
        )
        .withColumn(
            "suggested_format",
            F.when(parsed_date.isNull(), F.coalesce(*matches, null_fmt)),
        )
        .withColumn("status", status)
    )
