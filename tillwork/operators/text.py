"""Line counting and splitting for text columns. Only LF is treated as a line terminator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.text import line_count, newline_count


def with_line_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``newline_count`` and ``line_count`` for ``text_col``; both are null for null text."""
    text = F.col(text_col)
    return df.withColumns(
        {"newline_count": newline_count(text), "line_count": line_count(text)}
    )


def split_lines(text_files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into rows of ``file_name``, 1-based ``line_no`` and ``line``."""
    text = F.col("file_text")
    lines = F.slice(F.split(text, "\n"), 1, line_count(text).cast("int"))
    return text_files.select(
        "file_name", F.posexplode(lines).alias("index", "line")
    ).select("file_name", (F.col("index") + 1).cast("long").alias("line_no"), "line")
