"""Line counting and text formatting. Only LF is treated as a line terminator."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def newline_count(text: Column) -> Column:
    """Count the LF characters in ``text``, like ``wc -l``."""
    without_newlines = F.replace(text, F.lit("\n"), F.lit(""))
    return (F.octet_length(text) - F.octet_length(without_newlines)).cast("long")


def line_count(text: Column) -> Column:
    """Count the lines in ``text``, including a final line with no trailing LF."""
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return newline_count(text) + has_unterminated_line.cast("long")


def escape_line_breaks(text: Column) -> Column:
    """Escape backslashes and line breaks in ``text`` for line-based logs."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def format_purchase_line(user_id: Column, category: Column) -> Column:
    """Format a lookup entry as ``user 'category'``, rendering a null category as ``None``."""
    return F.format_string("%s '%s'", user_id, F.coalesce(category, F.lit("None")))
