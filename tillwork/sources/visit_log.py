"""Decoder for the visit log: CSV with an arbitrary header, then a user and a source per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwork.sources.csv_files import join_quoted_lines, split_records
from tillwork.sources.rejects import is_ok, line_if_rejected

VISIT_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("source", StringType())]
)


def decode_visits(lines: DataFrame, multi_line: bool = False) -> DataFrame:
    """Parse every line after the header, mapping its fields to ``VISIT_SCHEMA`` by position.

    A line is ``ok`` if it has exactly two fields; otherwise its values are null. Empty fields are
    read as empty strings, and tokens such as ``NA`` are kept as text. With ``multi_line``, quoted
    fields may contain line breaks.
    """
    value_columns = [
        F.when(is_ok(), F.get("fields", i).cast(field.dataType)).alias(field.name)
        for i, field in enumerate(VISIT_SCHEMA)
    ]
    records = join_quoted_lines(lines) if multi_line else lines
    return split_records(records, len(VISIT_SCHEMA), multi_line=multi_line).select(
        "file_name", "line_no", "status", *value_columns, line_if_rejected()
    )
