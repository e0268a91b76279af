"""Decoder for the purchase log: JSON lines with the keys ``user_id`` and ``category``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.records import (
    has_json_key,
    is_json_object,
    is_json_string,
    parse_json_fields,
)
from tillwork.plans.projection import with_computed
from tillwork.sources.lines import drop_header_lines
from tillwork.sources.rejects import OK, is_ok, line_if_rejected

PURCHASE_SCHEMA = "user_id string, category string"


def decode_purchases(lines: DataFrame) -> DataFrame:
    """Parse lines into ``status``, ``user_id`` and ``category``, skipping each file's first line.

    ``status`` is the first match among ``blank``, ``malformed`` (not exactly one standard
    JSON object), ``missing_key``, ``wrong_type`` (the ID must be a string, the category a string
    or null) and ``ok``. The parsed fields are null unless the status is ``ok``.
    """
    line, record = F.col("line"), F.col("record")
    user_id = record["user_id"]
    category = record["category"]
    has_keys = has_json_key(line, record, "user_id") & has_json_key(
        line, record, "category"
    )
    is_valid_category = category.isNull() | is_json_string(line, record, "category")
    has_valid_types = is_json_string(line, record, "user_id") & is_valid_category
    non_object_status = F.when(line.rlike(r"\A[ \t]*\z"), "blank").otherwise(
        "malformed"
    )
    status = (
        F.when(~is_json_object(line, record), non_object_status)
        .when(~has_keys, "missing_key")
        .when(~has_valid_types, "wrong_type")
        .otherwise(OK)
    )
    parsed_df = drop_header_lines(lines).withColumn(
        "record", parse_json_fields(line, PURCHASE_SCHEMA)
    )
    return with_computed(parsed_df, "status", status).select(
        "file_name",
        "line_no",
        "status",
        F.when(is_ok(), user_id.cast("string")).alias("user_id"),
        F.when(is_ok(), category.cast("string")).alias("category"),
        line_if_rejected(),
    )
