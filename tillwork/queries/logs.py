"""Queries that load, validate, profile and export raw logs and CSV data."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs import loads
from tillwork.jobs.funnel import export_visits
from tillwork.operators.orders import cast_money_to_double
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import (
    EXPORT_FIELDS,
    EXPORTED,
    PURCHASE_LINES,
    VISIT_LINES,
)
from tillwork.sources.inference import describe_columns, read_inferred
from tillwork.sources.tables import read_table, read_tables


def purchase_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase log and return each line's parsed values or quarantine reason."""
    lines = read_table(spark, data_dir, "purchase_log")
    return loads.load_purchase_log(lines, new_scratch_path(spark, "purchase-load"))


PURCHASE_LOG_LOAD_SQL = f"WITH {PURCHASE_LINES} SELECT * FROM purchase_lines"


def visit_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit log and return each line's field count, with values for two-field lines."""
    lines = read_table(spark, data_dir, "visit_log")
    return loads.load_visit_log(lines, new_scratch_path(spark, "visit-load"))


VISIT_LOG_LOAD_SQL = f"WITH {VISIT_LINES} SELECT * FROM visit_lines"


def order_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export as a typed table, converting common missing-value markers to null."""
    lines = read_table(spark, data_dir, "order_export")
    return cast_money_to_double(
        loads.load_order_export(lines, new_scratch_path(spark, "order-load"))
    )


ORDER_EXPORT_LOAD_SQL = f"""
WITH {EXPORTED}
SELECT * REPLACE (total_price::DOUBLE AS total_price, addon_total::DOUBLE AS addon_total)
FROM exported
"""


def order_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and missing-value count of each order export column."""
    return describe_columns(read_table(spark, data_dir, "order_export"))


ORDER_EXPORT_SCHEMA_SQL = f"""
WITH {EXPORT_FIELDS}, cells AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS cell FROM export_fields
), headings AS (
    SELECT generate_subscripts(names, 1)::INT AS place, unnest(names) AS column_name
    FROM (SELECT DISTINCT string_split(line, ',') AS names FROM order_export WHERE line_no = 1)
)
SELECT headings.place, column_name,
       CASE WHEN count(cell) = 0 THEN 'number'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'number'
            ELSE 'string' END AS inferred_type,
       count(cell) AS present, count(cells.place) - count(cell) AS missing
FROM headings LEFT JOIN cells ON cells.place = headings.place GROUP BY 1, 2
"""


def order_export_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order export, taking column names from the header and inferring their types."""
    return read_inferred(read_table(spark, data_dir, "order_export"))


def strict_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and return each log file's status and first malformed line."""
    logs = read_tables(spark, data_dir, "purchase_log", "visit_log")
    return loads.load_logs_strictly(*logs, new_scratch_path(spark, "strict-load"))


STRICT_LOG_LOAD_SQL = f"""
WITH {PURCHASE_LINES}, {VISIT_LINES}, checked AS (
    SELECT 'purchase_log' AS log_name, file_name, line_no, status <> 'ok' AS is_bad
    FROM purchase_log LEFT JOIN purchase_lines USING (file_name, line_no)
    UNION ALL
    SELECT 'visit_log', file_name, line_no, NOT is_good
    FROM visit_log LEFT JOIN visit_lines USING (file_name, line_no)
)
SELECT log_name, file_name, count(is_bad) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line_no, bad_lines = 0 AS accepted
FROM checked GROUP BY 1, 2
"""


def visits_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the visits as CSV and read them back."""
    return export_visits(
        read_table(spark, data_dir, "visits"), new_scratch_path(spark, "export")
    )


VISITS_CSV_ROUND_TRIP_SQL = r"""
SELECT seq, regexp_replace(coalesce(user_id, ''), '\r\n?', chr(10), 'g') AS user_id,
       regexp_replace(coalesce(source, ''), '\r\n?', chr(10), 'g') AS source
FROM visits
"""
