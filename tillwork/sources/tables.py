"""Schemas and readers for the shop's Parquet tables, and a writer for result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Raw files archived as a table, one row per line.
LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "visits": "seq bigint, user_id string, source string",
    "purchases": "seq bigint, user_id string, category string",
    "shop_orders": (
        "seq bigint, customer_id bigint, order_status string, payment_method string, "
        "total_price decimal(12,2), addon_total decimal(12,2), shipping_type string, "
        "product_type string, purchase_date string"
    ),
    "visit_log": LINES_SCHEMA,
    "purchase_log": LINES_SCHEMA,
    "order_export": LINES_SCHEMA,
    "branch_exports": LINES_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "newspapers": "source string, layout string",
    "datelines": "dateline_id bigint, source string, date_text string",
    "date_ranges": "range_id bigint, start_date string, end_date string",
    "plate_reads": "read_id bigint, car_id string",
    "text_files": "file_name string, file_text string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be one file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data folder."""
    return read_with_table_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` and return a DataFrame that reads it back."""
    df.write.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
