"""Jobs that load raw log lines into typed tables.

They take numbered lines, so they work on both files (``open_lines``) and archive tables. Rerunning
a load overwrites all of its outputs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.records import csv_fields
from tillwork.operators.orders import order_day
from tillwork.plans.joins import Lookup
from tillwork.plans.scratch import cached
from tillwork.sources.order_export import decode_orders
from tillwork.sources.purchase_log import decode_purchases
from tillwork.sources.rejects import OK, is_ok, split_rejects
from tillwork.sources.tables import write_table
from tillwork.sources.visit_log import VISIT_SCHEMA, decode_visits


def _write_decoded(
    decoded: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    valid, rejected = split_rejects(decoded)
    return (
        write_table(valid, f"{output_folder}/records"),
        write_table(rejected, f"{output_folder}/rejected"),
    )


def load_purchase_log(purchase_lines: DataFrame, output_folder: str) -> DataFrame:
    """Load the purchase log, quarantining each invalid line with its rejection reason.

    Writes ``records`` and ``rejected``. Returns the ``status`` and values of every line.
    """
    with cached(decode_purchases(purchase_lines)) as decoded:
        valid, rejected = _write_decoded(decoded, output_folder)
    return (
        valid.withColumn("status", F.lit(OK))
        .unionByName(rejected, allowMissingColumns=True)
        .select("file_name", "line_no", "status", "user_id", "category")
    )


def load_visit_log(visit_lines: DataFrame, output_folder: str) -> DataFrame:
    """Load the visit log, quarantining lines that don't have exactly two fields.

    Writes ``records`` and ``rejected``. Returns the ``field_count`` and values of every line.
    """
    valid, rejected = _write_decoded(decode_visits(visit_lines), output_folder)
    rejected_with_counts = rejected.withColumn(
        "field_count", F.array_size(csv_fields(F.col("line")))
    )
    return (
        valid.withColumns(
            {"field_count": F.lit(len(VISIT_SCHEMA)), "status": F.lit(OK)}
        )
        .unionByName(rejected_with_counts, allowMissingColumns=True)
        .withColumn("is_good", is_ok())
        .select("file_name", "line_no", "field_count", "is_good", "user_id", "source")
    )


def load_order_export(export_lines: DataFrame, output_folder: str) -> DataFrame:
    """Load the order export with typed numeric and date columns; invalid dates become null.

    Writes ``records`` and ``rejected``. Returns the records.
    """
    with cached(
        decode_orders(export_lines).withColumn("purchase_date", order_day())
    ) as decoded:
        return _write_decoded(decoded, output_folder)[0]


def load_logs_strictly(
    purchase_lines: DataFrame, visit_lines: DataFrame, output_folder: str
) -> DataFrame:
    """Load both logs, rejecting an entire file if any of its lines is invalid.

    Writes ``purchase_log``, ``visit_log`` and ``refused``, which lists each rejected file with its
    first invalid line. Returns the validation result for every file.
    """
    purchase_results = _load_clean_files(
        purchase_lines, decode_purchases, output_folder, "purchase_log"
    )
    visit_results = _load_clean_files(
        visit_lines, decode_visits, output_folder, "visit_log"
    )
    file_results = purchase_results.unionByName(visit_results)
    write_table(
        file_results.filter(~F.col("accepted")).drop("accepted"),
        f"{output_folder}/refused",
    )
    return file_results.drop("first_bad_status", "first_bad_line")


def _load_clean_files(
    lines: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    output_folder: str,
    log_name: str,
) -> DataFrame:
    with cached(decode(lines)) as decoded:
        valid, rejected = split_rejects(decoded)
        line_counts = lines.groupBy("file_name").agg(
            (F.count("*") - 1).alias("data_lines")
        )
        error_summary = rejected.groupBy("file_name").agg(
            F.count("*").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line_no"),
            F.min_by("status", "line_no").alias("first_bad_status"),
            F.min_by("line", "line_no").alias("first_bad_line"),
        )
        file_results = Lookup(
            line_counts.join(error_summary, "file_name", "left")
            .fillna(0, "bad_lines")
            .withColumn("accepted", F.col("bad_lines") == 0),
            "file_name",
        )
        accepted = file_results.join(valid, "inner", spread_by=["line_no"]).filter(
            "accepted"
        )
        write_table(accepted.select(*valid.columns), f"{output_folder}/{log_name}")
    return file_results.table.select(F.lit(log_name).alias("log_name"), "*")
