"""Jobs that process shop orders."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.date_formats import ISO_FORMAT, parse_date
from tillwork.operators.customers import customer_profile
from tillwork.operators.date_guessing import rank_date_formats
from tillwork.operators.orders import (
    completed_orders,
    dated_orders,
    is_completed,
    undated_orders,
    with_period,
)
from tillwork.operators.revenue import REPORTS, chart_series
from tillwork.plans.ordering import Ranking
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.lines import log_position, open_lines
from tillwork.sources.order_export import decode_orders
from tillwork.sources.rejects import good_records
from tillwork.sources.tables import write_table

INFER = "infer"


@contextmanager
def _open_export(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    strict: bool,
    multi_line: bool,
    in_pieces: bool,
) -> Iterator[DataFrame]:
    require_no_overlap(spark, output_folder, export_folder)
    rejected_folder = f"{output_folder}/rejected"
    with (
        open_lines(spark, export_folder, in_pieces=in_pieces) as lines,
        good_records(
            decode_orders(lines, multi_line), rejected_folder, strict
        ) as orders,
    ):
        yield orders


def build_customer_profiles(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    strict: bool = False,
    multi_line: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Compute each customer's spend and preferred payment method from the order export files.

    Writes ``profiles`` and ``rejected``. If ``strict``, an invalid line fails the job instead.
    ``multi_line`` allows line breaks in quoted fields.
    """
    with _open_export(
        spark, export_folder, output_folder, strict, multi_line, in_pieces
    ) as orders:
        return write_table(
            customer_profile(orders, log_position()), f"{output_folder}/profiles"
        )


def build_revenue_report(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    date_format: str = ISO_FORMAT,
    strict: bool = False,
    multi_line: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Build four chart-ready revenue series from the order export files.

    Writes ``shipping_type``, ``product_type``, ``month`` and ``quarter``, each a table of label
    and revenue sorted by label; ``undated``, the completed orders excluded from the last two; and
    ``rejected``. ``date_format`` is a format such as MM/dd/yyyy, or ``infer`` to pick the one that
    parses the most dates. If ``strict``, an invalid line or an unparseable date fails the job.
    ``multi_line`` allows line breaks in quoted fields.
    """
    with _open_export(
        spark, export_folder, output_folder, strict, multi_line, in_pieces
    ) as orders:
        if date_format == INFER:
            ranked_formats = rank_date_formats(
                completed_orders(orders), "purchase_date"
            )
            date_format = ranked_formats[0] if ranked_formats else ISO_FORMAT
        order_date = parse_date(
            F.when(is_completed(), F.col("purchase_date")), date_format, strict
        )
        write_table(undated_orders(orders, order_date), f"{output_folder}/undated")
        series = Ranking(chart_series(orders, order_date), ["label"], within=["report"])
    for report in REPORTS:
        report_rows = series.in_order().filter(F.col("report") == report)
        write_table(report_rows.select("label", "revenue"), f"{output_folder}/{report}")
    position = F.col("row_no").cast("int").alias("place")
    return series.numbered().select("report", "label", position, "revenue")


def store_completed_orders(shop_orders: DataFrame, output_folder: str) -> DataFrame:
    """Write completed orders partitioned by quarter and month so reports can prune partitions.

    Writes ``orders`` and ``undated``. Rebalancing evens out file sizes: a low-volume month gets a
    single file, while a high-volume month is written by many tasks.
    """
    write_table(undated_orders(shop_orders), f"{output_folder}/undated")
    dated = dated_orders(shop_orders).drop("order_status", "purchase_date")
    partition_cols = ["quarter_label", "month_label"]
    rebalanced = with_period(dated, "order_day", "month", "quarter").hint(
        "rebalance", *partition_cols
    )
    return write_table(
        rebalanced, f"{output_folder}/orders", partition_by=partition_cols
    )
