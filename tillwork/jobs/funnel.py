"""Jobs that build the purchase lookup and the funnel from scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.funnel import (
    FUNNEL_COLUMNS,
    buyer_lookup,
    funnel,
    get_latest_per_key,
)
from tillwork.plans.joins import Lookup
from tillwork.plans.ordering import Ranking
from tillwork.sources.csv_files import read_csv, read_written_csv, write_csv
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.lines import log_position, open_lines
from tillwork.sources.purchase_log import decode_purchases
from tillwork.sources.rejects import good_records
from tillwork.sources.tables import write_table
from tillwork.sources.visit_log import decode_visits


def read_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the funnel CSV output of any batch or streaming job."""
    return read_written_csv(spark, folder, FUNNEL_COLUMNS)


def build_purchase_lookup(
    spark: SparkSession,
    log_folder: str,
    output_folder: str,
    strict: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Write each user's latest category and first-seen position from the purchase log files.

    Writes ``lookup`` and ``rejected``. If ``strict``, an invalid line fails the job instead.
    """
    require_no_overlap(spark, output_folder, log_folder)
    with (
        open_lines(spark, log_folder, in_pieces=in_pieces) as lines,
        good_records(
            decode_purchases(lines), f"{output_folder}/rejected", strict
        ) as purchases,
    ):
        lookup = get_latest_per_key(
            purchases, "user_id", "category", log_position()
        ).select(
            "user_id",
            "category",
            F.col("first_seen.file_name").alias("first_file"),
            F.col("first_seen.line_no").alias("first_line_no"),
        )
        return write_table(lookup, f"{output_folder}/lookup")


def build_funnel(
    spark: SparkSession,
    purchase_folder: str,
    visit_folder: str,
    output_folder: str,
    strict: bool = False,
    multi_line: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Join the visit and purchase logs to write every buyer visit with the buyer's latest category.

    Writes ``funnel`` as CSV, ``rejected/purchases`` and ``rejected/visits``. If ``strict``, an
    invalid line fails the job instead. ``multi_line`` allows line breaks in quoted visit fields.
    """
    require_no_overlap(spark, output_folder, purchase_folder, visit_folder)
    funnel_folder = f"{output_folder}/funnel"
    rejected_folder = f"{output_folder}/rejected"
    with (
        open_lines(spark, purchase_folder, in_pieces=in_pieces) as lines,
        good_records(
            decode_purchases(lines), f"{rejected_folder}/purchases", strict
        ) as purchases,
    ):
        buyers = buyer_lookup(purchases, log_position())
    with open_lines(spark, visit_folder, in_pieces=in_pieces) as lines:
        decoded = decode_visits(lines, multi_line)
        write_visit_funnel(
            decoded, buyers, funnel_folder, f"{rejected_folder}/visits", strict
        )
    return read_funnel(spark, funnel_folder)


def write_visit_funnel(
    decoded: DataFrame,
    buyers: Lookup,
    funnel_folder: str,
    rejected_folder: str,
    strict: bool = False,
) -> None:
    """Overwrite the funnel and rejected-record outputs, decoding each visit only once."""
    with good_records(decoded, rejected_folder, strict) as visits:
        buyer_visits = funnel(visits, buyers, visit_id=["file_name", "line_no"])
        write_csv(buyer_visits.select(*FUNNEL_COLUMNS), funnel_folder)


def export_ordered_funnel(
    visits: DataFrame, purchases: DataFrame, output_folder: str
) -> DataFrame:
    """Write the funnel as CSV files that preserve visit log order when read in file name order.

    Writes ``funnel``. The returned rows include their ``row_no`` in that output.
    """
    ranking = Ranking(funnel(visits, buyer_lookup(purchases)), ["seq"])
    write_csv(ranking.in_order().select(*FUNNEL_COLUMNS), f"{output_folder}/funnel")
    return ranking.numbered().select("row_no", "seq", *FUNNEL_COLUMNS)


def export_visits(visits: DataFrame, output_folder: str) -> DataFrame:
    """Write the visits as CSV and return the rows read back from those files.

    Writes ``visits``. Line breaks inside values become LF, and null becomes the empty string.
    """
    text_cols = [
        F.regexp_replace(name, r"\r\n?", "\n").alias(name)
        for name in ("user_id", "source")
    ]
    exported = visits.select("seq", *text_cols)
    write_csv(exported, f"{output_folder}/visits")
    return read_csv(
        visits.sparkSession, f"{output_folder}/visits", exported.schema.toDDL()
    )
