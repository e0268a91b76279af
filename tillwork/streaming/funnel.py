"""Streaming jobs that incrementally update the purchase lookup and the funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.jobs.funnel import read_funnel, write_visit_funnel
from tillwork.operators.funnel import find_buyers
from tillwork.plans.joins import PrepartitionedLookup
from tillwork.sources.folders import make_folder, require_no_overlap
from tillwork.sources.keyed_table import KeyedTable
from tillwork.sources.lines import number_lines, with_origin
from tillwork.sources.visit_log import decode_visits
from tillwork.streaming.runner import (
    run_streaming_queries,
    create_upsert_writer,
    create_file_stream_reader,
    read_table_stream,
)

_LOOKUP = "user_id string, category string, first_seq bigint, last_seq bigint, purchase_count bigint"


def stream_funnel(
    purchases: DataFrame,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    in_pieces: bool = False,
) -> DataFrame:
    """Append the buyers' visits to the funnel as visit CSV files arrive.

    Writes ``funnel`` as CSV and ``rejected``, with one folder per batch that is overwritten on
    retry. The lookup is built once, before any visit is read. Files are streamed as lines and
    parsed with ``VISIT_SCHEMA`` as in the batch job, so both reject the same lines.
    """
    spark = purchases.sparkSession
    require_no_overlap(spark, output_folder, watched_folder)
    make_folder(spark, f"{output_folder}/funnel")
    buyer_lookup = PrepartitionedLookup(find_buyers(purchases), "user_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_visit_funnel(
            decode_visits(number_lines(batch_df, watched_folder, in_pieces)),
            buyer_lookup,
            f"{output_folder}/funnel/batch={batch_id}",
            f"{output_folder}/rejected/batch={batch_id}",
        )

    lines = with_origin(
        create_file_stream_reader(spark, "value string", files_per_batch).text(
            watched_folder
        )
    )
    writers = {"funnel": lines.writeStream.foreachBatch(process_batch)}
    run_streaming_queries(
        spark,
        writers,
        [watched_folder],
        output_folder,
        interval,
        side_outputs=["rejected"],
    )
    return read_funnel(spark, f"{output_folder}/funnel")


def stream_purchase_lookup(
    spark: SparkSession,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain each user's latest purchase category as purchases arrive, in any order.

    Writes ``lookup``. The state tracks the highest ``seq`` seen, so a late record never overwrites
    a newer one.
    """
    require_no_overlap(spark, output_folder, watched_folder)
    lookup = KeyedTable(spark, f"{output_folder}/lookup", _LOOKUP, ["user_id"])
    user_summary_df = (
        read_table_stream(spark, watched_folder, "purchases", files_per_batch)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max_by("category", "seq").alias("category"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("purchase_count"),
        )
    )
    writers = {"lookup": create_upsert_writer(user_summary_df, lookup)}
    run_streaming_queries(
        spark, writers, [watched_folder], output_folder, interval, state_partitions
    )
    return lookup.read()
