"""Streaming detection of abandoned visits: those with no purchase before a deadline.

A stream-stream join would pair each visit with every purchase in its window and put all of a hot
user's rows in one task. Instead, each micro-batch is unioned with the pending events from earlier
batches, and every visit is matched only to its next purchase.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.timeline import (
    HOUR_MICROS,
    is_purchase,
    timed_events,
    with_next_purchase,
)
from tillwork.plans.scratch import cached
from tillwork.sources.folders import list_names, make_folder, require_no_overlap
from tillwork.sources.tables import write_table
from tillwork.streaming.runner import run_streaming_queries, read_table_stream


def _select_output_columns(visits: DataFrame) -> DataFrame:
    return visits.select(
        "event_id", "user_id", "event_type", F.to_date("ts").alias("visit_day")
    )


def _max_event_micros(events: DataFrame) -> int:
    return events.agg(F.max("micros")).first()[0] or 0


def stream_abandoned_visits(
    spark: SparkSession,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    deadline_hours: int = 24,
    delay_hours: int = 1,
) -> DataFrame:
    """Report visits whose user makes no purchase within the following ``deadline_hours``.

    Writes a visit to ``abandoned``, partitioned by batch, once event time is ``delay_hours`` past
    its deadline; events must not arrive more than ``delay_hours`` late. When the run ends,
    ``provisional`` is overwritten with the overdue visits still within that delay. Returns the
    union of both. ``pending`` holds unresolved visits and purchases that a late visit could match.
    """
    require_no_overlap(spark, output_folder, watched_folder)
    events = timed_events(
        read_table_stream(spark, watched_folder, "events", files_per_batch)
    )
    deadline = F.col("micros") + deadline_hours * HOUR_MICROS
    abandoned_path = f"{output_folder}/abandoned"
    make_folder(spark, abandoned_path)

    def get_pending_path(batch_id: int) -> str:
        """Alternate between two state folders so that a retried batch reads the same input."""
        return f"{output_folder}/pending/{batch_id % 2}"

    def read_pending(session: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return session.createDataFrame([], events.schema).limit(0)
        return session.read.schema(events.schema).parquet(get_pending_path(batch_id))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(
            read_pending(batch_df.sparkSession, batch_id - 1)
        )
        with cached(with_next_purchase(combined_df)) as timeline_df:
            watermark = _max_event_micros(timeline_df) - delay_hours * HOUR_MICROS
            is_unconverted = ~is_purchase() & F.coalesce(
                F.col("next.micros") > deadline, F.lit(True)
            )
            is_expired = deadline < watermark
            write_table(
                _select_output_columns(timeline_df.filter(is_unconverted & is_expired)),
                f"{abandoned_path}/batch={batch_id}",
            )
            is_pending = (is_unconverted & ~is_expired) | (
                is_purchase() & (F.col("micros") >= watermark)
            )
            write_table(
                timeline_df.filter(is_pending).drop("next"), get_pending_path(batch_id)
            )

    writers = {"abandoned": events.writeStream.foreachBatch(process_batch)}
    run_streaming_queries(
        spark,
        writers,
        [watched_folder],
        output_folder,
        interval,
        side_outputs=["pending"],
    )

    batch_ids = (
        int(name.removeprefix("batch=")) for name in list_names(spark, abandoned_path)
    )
    pending_df = read_pending(spark, max(batch_ids, default=-1))
    overdue_df = _select_output_columns(
        pending_df.filter(~is_purchase() & (deadline < _max_event_micros(pending_df)))
    )
    abandoned_df = spark.read.schema(overdue_df.schema).parquet(
        abandoned_path, recursiveFileLookup=True
    )
    return abandoned_df.union(write_table(overdue_df, f"{output_folder}/provisional"))
