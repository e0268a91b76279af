"""Incremental funnel counts by source and category from the visit and purchase streams.

A purchase can reassign all of a user's earlier visits to another category, and a stream-stream join
can't retract rows it has emitted. The job therefore stores each user's activity: a visit count per
source, plus their latest purchase in a row with a null source. A visit updates only its own
activity row and one count. Only a category change fans out over all of a user's sources.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.basics import is_non_empty, null_to_empty
from tillwork.operators.orders import sum_columns
from tillwork.plans.joins import Lookup
from tillwork.plans.scratch import cached, checkpoint
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.keyed_table import KeyedTable
from tillwork.streaming.runner import (
    format_batch_tag,
    run_streaming_queries,
    read_table_stream,
)

_ACTIVITY_SCHEMA = (
    "user_id string, source string, visit_count bigint, category string, seq bigint"
)
_COUNTS_SCHEMA = "source string, category string, visit_count bigint, buyers bigint"
_COUNT_KEYS = ["source", "category"]


def stream_funnel_counts(
    spark: SparkSession,
    visit_folder: str,
    purchase_folder: str,
    output_folder: str,
    visit_files_per_batch: int | None = None,
    purchase_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain counts of buyers and their visits per source and category.

    Writes ``counts`` and ``activity``. A (source, category) row is deleted when its visit count
    drops to zero.
    """
    require_no_overlap(spark, output_folder, visit_folder, purchase_folder)
    activity = KeyedTable(
        spark, f"{output_folder}/activity", _ACTIVITY_SCHEMA, ["user_id", "source"]
    )
    counts = KeyedTable(spark, f"{output_folder}/counts", _COUNTS_SCHEMA, _COUNT_KEYS)
    visits = read_table_stream(
        spark, visit_folder, "visits", visit_files_per_batch
    ).select(
        "user_id",
        null_to_empty(F.col("source")).alias("source"),
        F.lit(1).alias("visit_count"),
    )
    purchases = read_table_stream(
        spark, purchase_folder, "purchases", purchase_files_per_batch
    )
    events = visits.unionByName(purchases, allowMissingColumns=True).dropna(
        subset="user_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = format_batch_tag(batch_id)
        if tag not in counts.tags:
            _apply_batch(batch_df, tag, activity, counts)

    writers = {"counts": events.writeStream.foreachBatch(process_batch)}
    watched_folders = [visit_folder, purchase_folder]
    run_streaming_queries(
        spark,
        writers,
        watched_folders,
        output_folder,
        interval,
        side_outputs=["activity"],
    )
    return counts.read()


def _is_visit() -> Column:
    return F.col("source").isNotNull()


def _apply_batch(
    events: DataFrame, tag: str, activity: KeyedTable, counts: KeyedTable
) -> None:
    """Upsert the batch's activity, unless an interrupted run already did, and then its counts."""
    summary_df = events.groupBy("user_id", "source", "category").agg(
        *sum_columns("visit_count"), F.max("seq").alias("seq")
    )
    with cached(summary_df):
        latest_purchases = checkpoint(_last_purchases(summary_df, tag, activity))
        if tag not in activity.tags:
            _upsert_activity(
                summary_df.filter(_is_visit()), latest_purchases, tag, activity
            )
    _upsert_counts(activity, latest_purchases, tag, counts)


def _last_purchases(summary_df: DataFrame, tag: str, activity: KeyedTable) -> DataFrame:
    """Return the latest purchase for each user in the batch, with their pre-batch category."""
    existing_df = activity.read_matching(summary_df, "user_id", before=tag)
    return (
        existing_df.withColumn("old_category", F.col("category"))
        .unionByName(
            summary_df.withColumn("bought_now", F.lit(True)), allowMissingColumns=True
        )
        .filter(~_is_visit())
        .groupBy("user_id")
        .agg(
            F.max_by("category", "seq").alias("category"),
            F.max("seq").alias("seq"),
            F.max("old_category").alias("old_category"),
            F.bool_or("bought_now").alias("bought_now"),
        )
    )


def _upsert_activity(
    visits: DataFrame, latest_purchases: DataFrame, tag: str, activity: KeyedTable
) -> None:
    """Upsert the activity rows affected by the batch, along with their previous values.

    Visits and purchases are written to separate files, so a read of one can skip the other.
    """
    existing_df = activity.read_matching(visits, "user_id", "source").filter(
        _is_visit()
    )
    visit_updates = (
        existing_df.withColumn("old_count", F.col("visit_count"))
        .unionByName(visits, allowMissingColumns=True)
        .groupBy("user_id", "source")
        .agg(*sum_columns("visit_count", "old_count"))
    )
    purchase_updates = latest_purchases.filter("bought_now").drop("bought_now")
    activity.upsert(
        visit_updates.unionByName(purchase_updates, allowMissingColumns=True), tag
    )


def _new_visit_deltas(
    activity: KeyedTable, latest_purchases: DataFrame, tag: str
) -> DataFrame:
    """Compute count deltas for the batch's visits, attributed to each user's current category."""
    visit_updates = activity.changes(tag).filter(_is_visit())
    deltas_df = visit_updates.select(
        "user_id",
        "source",
        (F.col("visit_count") - F.coalesce("old_count", F.lit(0))).alias("visit_count"),
        F.col("old_count").isNull().cast("long").alias("buyers"),
    )
    category_lookup = Lookup(latest_purchases.select("user_id", "category"), "user_id")
    return category_lookup.join(deltas_df, "inner", spread_by=["source"]).drop(
        "user_id"
    )


def _category_change_deltas(
    activity: KeyedTable, latest_purchases: DataFrame, tag: str
) -> DataFrame:
    """Compute count deltas that move earlier visits from a user's old category to the new one."""

    def build_delta(sign: int, category_column: str) -> Column:
        return F.struct(
            F.col(category_column).alias("category"),
            (sign * F.col("visit_count")).alias("visit_count"),
            F.lit(sign).alias("buyers"),
        )

    category_changes = latest_purchases.filter(
        ~F.col("category").eqNullSafe(F.col("old_category"))
    )
    change_lookup = Lookup(
        category_changes.select("user_id", "old_category", "category"), "user_id"
    )
    prior_visits = activity.read_matching(
        change_lookup.table, "user_id", before=tag
    ).filter(_is_visit())
    joined_df = change_lookup.join(
        prior_visits.drop("category"), "inner", spread_by=["source"]
    )
    return joined_df.select(
        "source",
        F.inline(F.array(build_delta(-1, "old_category"), build_delta(1, "category"))),
    )


def _upsert_counts(
    activity: KeyedTable, latest_purchases: DataFrame, tag: str, counts: KeyedTable
) -> None:
    """Upsert only the (source, category) rows whose counts change in this batch."""
    deltas_df = (
        _new_visit_deltas(activity, latest_purchases, tag)
        .unionByName(_category_change_deltas(activity, latest_purchases, tag))
        .filter(is_non_empty(F.col("category")))
        .groupBy(*_COUNT_KEYS)
        .agg(*sum_columns("visit_count", "buyers"))
        .filter((F.col("visit_count") != 0) | (F.col("buyers") != 0))
    )
    with cached(deltas_df):
        combined_df = counts.read_matching(deltas_df, *_COUNT_KEYS).unionByName(
            deltas_df
        )
        updated_df = combined_df.groupBy(*_COUNT_KEYS).agg(
            *sum_columns("visit_count", "buyers")
        )
        counts.upsert(updated_df, tag, delete_if=F.col("visit_count") == 0)
