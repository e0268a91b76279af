"""Streaming jobs that incrementally update customer profiles and period revenue from orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.basics import most_frequent
from tillwork.functions.dates import calendar_periods
from tillwork.jobs.profile_store import profile_table
from tillwork.operators.customers import SPEND_COLUMNS, PAYMENT_TOTAL_KEYS
from tillwork.operators.orders import (
    AMOUNTS,
    customer_orders,
    dated_orders,
    revenue_measures,
    spend_measures,
    undated_orders,
)
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.keyed_table import KeyedTable
from tillwork.streaming.runner import (
    create_append_writer,
    run_streaming_queries,
    create_upsert_writer,
    read_table_stream,
)

_PERIODS_SCHEMA = (
    "grain string, label string, order_count bigint, "
    "revenue decimal(28,2), addon_revenue decimal(28,2)"
)

# Spark rejects chained aggregations in update mode by default because it can't retract stale
# rows. Stale rows would corrupt a sum but not a maximum, so the check is safe to disable here.
_CHAINED_AGGREGATION_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _build_streaming_profiles(orders_df: DataFrame) -> DataFrame:
    """Build profiles with two stateful aggregations, so a batch reads only its customers' state.

    The first computes totals per customer and payment method, plus a subtotal per customer. The
    second receives every update to those totals. Order counts increase monotonically, so selecting
    by maximum count ignores stale rows.
    """
    payment_totals_df = (
        customer_orders(orders_df)
        .groupingSets([list(PAYMENT_TOTAL_KEYS), ["customer_id"]], *PAYMENT_TOTAL_KEYS)
        .agg(*spend_measures(), F.min("seq").alias("first_seen"))
    )
    preferred_payment = most_frequent(
        F.col("payment_method"), F.col("order_count"), F.col("first_seen")
    )
    return payment_totals_df.groupBy("customer_id").agg(
        *(
            F.max_by(col_name, "order_count").alias(col_name)
            for col_name in SPEND_COLUMNS
        ),
        preferred_payment.alias("preferred_payment"),
    )


def stream_customer_profiles(
    spark: SparkSession,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's spend and preferred payment method as orders arrive.

    Writes ``profiles``; each micro-batch upserts only the affected customers and needs no lookup
    against that table.
    """
    require_no_overlap(spark, output_folder, watched_folder)
    target_table = profile_table(spark, output_folder)
    orders_df = read_table_stream(spark, watched_folder, "shop_orders", files_per_batch)
    writers = {
        "profiles": create_upsert_writer(
            _build_streaming_profiles(orders_df), target_table
        )
    }
    source_folders = [watched_folder]
    run_streaming_queries(
        spark,
        writers,
        source_folders,
        output_folder,
        interval,
        state_partitions,
        settings=_CHAINED_AGGREGATION_CONF,
    )
    return target_table.read()


def stream_period_revenue(
    spark: SparkSession,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update monthly and quarterly revenue without dropping late-arriving orders.

    Upserts totals into ``periods`` and appends completed orders with no valid date to ``undated``.
    """
    require_no_overlap(spark, output_folder, watched_folder)
    target_table = KeyedTable(
        spark, f"{output_folder}/periods", _PERIODS_SCHEMA, ["grain", "label"]
    )
    orders_df = read_table_stream(spark, watched_folder, "shop_orders", files_per_batch)
    period_totals_df = (
        dated_orders(orders_df)
        .select(F.inline(calendar_periods(F.col("order_day"))), *AMOUNTS)
        .groupBy("grain", "label")
        .agg(*revenue_measures())
    )
    writers = {
        "periods": create_upsert_writer(period_totals_df, target_table),
        "undated": create_append_writer(
            undated_orders(orders_df), f"{output_folder}/undated"
        ),
    }
    run_streaming_queries(
        spark, writers, [watched_folder], output_folder, interval, state_partitions
    )
    return target_table.read()
