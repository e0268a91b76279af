"""Queries that build, preview, refresh and stream the purchase lookup and the funnel."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs import deliveries, summaries
from tillwork.jobs.funnel import (
    build_funnel,
    build_purchase_lookup,
    export_ordered_funnel,
)
from tillwork.operators import funnel
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import (
    BUYERS,
    FUNNEL_COUNTS,
    LOG_LOOKUP,
    LOOKUP,
    VISIT_LINES,
)
from tillwork.sources.archive import restore_log
from tillwork.sources.tables import read_table, read_tables
from tillwork.streaming.funnel import stream_funnel, stream_purchase_lookup
from tillwork.streaming.funnel_counts import stream_funnel_counts
from tillwork.streaming.replay import replay_log, replay_table


def purchase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest purchase category."""
    return funnel.purchase_lookup(read_table(spark, data_dir, "purchases"))


PURCHASE_LOOKUP_SQL = f"WITH {LOOKUP} SELECT user_id, category FROM lookup"


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits by buyers, joined with each buyer's latest purchase category."""
    visits, purchases = read_tables(spark, data_dir, "visits", "purchases")
    return funnel.funnel(visits, funnel.buyer_lookup(purchases)).select(
        *funnel.FUNNEL_COLUMNS
    )


PURCHASE_FUNNEL_SQL = f"""
WITH {BUYERS} SELECT user_id, source, category FROM visits JOIN buyers USING (user_id)
"""


def purchase_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five purchase lookup entries, formatted for display."""
    return funnel.preview_lookup(read_table(spark, data_dir, "purchases"))


PURCHASE_PREVIEW_SQL = f"""
WITH {LOOKUP}
SELECT row_number() OVER (ORDER BY first_seq)::INT AS place, user_id, category,
       user_id || ' ''' || coalesce(category, 'None') || '''' AS printed
FROM lookup ORDER BY first_seq LIMIT 5
"""


def visit_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join visits to each user's latest purchase category, keeping unmatched visits."""
    return funnel.categorise_visits(
        *read_tables(spark, data_dir, "visits", "purchases")
    )


VISIT_CATEGORY_LOOKUP_SQL = f"""
WITH {LOOKUP}
SELECT seq, user_id, source, category, first_seq IS NOT NULL AS has_purchase
FROM visits LEFT JOIN lookup USING (user_id)
"""


def funnel_in_visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel in visit log order and return it with output row numbers."""
    visits, purchases = read_tables(spark, data_dir, "visits", "purchases")
    return export_ordered_funnel(
        visits, purchases, new_scratch_path(spark, "ordered-funnel")
    )


FUNNEL_IN_VISIT_ORDER_SQL = f"""
WITH {BUYERS}
SELECT row_number() OVER (ORDER BY seq) AS row_no, seq, user_id, source, category
FROM visits JOIN buyers USING (user_id)
"""


def purchase_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the lookup from the purchase log's JSON Lines files."""
    log_folder = restore_log(read_table(spark, data_dir, "purchase_log"))
    return build_purchase_lookup(
        spark, log_folder, new_scratch_path(spark, "lookup"), in_pieces=True
    )


PURCHASE_LOOKUP_JOB_SQL = f"WITH {LOG_LOOKUP} SELECT * FROM log_lookup"


def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from the purchase and visit log files and write it as CSV."""
    purchase_folder = restore_log(read_table(spark, data_dir, "purchase_log"))
    visit_folder = restore_log(read_table(spark, data_dir, "visit_log"))
    output_folder = new_scratch_path(spark, "funnel")
    return build_funnel(
        spark, purchase_folder, visit_folder, output_folder, in_pieces=True
    )


PURCHASE_FUNNEL_JOB_SQL = f"""
WITH {LOG_LOOKUP}, {VISIT_LINES}
SELECT user_id, source, category
FROM visit_lines JOIN log_lookup USING (user_id) WHERE category <> ''
"""


def purchase_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the purchase log into the stored lookup and return each row with its change type."""
    purchases, purchase_lines = read_tables(
        spark, data_dir, "purchases", "purchase_log"
    )
    store_folder = new_scratch_path(spark, "lookup-store")
    deliveries.store_lookup(purchases, store_folder)
    return deliveries.upsert_lookup(purchase_lines, store_folder)


PURCHASE_LOOKUP_UPSERT_SQL = f"""
WITH {LOOKUP}, {LOG_LOOKUP}
SELECT user_id,
       CASE WHEN first_file IS NULL THEN lookup.category ELSE log_lookup.category END AS category,
       lookup.category AS old_category,
       CASE WHEN first_seq IS NULL THEN 'inserted'
            WHEN first_file IS NOT NULL AND lookup.category IS DISTINCT FROM log_lookup.category
            THEN 'updated' ELSE 'unchanged' END AS change
FROM lookup FULL JOIN log_lookup USING (user_id)
"""


def funnel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purchase log to a stored funnel and return the inserts, updates and deletes."""
    visits, purchases = read_tables(spark, data_dir, "visits", "purchases")
    purchase_lines = read_table(spark, data_dir, "purchase_log")
    store_folder = new_scratch_path(spark, "funnel-store")
    deliveries.store_funnel(visits, purchases, store_folder)
    return deliveries.refresh_funnel(visits, purchase_lines, store_folder)


FUNNEL_REFRESH_SQL = f"""
WITH {LOOKUP}, {LOG_LOOKUP}, delivered AS (
    SELECT user_id, nullif(lookup.category, '') AS old_category,
           nullif(log_lookup.category, '') AS new_category
    FROM log_lookup LEFT JOIN lookup USING (user_id)
)
SELECT seq, user_id, source, old_category, new_category,
       CASE WHEN old_category IS NULL THEN 'insert' WHEN new_category IS NULL THEN 'delete'
            ELSE 'update' END AS change
FROM visits JOIN delivered USING (user_id) WHERE old_category IS DISTINCT FROM new_category
"""


def purchase_funnel_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the visit log files, appending to the funnel as they arrive."""
    purchases, visit_lines = read_tables(spark, data_dir, "purchases", "visit_log")
    replay = replay_log(visit_lines)
    output_folder = new_scratch_path(spark, "funnel-stream")
    return stream_funnel(
        purchases, replay.folder, output_folder, replay.files_per_batch, in_pieces=True
    )


PURCHASE_FUNNEL_STREAM_JOB_SQL = f"""
WITH {BUYERS}, {VISIT_LINES}
SELECT user_id, source, category FROM visit_lines JOIN buyers USING (user_id)
"""


def purchase_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all purchases as an out-of-order stream and return the final lookup."""
    replay = replay_table(read_table(spark, data_dir, "purchases"))
    output_folder = new_scratch_path(spark, "lookup-stream")
    return stream_purchase_lookup(spark, replay.folder, output_folder, **replay.sizing)


PURCHASE_LOOKUP_STREAM_SQL = """
SELECT user_id, arg_max_null(category, seq) AS category, min(seq) AS first_seq,
       max(seq) AS last_seq, count(*) AS purchase_count
FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
"""


def funnel_counts_two_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visits and purchases together and return funnel counts by source and category."""
    visits, purchases = map(
        replay_table, read_tables(spark, data_dir, "visits", "purchases")
    )
    return stream_funnel_counts(
        spark,
        visits.folder,
        purchases.folder,
        new_scratch_path(spark, "funnel-counts"),
        visits.files_per_batch,
        purchases.files_per_batch,
    )


FUNNEL_COUNTS_TWO_STREAMS_SQL = f"WITH {FUNNEL_COUNTS} SELECT * FROM funnel_counts"


def approx_buyer_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter visits with a stored Bloom filter of buyers.

    All visits by buyers are kept, along with a few false positives.
    """
    visits, purchases = read_tables(spark, data_dir, "visits", "purchases")
    summary_folder = new_scratch_path(spark, "buyer-filter")
    summaries.summarise_buyers(purchases, summary_folder)
    return summaries.prefilter_funnel_visits(visits, summary_folder)
