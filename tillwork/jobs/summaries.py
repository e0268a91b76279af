"""Jobs that precompute compact summaries and answer later queries without the source data."""

from pyspark.sql import DataFrame

from tillwork.operators.bloom import build_bloom_filter, apply_bloom_filter
from tillwork.operators.funnel import find_buyers
from tillwork.operators.sketches import customers_per_period, monthly_customer_sketches
from tillwork.sources.tables import write_table


def summarise_customers(shop_orders: DataFrame, output_folder: str) -> DataFrame:
    """Write a customer sketch for each month and roll up the stored sketches.

    Writes ``months``. Returns estimated distinct customers per month, per quarter and overall.
    """
    sketches = write_table(
        monthly_customer_sketches(shop_orders), f"{output_folder}/months"
    )
    return customers_per_period(sketches)


def summarise_buyers(purchases: DataFrame, output_folder: str) -> DataFrame:
    """Build a Bloom filter of buyers, using about two bytes per buyer. Writes ``buyers``."""
    return write_table(
        build_bloom_filter(find_buyers(purchases), "user_id"), f"{output_folder}/buyers"
    )


def prefilter_funnel_visits(visits: DataFrame, summary_folder: str) -> DataFrame:
    """Prefilter ``visits`` with the ``summarise_buyers`` Bloom filter. Never drops buyer visits."""
    bloom_filter = visits.sparkSession.read.parquet(f"{summary_folder}/buyers")
    return apply_bloom_filter(visits, "user_id", bloom_filter)
