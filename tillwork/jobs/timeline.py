"""Jobs that build time-ordered funnel and purchase history tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.timeline import category_history, timed_funnel
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.tables import read_with_table_schema, write_table


def build_timed_funnel(
    spark: SparkSession, event_folder: str, output_folder: str
) -> DataFrame:
    """Enrich each visit with the user's next purchase and time to purchase. Writes ``funnel``."""
    require_no_overlap(spark, output_folder, event_folder)
    events = read_with_table_schema(spark, event_folder, "events")
    return write_table(timed_funnel(events), f"{output_folder}/funnel")


def build_purchase_history(
    spark: SparkSession, purchase_folder: str, output_folder: str
) -> DataFrame:
    """Build the version history of each user's purchase category. Writes ``history``."""
    require_no_overlap(spark, output_folder, purchase_folder)
    purchases = read_with_table_schema(spark, purchase_folder, "purchases")
    return write_table(category_history(purchases), f"{output_folder}/history")
