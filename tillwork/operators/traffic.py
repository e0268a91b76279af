"""Traffic source and funnel conversion reports.

Visits are pre-aggregated per user before the join to purchases, so a user with millions of visits
contributes only a few rows. A user with millions of distinct sources is distributed across many
tasks. A null source is treated as an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import is_non_empty, most_frequent, null_to_empty
from tillwork.operators.funnel import buyer_lookup, find_buyers
from tillwork.plans.ordering import Ranking, with_previous
from tillwork.plans.shares import with_share


def visits_per_source(visits: DataFrame) -> DataFrame:
    """Return ``visit_count``, ``first_seq`` and ``last_seq`` per user and source."""
    return visits.groupBy(
        "user_id", null_to_empty(F.col("source")).alias("source")
    ).agg(
        F.count("*").alias("visit_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def source_conversion(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return total and in-funnel visits and visitors per source, with their conversion rates."""
    is_buyer = F.col("category").isNotNull()
    return (
        buyer_lookup(purchases)
        .join(visits_per_source(visits), "left", spread_by=["source"])
        .groupBy("source")
        .agg(
            F.sum("visit_count").alias("visit_count"),
            F.sum(F.when(is_buyer, F.col("visit_count")).otherwise(0)).alias(
                "funnel_visits"
            ),
            F.count("user_id").alias("visitors"),
            F.count_if(is_buyer).alias("buyers"),
        )
        .withColumn("visit_rate", F.col("funnel_visits") / F.col("visit_count"))
        .withColumn("buyer_rate", F.try_divide("buyers", "visitors"))
    )


def source_category_mix(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank each category's sources by buyers, visits and name, and add their share of its visits.

    Sources can be one-off links, so even a single category may have too many for one task.
    """
    counts = (
        buyer_lookup(purchases)
        .join(visits_per_source(visits), "inner", spread_by=["source"])
        .groupBy("category", "source")
        .agg(F.sum("visit_count").alias("visit_count"), F.count("*").alias("buyers"))
    )
    order_by = [F.desc("buyers"), F.desc("visit_count"), "source"]
    ranked_df = Ranking(counts, order_by, within=["category"]).numbered(
        total_of="visit_count"
    )
    return ranked_df.select(
        "category",
        "source",
        "visit_count",
        "buyers",
        (F.col("visit_count") / F.col("group_total")).alias("category_share"),
        F.col("row_no").cast("int").alias("place"),
    )


def reconcile_users(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return every user in either log with their funnel ``status``.

    The status is ``no_visit``, ``no_purchase``, ``in_funnel``, ``erased`` (a non-empty category
    was overwritten by an empty one) or ``no_category`` (the category was always empty).
    """
    has_user = F.col("user_id").isNotNull()
    visit_counts = (
        visits.filter(has_user)
        .groupBy("user_id")
        .agg(F.count("*").alias("visit_count"))
    )
    purchase_summary = (
        purchases.filter(has_user)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.max_by("category", "seq").alias("category"),
            F.bool_or(is_non_empty(F.col("category"))).alias("ever_usable"),
        )
    )
    status = (
        F.when(F.col("visit_count") == 0, "no_visit")
        .when(F.col("purchase_count") == 0, "no_purchase")
        .when(is_non_empty(F.col("category")), "in_funnel")
        .when(F.col("ever_usable"), "erased")
        .otherwise("no_category")
    )
    return (
        visit_counts.join(purchase_summary, "user_id", "full")
        .fillna(0, ["visit_count", "purchase_count"])
        .select(
            "user_id",
            "visit_count",
            "purchase_count",
            "category",
            status.alias("status"),
        )
    )


def buyer_sources(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the first, last and most frequent source for each buyer with visits.

    Ties are broken by the earliest visit.
    """
    top_source = most_frequent(
        F.col("source"), F.col("visit_count"), F.col("first_seq")
    )
    sources = (
        visits_per_source(visits)
        .groupBy("user_id")
        .agg(
            F.sum("visit_count").alias("visit_count"),
            F.min_by("source", "first_seq").alias("first_source"),
            F.max_by("source", "last_seq").alias("last_source"),
            top_source.alias("top_source"),
            F.max("visit_count").alias("top_source_visits"),
        )
    )
    return find_buyers(purchases).join(sources, "user_id")


def category_steps(purchases: DataFrame) -> DataFrame:
    """Return ``old_category`` and ``new_category`` for each purchase after a user's first."""
    history = purchases.filter(F.col("user_id").isNotNull()).select(
        "user_id", "seq", null_to_empty(F.col("category")).alias("new_category")
    )
    return (
        with_previous(history, "user_id", "seq", "new_category")
        .filter(F.col("previous").isNotNull())
        .select("user_id", F.col("previous").alias("old_category"), "new_category")
    )


def category_overwrites(purchases: DataFrame) -> DataFrame:
    """Count occurrences and distinct users per category transition, treating null as empty."""
    transitions = (
        category_steps(purchases)
        .groupBy("old_category", "new_category")
        .agg(
            F.count("*").alias("overwrites"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return with_share(
        transitions, "overwrites", within="old_category", name="old_share"
    )
