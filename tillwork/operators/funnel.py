"""The purchase funnel: buyers' visits joined to their latest purchase category.

A user's category comes from their latest purchase, even if it is null or empty. A buyer is a user
whose category is neither. The latest purchase is selected before empty categories are filtered
out, so a later empty category removes the user from the funnel. IDs are matched exactly, and null
IDs never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import is_non_empty
from tillwork.functions.text import format_purchase_line
from tillwork.plans.joins import Lookup
from tillwork.plans.ordering import head

FUNNEL_COLUMNS = ("user_id", "source", "category")


def get_latest_per_key(
    df: DataFrame, key: str, value: str, order_by: Column | str
) -> DataFrame:
    """Return the latest ``value``, even if null, for each non-null ``key``.

    ``first_seen`` is the key's minimum ``order_by``. Uses an aggregation rather than a window so
    that hot keys are reduced before the shuffle.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(value, order_by).alias(value), F.min(order_by).alias("first_seen")
        )
    )


def purchase_lookup(purchases: DataFrame, order_by: Column | str = "seq") -> DataFrame:
    """Return each user's latest ``category``."""
    return get_latest_per_key(purchases, "user_id", "category", order_by).drop(
        "first_seen"
    )


def filter_buyers(lookup: DataFrame) -> DataFrame:
    """Filter a purchase lookup to users with a non-empty ``category``."""
    return lookup.filter(is_non_empty(F.col("category")))


def find_buyers(purchases: DataFrame, order_by: Column | str = "seq") -> DataFrame:
    """Return the buyers and their latest ``category``."""
    return filter_buyers(purchase_lookup(purchases, order_by))


def buyer_lookup(purchases: DataFrame, order_by: Column | str = "seq") -> Lookup:
    """Build a buyer lookup that can be reused across joins with visit tables."""
    return Lookup(find_buyers(purchases, order_by), "user_id")


def funnel(
    visits: DataFrame, buyers: Lookup, visit_id: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return all visits by ``buyers``, including duplicates, with the buyer's ``category``."""
    return buyers.join(visits, "inner", spread_by=visit_id).select(
        *visits.columns, "category"
    )


def categorise_visits(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``has_purchase`` and the user's latest ``category``, even if empty, to every visit."""
    lookup = Lookup(
        purchase_lookup(purchases).withColumn("matched", F.lit(True)), "user_id"
    )
    return lookup.join(visits, "left", spread_by=["seq"]).select(
        *visits.columns, "category", F.col("matched").isNotNull().alias("has_purchase")
    )


def preview_lookup(purchases: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` users seen and their latest category, formatted in ``printed``."""
    first_users = head(
        get_latest_per_key(purchases, "user_id", "category", "seq"), "first_seen", limit
    )
    formatted_line = format_purchase_line(F.col("user_id"), F.col("category"))
    return first_users.select(
        "place", "user_id", "category", formatted_line.alias("printed")
    )


def get_lookup_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the new or changed rows of ``incoming_df``, with ``old_category`` and ``change``."""
    old_categories = existing_df.select(
        "user_id",
        F.col("category").alias("old_category"),
        F.lit("updated").alias("change"),
    )
    has_changed = ~F.col("category").eqNullSafe(F.col("old_category"))
    return (
        incoming_df.join(old_categories, "user_id", "left")
        .filter(F.col("change").isNull() | has_changed)
        .fillna("inserted", "change")
    )


def get_funnel_changes(visits: DataFrame, changed_users: DataFrame) -> DataFrame:
    """Map ``get_lookup_changes`` rows to funnel visits to ``insert``, ``update`` or ``delete``."""
    old, new = (
        F.nullif(F.col(name), F.lit("")) for name in ("old_category", "category")
    )
    change = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    category_changes = changed_users.filter(~old.eqNullSafe(new)).select(
        "user_id",
        old.alias("old_category"),
        new.alias("new_category"),
        change.alias("change"),
    )
    affected_visits = Lookup(category_changes, "user_id").join(
        visits, "inner", spread_by=["seq"]
    )
    return affected_visits.select(
        *visits.columns, "old_category", "new_category", "change"
    )
