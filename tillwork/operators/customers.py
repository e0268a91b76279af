"""Customer spend and preferences, computed from completed orders.

Profiles are built from partial aggregates per customer and payment method. Unlike a preferred
method, these can be merged, so the same code supports full builds, merges and streaming.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.basics import most_frequent
from tillwork.functions.dates import month_index, month_label, quarter_label
from tillwork.operators.orders import (
    customer_orders,
    dated_orders,
    spend_measures,
    sum_columns,
)
from tillwork.plans.ordering import Ranking
from tillwork.plans.scratch import checkpoint

SPEND_COLUMNS = ("order_count", "total_spend", "addon_spend")
PAYMENT_TOTAL_KEYS = ("customer_id", "payment_method")

_PREFERENCES = {
    "payment_method": "preferred_payment",
    "shipping_type": "preferred_shipping",
    "product_type": "preferred_product",
}


def customer_spend(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, with separate spend totals for goods and add-ons."""
    return customer_orders(orders).groupBy("customer_id").agg(*spend_measures())


def aggregate_payment_totals(
    orders: DataFrame, order_by: Column | str = "seq"
) -> DataFrame:
    """Aggregate count, spend and ``first_seen`` by customer and payment method (including null)."""
    grouped = customer_orders(orders).groupBy(*PAYMENT_TOTAL_KEYS)
    return grouped.agg(*spend_measures(), F.min(order_by).alias("first_seen"))


def merge_payment_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals for the same customer and payment method."""
    return totals.groupBy(*PAYMENT_TOTAL_KEYS).agg(
        *sum_columns(*SPEND_COLUMNS), F.min("first_seen").alias("first_seen")
    )


def build_profiles(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate payment totals into one profile per customer, including any ``extra_aggs``."""
    preferred = most_frequent(
        F.col("payment_method"), F.col("order_count"), F.col("first_seen")
    )
    return totals.groupBy("customer_id").agg(
        *sum_columns(*SPEND_COLUMNS), preferred.alias("preferred_payment"), *extra_aggs
    )


def customer_profile(orders: DataFrame, order_by: Column | str = "seq") -> DataFrame:
    """Return each customer's ``total_spend``, ``addon_spend`` and ``preferred_payment``.

    The preferred method is the most frequent one, with ties broken by first use according to
    ``order_by``. Orders with a null payment method only contribute to the totals.
    """
    return build_profiles(aggregate_payment_totals(orders, order_by)).drop(
        "order_count"
    )


def preview_profiles(orders: DataFrame, limit: int = 5) -> DataFrame:
    """Return profiles for the lowest ``limit`` customer IDs, aggregating only their orders."""
    customer_ids = customer_orders(orders).select("customer_id").distinct()
    first_ids = F.broadcast(customer_ids.orderBy("customer_id").limit(limit))
    return customer_profile(orders.join(first_ids, "customer_id", "left_semi")).orderBy(
        "customer_id"
    )


def customer_preferences(orders: DataFrame) -> DataFrame:
    """Return each customer's most frequent payment method, shipping type and product type.

    Ties are broken by the lowest value, so the result is independent of row order.
    ``payment_tied`` flags a tie for the payment method.
    """
    value_counts = (
        customer_orders(orders)
        .select(
            "customer_id",
            F.posexplode(F.array(*_PREFERENCES)).alias("attribute", "value"),
        )
        .groupBy("customer_id", "attribute", "value")
        .count()
    )
    count = F.col("count")
    values = {
        name: F.when(F.col("attribute") == index, F.col("value"))
        for index, name in enumerate(_PREFERENCES.values())
    }
    modes = {name: most_frequent(value, count, value) for name, value in values.items()}
    # A tie exists if and only if the lowest and highest of the most frequent methods differ.
    method = values["preferred_payment"]
    highest_mode = F.max_by(method, F.when(method.isNotNull(), F.struct(count, method)))
    return value_counts.groupBy("customer_id").agg(
        *(mode.alias(name) for name, mode in modes.items()),
        (~highest_mode.eqNullSafe(modes["preferred_payment"])).alias("payment_tied"),
    )


def payment_segments(orders: DataFrame) -> DataFrame:
    """Aggregate customer spend, median spend and loyalty by preferred payment method.

    ``loyalty`` is the fraction of orders with a non-null method that used the preferred one. The
    exact median is computed by rank, as Spark's built-in would hold a whole segment in one task.
    """
    paid_order_count = F.when(F.col("payment_method").isNotNull(), F.col("order_count"))
    profiles = build_profiles(
        aggregate_payment_totals(orders),
        F.max(paid_order_count).alias("loyal_orders"),
        F.sum(paid_order_count).alias("paid_orders"),
    ).filter(F.col("preferred_payment").isNotNull())
    ranked_df = Ranking(
        profiles, ["total_spend", "customer_id"], ["preferred_payment"]
    ).numbered()
    is_median_row = F.abs(2 * F.col("row_no") - F.col("group_total") - 1) <= 1
    return ranked_df.groupBy("preferred_payment").agg(
        F.count("*").alias("customers"),
        *sum_columns("total_spend", "addon_spend"),
        F.avg(F.when(is_median_row, F.col("total_spend"))).alias("median_spend"),
        (F.sum("loyal_orders") / F.sum("paid_orders")).alias("loyalty"),
    )


def top_customers_per_quarter(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each quarter's top customers by spend on goods, breaking ties by lowest customer ID.

    Spark applies the rank limit within each task first, so only ``limit`` rows per task and quarter
    reach the window.
    """
    quarter = F.trunc("order_day", "quarter").alias("quarter")
    spend_window = Window.partitionBy("quarter").orderBy(
        F.desc("total_spend"), "customer_id"
    )
    return (
        dated_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy(quarter, "customer_id")
        .agg(*spend_measures())
        .withColumn("place", F.row_number().over(spend_window))
        .filter(F.col("place") <= limit)
        .withColumn("quarter_label", quarter_label(F.col("quarter")))
        .select("quarter_label", "place", "customer_id", *SPEND_COLUMNS)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Both windows have one row per month in each partition, so the date range bounds their size.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_later = month_index(F.col("month")) - month_index(F.col("cohort"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        dated_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("order_day", "month").alias("month"))
        .agg(*spend_measures())
        .withColumn("cohort", first_month)
        .groupBy("cohort", months_later.alias("months_later"))
        .agg(
            F.count("*").alias("customers"), *sum_columns("total_spend", "addon_spend")
        )
        .select(
            month_label(F.col("cohort")).alias("cohort_label"),
            "months_later",
            "customers",
            (F.col("customers") / cohort_size).alias("retention"),
            "total_spend",
            "addon_spend",
        )
    )


def cross_sell(orders: DataFrame) -> DataFrame:
    """Compute shared customers, ``confidence`` and ``lift`` per ordered pair of product types.

    Customers with identical baskets are pre-aggregated before the pairs are generated.
    """
    baskets = checkpoint(
        customer_orders(orders)
        .filter(F.col("product_type").isNotNull())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_type")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )
    total_customers = baskets.agg(F.sum("customers")).scalar()
    basket_items = baskets.withColumn("product_type", F.explode("basket"))
    owner_counts = basket_items.groupBy("product_type").agg(
        F.sum("customers").alias("owners")
    )
    confidence = F.col("customers") / F.col("owners")
    return (
        basket_items.withColumn("other_type", F.explode("basket"))
        .filter(F.col("product_type") != F.col("other_type"))
        .groupBy("product_type", "other_type")
        .agg(*sum_columns("customers"))
        .join(owner_counts, "product_type")
        .join(owner_counts.toDF("other_type", "other_owners"), "other_type")
        .select(
            "product_type",
            "other_type",
            "customers",
            confidence.alias("confidence"),
            (confidence / (F.col("other_owners") / total_customers)).alias("lift"),
        )
    )
