"""Data quality checks that quantify order issues the sales reports don't correct for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import most_frequent, total
from tillwork.functions.dates import month_label
from tillwork.operators.orders import dated_orders

LABEL_COLUMNS = ["order_status", "payment_method", "shipping_type", "product_type"]


def audit_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Count duplicate completed orders per month and sum the revenue they add.

    A duplicate has a non-null customer ID and matches an earlier order on every column but ``seq``.
    """
    dated_df = dated_orders(orders).drop("seq")
    duplicate_count = F.when(
        F.col("customer_id").isNotNull(), F.col("count") - 1
    ).otherwise(0)
    return (
        dated_df.groupBy(*dated_df.columns)
        .count()
        .groupBy(F.trunc("order_day", "month").alias("month"))
        .agg(
            month_label(F.col("month")).alias("month_label"),
            F.sum("count").alias("order_count"),
            F.sum(duplicate_count).alias("repeated_orders"),
            total(duplicate_count * F.col("total_price")).alias("repeated_revenue"),
            total(duplicate_count * F.col("addon_total")).alias(
                "repeated_addon_revenue"
            ),
        )
        .drop("month")
    )


def find_label_variants(orders: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or leading/trailing spaces.

    Reports match labels exactly, so each variant appears as a separate category or, for a status,
    causes its orders to be filtered out.
    """
    label_counts = (
        orders.unpivot([], LABEL_COLUMNS, "column_name", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(
            F.count("*").alias("order_count"), F.lower(F.trim("label")).alias("folded")
        )
    )
    label = F.col("label")
    canonical_labels = label_counts.groupBy("column_name", "folded").agg(
        most_frequent(label, F.col("order_count"), label).alias("usual_label")
    )
    return (
        label_counts.join(canonical_labels, ["column_name", "folded"])
        .filter(label != F.col("usual_label"))
        .select("column_name", "label", "usual_label", "order_count")
    )
