"""Metrics from fixed-size sketches, for logs where exact distinct counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import null_to_empty, total
from tillwork.functions.dates import calendar_periods
from tillwork.operators.funnel import find_buyers
from tillwork.operators.orders import customer_orders, dated_orders
from tillwork.plans.joins import Lookup
from tillwork.plans.skew import find_hot_keys

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _distinct_sketch(col_name: str) -> Column:
    return F.hll_sketch_agg(col_name, HLL_LG_CONFIG_K)


def source_reach(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the exact ``visit_count`` and approximate distinct visitors and buyers per source."""
    # Hashing keeps the join key small. Sketches would also skip the empty string, a valid user ID.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")).alias(
        "user"
    )
    buyers = Lookup(
        find_buyers(purchases).select(user_hash, user_hash.alias("buyer")), "user"
    )
    return (
        buyers.join(
            visits.select("seq", user_hash, "source"), "left", spread_by=["seq"]
        )
        .groupBy(null_to_empty(F.col("source")).alias("source"))
        .agg(
            F.count("*").alias("visit_count"),
            F.hll_sketch_estimate(_distinct_sketch("user")).alias("visitors"),
            F.hll_sketch_estimate(_distinct_sketch("buyer")).alias("buyers"),
        )
    )


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` and a mergeable ``sketch`` of known customers per ``month``."""
    return (
        dated_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_day", "month").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            _distinct_sketch("customer_id").alias("sketch"),
        )
    )


def customers_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per month, quarter and all time."""
    all_time = F.struct(F.lit("all").alias("grain"), F.lit("all").alias("label"))
    periods = F.inline(F.array_append(calendar_periods(F.col("month")), all_time))
    return (
        monthly_sketches.select(periods, "order_count", "sketch")
        .groupBy("grain", "label")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def spend_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate customer ``spend`` percentiles per product type, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        customer_orders(orders)
        .filter(F.col("product_type").isNotNull())
        .groupBy("product_type", "customer_id")
        .agg(total("total_price").cast("double").alias("spend"))
        .groupBy("product_type")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx("spend", fractions, PERCENTILE_ACCURACY).alias("spend"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("product_type", "customers", F.inline(F.arrays_zip("pct", "spend")))
        .select("product_type", "pct", "customers", "spend")
    )


def find_heavy_hitters(visits: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return users with at least ``1 / share_denominator`` of the visits that have a user ID.

    The first pass counts visits in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, so the second pass counts only users in those buckets. There are no
    false negatives, the counts are exact, and the long tail of users is never shuffled.
    """
    identified_visits = visits.filter(F.col("user_id").isNotNull())
    candidates = find_hot_keys(identified_visits, "user_id", share_denominator)
    return (
        identified_visits.filter(candidates.is_hot())
        .groupBy("user_id")
        .agg(F.count("*").alias("visit_estimate"))
        .withColumn("total_visits", F.lit(candidates.row_count).cast("long"))
        .filter(F.col("visit_estimate") * share_denominator >= F.col("total_visits"))
    )
