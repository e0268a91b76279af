"""Revenue aggregated by day and by date range.

Orders are aggregated to one row per day before any window is applied. Valid dates span the years
1 to 9999, so the windows process at most 3.7 million narrow rows regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.basics import total
from tillwork.operators.date_ranges import validate_ranges, filter_valid_ranges
from tillwork.operators.orders import dated_orders, revenue_measures
from tillwork.operators.revenue import MEASURES
from tillwork.plans.joins import Lookup


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue totals for each ``order_day`` with completed orders."""
    return dated_orders(orders).groupBy("order_day").agg(*revenue_measures())


def revenue_calendar(orders: DataFrame) -> DataFrame:
    """Return every day from first to last order, with 7-day rolling and cumulative revenue."""
    next_order_day = F.lead("order_day").over(Window.orderBy("order_day"))
    has_orders = F.col("calendar_day") == F.col("order_day")
    calendar = (
        daily_totals(orders)
        .withColumn("until", F.coalesce(F.date_sub(next_order_day, 1), "order_day"))
        .withColumn("calendar_day", F.explode(F.sequence("order_day", "until")))
        .select(
            "calendar_day",
            *(
                F.when(has_orders, F.col(name)).otherwise(0).alias(name)
                for name in MEASURES
            ),
        )
    )
    day_window = Window.orderBy("calendar_day")
    return calendar.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(day_window.rowsBetween(-6, 0)),
            "running_revenue": F.sum("revenue").over(day_window),
        }
    )


def revenue_per_range(ranges: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count and revenue totals per date range, or zeros for an invalid range.

    Each measure is the running total on the end date minus that on the day before the start date.
    This takes two lookups per range, regardless of its length or overlap with other ranges.
    """
    prior_day = F.date_sub("start_day", 1)
    end = F.col("end_day")
    bounds = (
        filter_valid_ranges(ranges)
        .select(F.explode(F.array(prior_day, end)).alias("order_day"))
        .distinct()
    )
    day_window = Window.orderBy("order_day")
    running_totals = Lookup(
        daily_totals(orders)
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy("order_day")
        .agg(*(F.sum(total(name)).over(day_window).alias(name) for name in MEASURES)),
        "order_day",
    )

    def with_totals_at(df: DataFrame, day: Column, output_col: str) -> DataFrame:
        joined_df = running_totals.join(
            df.withColumn("order_day", day), "left", spread_by=["range_id"]
        )
        return joined_df.select(*df.columns, F.struct(*MEASURES).alias(output_col))

    totals_df = with_totals_at(
        with_totals_at(validate_ranges(ranges), prior_day, "before"), end, "after"
    )
    is_valid = F.col("status") == "ok"
    deltas = {name: F.col("after")[name] - F.col("before")[name] for name in MEASURES}
    return totals_df.select(
        "range_id",
        is_valid.alias("is_good"),
        *(
            F.when(is_valid, amount).otherwise(0).alias(name)
            for name, amount in deltas.items()
        ),
    )
