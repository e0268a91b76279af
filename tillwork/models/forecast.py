"""Daily add-on revenue forecasts per product type, using a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.basics import total
from tillwork.operators.orders import dated_orders
from tillwork.plans.scratch import checkpoint


def forecast_addon_revenue(
    orders: DataFrame, days: int = 28, min_days: int = 28
) -> DataFrame:
    """Forecast add-on revenue per product type for the ``days`` after the latest order overall.

    The model is a least-squares fit with one intercept per weekday and a shared slope. The slope is
    the pooled within-weekday covariance divided by the pooled variance, so all product types are
    fitted together using aggregations. Days without orders are treated as missing. Product types
    need at least ``min_days`` observations covering all seven weekdays.
    """
    daily_revenue = checkpoint(
        dated_orders(orders)
        .filter(F.col("product_type").isNotNull())
        .groupBy("product_type", "order_day")
        .agg(total("addon_total").cast("double").alias("amount"))
    )
    weekday_stats = (
        daily_revenue.withColumn(
            "latest", daily_revenue.agg(F.max("order_day")).scalar()
        )
        .withColumn("ahead", F.datediff("order_day", "latest"))
        .groupBy("product_type", "latest", F.pmod("ahead", F.lit(7)).alias("weekday"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("ahead").alias("mean_ahead"),
            F.avg("amount").alias("mean_amount"),
            F.regr_sxy("amount", "ahead").alias("covariation"),
            F.regr_sxx("amount", "ahead").alias("variation"),
        )
    )
    window = Window.partitionBy("product_type")
    slope = F.try_divide(
        F.sum("covariation").over(window), F.sum("variation").over(window)
    )
    fitted = weekday_stats.withColumns(
        {
            "observed_days": F.sum("observations").over(window).cast("int"),
            "weekdays_seen": F.count("*").over(window),
            "slope": slope,
        }
    ).filter((F.col("observed_days") >= min_days) & (F.col("weekdays_seen") == 7))
    forecast = F.col("mean_amount") + F.col("slope") * (
        F.col("ahead") - F.col("mean_ahead")
    )
    return (
        fitted.withColumn(
            "ahead", F.explode(F.sequence("weekday", F.lit(days + 7), F.lit(7)))
        )
        .filter(F.col("ahead").between(1, days))
        .select(
            "product_type",
            F.date_add("latest", "ahead").alias("calendar_day"),
            forecast.alias("forecast"),
            "observed_days",
        )
    )
