"""Order filters, date parsing and aggregates shared by all sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tillwork.functions.basics import total
from tillwork.functions.dates import PERIOD_LABELS, parse_iso_date
from tillwork.plans.projection import with_computed

COMPLETED = "Completed"
AMOUNTS = ("total_price", "addon_total")


def is_completed() -> Column:
    """Return whether the order status is exactly ``Completed``."""
    return F.col("order_status") == COMPLETED


def order_day() -> Column:
    """Parse ``purchase_date`` as an ISO date, returning null if it is invalid."""
    return parse_iso_date(F.col("purchase_date"))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders, replacing NaN amounts with null so that sums ignore them."""
    cleaned_amounts = {
        field.name: F.nanvl(field.name, F.lit(None))
        for field in orders.schema
        if field.name in AMOUNTS and isinstance(field.dataType, (FloatType, DoubleType))
    }
    return orders.filter(is_completed()).withColumns(cleaned_amounts)


def customer_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null ``customer_id``."""
    return completed_orders(orders).filter(F.col("customer_id").isNotNull())


def with_valid_day(orders: DataFrame) -> DataFrame:
    """Add ``order_day`` and drop orders without a valid date."""
    return with_computed(orders, "order_day", order_day()).filter(
        F.col("order_day").isNotNull()
    )


def dated_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with a valid date, added as ``order_day``."""
    return with_valid_day(completed_orders(orders))


def undated_orders(orders: DataFrame, date_col: Column | None = None) -> DataFrame:
    """Return completed orders where ``date_col`` (by default the parsed ISO date) is null."""
    return completed_orders(orders).filter(
        (order_day() if date_col is None else date_col).isNull()
    )


def with_period(df: DataFrame, date_col: str, *grains: str) -> DataFrame:
    """Add ``month_label`` or ``quarter_label`` from ``date_col`` for each of ``grains``."""
    return df.withColumns(
        {f"{grain}_label": PERIOD_LABELS[grain](F.col(date_col)) for grain in grains}
    )


def revenue_measures() -> list[Column]:
    """Return the ``order_count``, ``revenue`` and ``addon_revenue`` aggregates."""
    return [
        F.count("*").alias("order_count"),
        total("total_price").alias("revenue"),
        total("addon_total").alias("addon_revenue"),
    ]


def spend_measures() -> list[Column]:
    """Return the ``order_count``, ``total_spend`` and ``addon_spend`` aggregates."""
    return [
        F.count("*").alias("order_count"),
        total("total_price").alias("total_spend"),
        total("addon_total").alias("addon_spend"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step of a report."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
