"""Revenue of completed orders by shipping type, product type and period.

An order with a missing dimension or date is excluded only from the reports that need that value.
Sums use decimals, so results don't depend on how the rows are partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.basics import total
from tillwork.functions.dates import month_label, quarter_label
from tillwork.operators.orders import (
    COMPLETED,
    completed_orders,
    dated_orders,
    is_completed,
    order_day,
    revenue_measures,
    sum_columns,
    with_period,
)
from tillwork.plans.skew import repartition_across_tasks

MEASURES = ("order_count", "revenue", "addon_revenue")
REPORTS = ("shipping_type", "product_type", "month", "quarter")

_SUBTOTAL_LETTERS = {"Q": "quarter", "P": "product_type", "S": "shipping_type"}


def _month() -> Column:
    return F.trunc("order_day", "month").alias("month")


def revenue_by(orders: DataFrame, group_col: str) -> DataFrame:
    """Return product ``revenue`` per non-null value of ``group_col``, sorted by that column."""
    valid_df = completed_orders(orders).filter(F.col(group_col).isNotNull())
    return (
        valid_df.groupBy(group_col)
        .agg(total("total_price").alias("revenue"))
        .orderBy(group_col)
    )


def addon_revenue(orders: DataFrame, grain: str) -> DataFrame:
    """Return ``addon_revenue`` for each ``month`` or ``quarter`` with orders, sorted by period."""
    period_totals = (
        dated_orders(orders)
        .groupBy(F.trunc("order_day", grain).alias("start"))
        .agg(total("addon_total").alias("addon_revenue"))
    )
    label = f"{grain}_label"
    return (
        with_period(period_totals, "start", grain)
        .select(label, "addon_revenue")
        .orderBy(label)
    )


def chart_series(orders: DataFrame, date_col: Column | None = None) -> DataFrame:
    """Compute all four ``REPORTS`` in one pass, as ``report``, ``label`` and ``revenue``.

    Shipping and product types report product revenue; months and quarters report add-on revenue.
    ``date_col`` is the order date and defaults to ``purchase_date`` parsed as an ISO date.
    """
    month = F.trunc(order_day() if date_col is None else date_col, "month").alias(
        "month"
    )
    grouped = completed_orders(orders).groupBy("shipping_type", "product_type", month)

    def make_point(report: str, label: Column, amount_col: str) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            label.alias("label"),
            F.col(amount_col).alias("revenue"),
        )

    points = F.array(
        make_point("shipping_type", F.col("shipping_type"), "revenue"),
        make_point("product_type", F.col("product_type"), "revenue"),
        make_point("month", month_label(F.col("month")), "addon_revenue"),
        make_point("quarter", quarter_label(F.col("month")), "addon_revenue"),
    )
    return (
        grouped.agg(*revenue_measures())
        .select(F.inline(points))
        .filter(F.col("label").isNotNull())
        .groupBy("report", "label")
        .agg(*sum_columns("revenue"))
    )


def revenue_subtotals(orders: DataFrame) -> DataFrame:
    """Compute a cube of orders, customers and revenue by quarter, product type and shipping type.

    ``grouped_by`` identifies the grouping set with the letters Q, P and S, or is ``total``.
    Dimensions outside the set hold ``ALL``. An order with a null dimension is excluded only from
    the grouping sets that use that dimension.
    """
    dimensions = list(_SUBTOTAL_LETTERS.values())
    completed = completed_orders(orders).withColumn(
        "quarter", F.trunc(order_day(), "quarter")
    )
    # Sums roll up from the finest grain, but distinct counts don't. Partitioning by customer lets
    # the rows expanded for the eight grouping sets be deduplicated without another shuffle.
    amounts = _expand_grouping_sets(
        completed.groupBy(*dimensions).agg(*revenue_measures())
    )
    customer_groups = completed.dropna(subset="customer_id").select(
        *dimensions, "customer_id"
    )
    customer_counts = (
        _expand_grouping_sets(
            repartition_across_tasks(customer_groups.distinct(), "customer_id")
        )
        .distinct()
        .groupBy("grouped_by", *dimensions)
        .agg(F.count("*").alias("customers"))
    )

    def label_or_all(letter: str, label: Column) -> Column:
        return F.when(F.col("grouped_by").contains(letter), label).otherwise("ALL")

    return (
        amounts.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(
            "grouped_by",
            label_or_all("Q", quarter_label(F.col("quarter"))).alias("quarter_label"),
            label_or_all("P", F.col("product_type")).alias("product_type"),
            label_or_all("S", F.col("shipping_type")).alias("shipping_type"),
        )
        .agg(
            *sum_columns("order_count"),
            total("customers").alias("customers"),
            *sum_columns(*MEASURES[1:]),
        )
        .dropna()
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set (``grouped_by``), nulling dimensions outside the set."""
    grouping_sets = ["total", "Q", "P", "S", "QP", "QS", "PS", "QPS"]
    return df.withColumn("grouped_by", F.explode(F.lit(grouping_sets))).withColumns(
        {
            name: F.when(F.col("grouped_by").contains(letter), F.col(name))
            for letter, name in _SUBTOTAL_LETTERS.items()
        }
    )


def addon_attach_by_month(orders: DataFrame) -> DataFrame:
    """Return the add-on attach rate and revenue per product type and month.

    Includes previous-month and quarter-to-date add-on revenue. ``previous_month`` is null if the
    product type had no orders in the preceding calendar month.
    """
    month_window = Window.partitionBy("product_type").orderBy("month")
    qtd_window = Window.partitionBy(
        "product_type", F.trunc("month", "quarter")
    ).orderBy("month")
    is_adjacent = F.lag("month").over(month_window) == F.add_months("month", -1)
    return (
        dated_orders(orders)
        .filter(F.col("product_type").isNotNull())
        .groupBy("product_type", _month())
        .agg(
            *revenue_measures(),
            F.count_if(F.col("addon_total") > 0).alias("with_addons"),
        )
        .select(
            "product_type",
            month_label(F.col("month")).alias("month_label"),
            "order_count",
            (F.col("with_addons") / F.col("order_count")).alias("attach_rate"),
            "addon_revenue",
            F.when(is_adjacent, F.lag("addon_revenue").over(month_window)).alias(
                "previous_month"
            ),
            F.sum("addon_revenue").over(qtd_window).alias("quarter_to_date"),
        )
    )


def addons_by_product(exported_orders: DataFrame) -> DataFrame:
    """Summarize sales by product type and add-on, using the export's ``extras`` list.

    ``sold`` counts the occurrences of an add-on. An order has only one add-on total, so ``price``
    is the mean over orders containing only that add-on, or null if there are none.
    """
    addons = F.array_remove(F.split("extras", ","), "")
    unit_price = F.when(F.array_size("addons") == 1, F.col("addon_total"))
    return (
        completed_orders(exported_orders)
        .filter(F.col("product_type").isNotNull())
        .withColumn("addons", addons)
        .select(
            "product_type",
            F.explode("addons").alias("addon"),
            unit_price.alias("alone"),
        )
        .groupBy("product_type", "addon")
        .agg(
            F.count("*").alias("sold"),
            F.try_divide(F.sum("alone").cast("double"), F.count("alone")).alias(
                "price"
            ),
        )
    )


def audit_exclusions(orders: DataFrame) -> DataFrame:
    """Aggregate all orders per report by outcome: ``counted`` or an exclusion reason.

    The reasons are ``status_variant`` (completed except for case or surrounding spaces),
    ``not_completed`` and ``no_key`` (the report's customer, dimension or date is missing).
    """
    status_error = (
        F.when(is_completed(), None)
        .when(
            F.col("order_status").rlike(rf"(?i)\A *{COMPLETED} *\z"), "status_variant"
        )
        .otherwise("not_completed")
    )
    report_keys = {
        "customer": F.col("customer_id"),
        "shipping_type": F.col("shipping_type"),
        "product_type": F.col("product_type"),
        "period": order_day(),
    }
    has_keys = [key.isNotNull().alias(report) for report, key in report_keys.items()]
    outcome = F.coalesce(
        "status_fault", F.when(F.col("has_key"), "counted").otherwise("no_key")
    )
    return (
        orders.groupBy(status_error.alias("status_fault"), *has_keys)
        .agg(*revenue_measures())
        .unpivot(["status_fault", *MEASURES], list(report_keys), "report", "has_key")
        .groupBy("report", outcome.alias("outcome"))
        .agg(*sum_columns(*MEASURES))
    )


def monthly_restatement(orders: DataFrame) -> DataFrame:
    """Return each month's revenue at close and restated to include late-arriving orders.

    A month closes when the first order of any later month arrives. This is derived from each
    month's minimum ``seq``, which avoids sorting the orders. The month table is safe to broadcast:
    years 1 to 9999 contain only 119,988 months.
    """
    dated_df = dated_orders(orders).select(
        "seq", _month(), "total_price", "addon_total"
    )
    later_months = Window.orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    month_cutoffs = (
        dated_df.groupBy("month")
        .agg(F.min("seq").alias("opened_at"))
        .select("month", F.min("opened_at").over(later_months).alias("closed_at"))
    )
    is_on_time = F.col("closed_at").isNull() | (F.col("seq") < F.col("closed_at"))
    return (
        dated_df.join(F.broadcast(month_cutoffs), "month")
        .groupBy("month")
        .agg(
            month_label(F.col("month")).alias("month_label"),
            F.count("*").alias("order_count"),
            F.count_if(~is_on_time).alias("late_orders"),
            total(F.when(is_on_time, F.col("total_price"))).alias("revenue_at_close"),
            total(F.when(is_on_time, F.col("addon_total"))).alias("addon_at_close"),
            total("total_price").alias("revenue"),
            total("addon_total").alias("addon_revenue"),
        )
        .drop("month")
    )
