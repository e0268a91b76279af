"""Order and revenue queries: aggregates by dimension and date, audits, restatements, forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs.sales import build_revenue_report, store_completed_orders
from tillwork.jobs.training import train_completion_model
from tillwork.models.forecast import forecast_addon_revenue
from tillwork.operators import order_quality, revenue
from tillwork.operators.daily_revenue import revenue_calendar, revenue_per_range
from tillwork.operators.orders import AMOUNTS, cast_money_to_double
from tillwork.plans.ordering import head
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import (
    COMPLETED,
    DATED,
    EXPORTED,
    RANGE_DAYS,
    iso_date,
    sum_money,
)
from tillwork.sources.archive import restore_log
from tillwork.sources.order_export import decode_orders
from tillwork.sources.rejects import split_rejects
from tillwork.sources.tables import read_table
from tillwork.streaming.replay import replay_table
from tillwork.streaming.sales import stream_period_revenue

# The completion model trains on orders before this date and scores the rest.
COMPLETION_CUTOFF = date(2024, 7, 1)

_REVENUES = f"{sum_money('total_price')} AS revenue, {sum_money('addon_total')} AS addon_revenue"

_DAILY = f"""{DATED}, daily AS (
    SELECT order_day AS calendar_day, count(*) AS orders, sum(total_price) AS total_price,
           sum(addon_total) AS addon_total
    FROM dated GROUP BY 1
)"""


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five orders in arrival order."""
    return cast_money_to_double(head(_read_orders(spark, data_dir), "seq", 5))


ORDERS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY seq)::INT AS place,
       * REPLACE (total_price::DOUBLE AS total_price, addon_total::DOUBLE AS addon_total)
FROM shop_orders ORDER BY seq LIMIT 5
"""


def revenue_by_shipping_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by shipping type."""
    return cast_money_to_double(
        revenue.revenue_by(_read_orders(spark, data_dir), "shipping_type")
    )


REVENUE_BY_SHIPPING_TYPE_SQL = f"""
WITH {COMPLETED} SELECT shipping_type, {sum_money("total_price")} AS revenue
FROM completed WHERE shipping_type IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product type."""
    return cast_money_to_double(
        revenue.revenue_by(_read_orders(spark, data_dir), "product_type")
    )


REVENUE_BY_PRODUCT_TYPE_SQL = f"""
WITH {COMPLETED} SELECT product_type, {sum_money("total_price")} AS revenue
FROM completed WHERE product_type IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def addon_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate add-on revenue by month."""
    return cast_money_to_double(
        revenue.addon_revenue(_read_orders(spark, data_dir), "month")
    )


ADDON_REVENUE_BY_MONTH_SQL = f"""
WITH {DATED} SELECT month_label, {sum_money("addon_total")} AS addon_revenue
FROM dated GROUP BY 1 ORDER BY 1
"""


def addon_revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate add-on revenue by quarter."""
    return cast_money_to_double(
        revenue.addon_revenue(_read_orders(spark, data_dir), "quarter")
    )


ADDON_REVENUE_BY_QUARTER_SQL = f"""
WITH {DATED} SELECT quarter_label, {sum_money("addon_total")} AS addon_revenue
FROM dated GROUP BY 1 ORDER BY 1
"""


def revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue report on the order export CSV files and return its four chart series."""
    export_dir = restore_log(read_table(spark, data_dir, "order_export"))
    output_dir = new_scratch_path(spark, "revenue-report")
    series = build_revenue_report(spark, export_dir, output_dir, in_pieces=True)
    return cast_money_to_double(series)


REVENUE_REPORT_JOB_SQL = f"""
WITH {EXPORTED}, kept AS (SELECT * FROM exported WHERE order_status = 'Completed'), points AS (
    SELECT 'shipping_type' AS report, shipping_type AS label, total_price AS amount FROM kept
    UNION ALL SELECT 'product_type', product_type, total_price FROM kept
    UNION ALL SELECT 'month', left(purchase_date::VARCHAR, 7), addon_total FROM kept
    UNION ALL SELECT 'quarter', left(purchase_date::VARCHAR, 4) || 'Q' || quarter(purchase_date),
                     addon_total FROM kept
)
SELECT report, label, row_number() OVER (PARTITION BY report ORDER BY label)::INT AS place,
       {sum_money("amount")} AS revenue
FROM points WHERE label IS NOT NULL GROUP BY 1, 2
"""


def completed_orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write completed orders partitioned by quarter and month, and return the stored rows."""
    stored = store_completed_orders(
        _read_orders(spark, data_dir), new_scratch_path(spark, "orders")
    )
    columns = [
        "seq",
        "customer_id",
        *AMOUNTS,
        "order_day",
        "month_label",
        "quarter_label",
    ]
    return cast_money_to_double(stored.select(*columns))


COMPLETED_ORDERS_BY_PERIOD_SQL = f"""
WITH {DATED}
SELECT seq, customer_id, total_price::DOUBLE AS total_price, addon_total::DOUBLE AS addon_total,
       order_day, month_label, quarter_label
FROM dated
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by quarter, product and shipping type, with subtotals and a grand total."""
    return cast_money_to_double(
        revenue.revenue_subtotals(_read_orders(spark, data_dir))
    )


REVENUE_SUBTOTALS_SQL = f"""
WITH {COMPLETED}, labelled AS (
    SELECT grouped_by, if(contains(grouped_by, 'Q'), quarter_label, 'ALL') AS quarter_label,
           if(contains(grouped_by, 'P'), product_type, 'ALL') AS product_type,
           if(contains(grouped_by, 'S'), shipping_type, 'ALL') AS shipping_type,
           customer_id, total_price, addon_total
    FROM (SELECT *, unnest(['total', 'Q', 'P', 'S', 'QP', 'QS', 'PS', 'QPS']) AS grouped_by
          FROM completed)
)
SELECT grouped_by, quarter_label, product_type, shipping_type, count(*) AS order_count,
       count(DISTINCT customer_id) AS customers, {_REVENUES}
FROM labelled WHERE quarter_label || product_type || shipping_type IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def addon_attach_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly add-on attach rate and add-on revenue per product type."""
    return cast_money_to_double(
        revenue.addon_attach_by_month(_read_orders(spark, data_dir))
    )


ADDON_ATTACH_BY_MONTH_SQL = f"""
WITH {DATED}, months AS (
    SELECT product_type, month_label, quarter_label,
           year(order_day) * 12 + month(order_day) AS month_no, count(*) AS order_count,
           count(*) FILTER (addon_total > 0) / count(*) AS attach_rate,
           coalesce(sum(addon_total), 0) AS earned
    FROM dated WHERE product_type IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT product_type, month_label, order_count, attach_rate, earned::DOUBLE AS addon_revenue,
       sum(earned) OVER (PARTITION BY product_type ORDER BY month_no
                         RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)::DOUBLE AS previous_month,
       sum(earned) OVER (PARTITION BY product_type, quarter_label
                         ORDER BY month_no)::DOUBLE AS quarter_to_date
FROM months
"""


def addon_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and price per product type and add-on from the order export."""
    orders, _ = split_rejects(
        decode_orders(read_table(spark, data_dir, "order_export"))
    )
    return revenue.addons_by_product(orders)


ADDON_SALES_BY_PRODUCT_SQL = f"""
WITH {EXPORTED}, sold AS (
    SELECT *, unnest(addons) AS addon, CASE WHEN len(addons) = 1 THEN addon_total END AS alone
    FROM (SELECT *, regexp_extract_all(extras, '[^,]+') AS addons FROM exported)
    WHERE order_status = 'Completed' AND product_type IS NOT NULL
)
SELECT product_type, addon, count(*) AS sold, avg(alone) AS price FROM sold GROUP BY 1, 2
"""


def repeated_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue that comes from duplicate orders."""
    return cast_money_to_double(
        order_quality.audit_duplicate_orders(_read_orders(spark, data_dir))
    )


REPEATED_ORDERS_AUDIT_SQL = f"""
WITH {DATED}, marked AS (
    SELECT *, customer_id IS NOT NULL AND row_number() OVER copies > 1 AS is_repeat FROM dated
    WINDOW copies AS (PARTITION BY customer_id, payment_method, total_price, addon_total,
                                   shipping_type, product_type, purchase_date ORDER BY seq)
)
SELECT month_label, count(*) AS order_count, count(*) FILTER (is_repeat) AS repeated_orders,
       {sum_money("if(is_repeat, total_price, 0)")} AS repeated_revenue,
       {sum_money("if(is_repeat, addon_total, 0)")} AS repeated_addon_revenue
FROM marked GROUP BY 1
"""


def order_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and labels that are case or whitespace variants of a more common value."""
    return order_quality.find_label_variants(_read_orders(spark, data_dir))


ORDER_LABEL_VARIANTS_SQL = """
SELECT column_name, label, first(label) OVER spellings AS usual_label, count(*) AS order_count
FROM shop_orders UNPIVOT (
    label FOR column_name IN (order_status, payment_method, shipping_type, product_type)
)
GROUP BY 1, 2
WINDOW spellings AS (
    PARTITION BY column_name, lower(trim(label, ' ')) ORDER BY count(*) DESC, label
)
QUALIFY label <> usual_label
"""


def excluded_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order count and revenue excluded from each report, by reason."""
    return cast_money_to_double(revenue.audit_exclusions(_read_orders(spark, data_dir)))


EXCLUDED_ORDERS_AUDIT_SQL = f"""
WITH per_report AS (
    SELECT *, unnest(['customer', 'shipping_type', 'product_type', 'period']) AS report,
           unnest([customer_id IS NULL, shipping_type IS NULL, product_type IS NULL,
                   {iso_date("purchase_date")} IS NULL]) AS lacks_key
    FROM shop_orders
)
SELECT report,
       CASE WHEN order_status = 'Completed' THEN if(lacks_key, 'no_key', 'counted')
            WHEN lower(trim(order_status, ' ')) = 'completed' THEN 'status_variant'
            ELSE 'not_completed' END AS outcome,
       count(*) AS order_count, {_REVENUES}
FROM per_report GROUP BY 1, 2
"""


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 7-day and running totals, zero-filling missing dates."""
    return cast_money_to_double(revenue_calendar(_read_orders(spark, data_dir)))


DAILY_REVENUE_CALENDAR_SQL = f"""
WITH {_DAILY}, calendar AS (
    SELECT unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY))::DATE
           AS calendar_day
    FROM daily
)
SELECT calendar_day, coalesce(orders, 0) AS order_count,
       coalesce(total_price, 0)::DOUBLE AS revenue,
       coalesce(addon_total, 0)::DOUBLE AS addon_revenue,
       coalesce(sum(total_price) OVER (days ROWS 6 PRECEDING), 0)::DOUBLE AS revenue_7d,
       coalesce(sum(total_price) OVER days, 0)::DOUBLE AS running_revenue
FROM calendar LEFT JOIN daily USING (calendar_day) WINDOW days AS (ORDER BY calendar_day)
"""


def revenue_per_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completed order count and revenue for each requested date range."""
    ranges = read_table(spark, data_dir, "date_ranges")
    return cast_money_to_double(
        revenue_per_range(ranges, _read_orders(spark, data_dir))
    )


REVENUE_PER_DATE_RANGE_SQL = f"""
WITH {_DAILY}, {RANGE_DAYS}
SELECT range_id, count(day_no) > 0 AS is_good, coalesce(sum(orders), 0)::BIGINT AS order_count,
       {_REVENUES}
FROM date_ranges LEFT JOIN range_days USING (range_id) LEFT JOIN daily USING (calendar_day)
GROUP BY 1
"""


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue at month close with revenue restated for late-arriving orders."""
    return cast_money_to_double(
        revenue.monthly_restatement(_read_orders(spark, data_dir))
    )


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH {DATED}
SELECT month_label, count(*) AS order_count, count(*) FILTER (is_late) AS late_orders,
       {sum_money("if(is_late, 0, total_price)")} AS revenue_at_close,
       {sum_money("if(is_late, 0, addon_total)")} AS addon_at_close, {_REVENUES}
FROM (SELECT *, max(month_label) OVER (ORDER BY seq) > month_label AS is_late FROM dated)
GROUP BY 1
"""


def period_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders as an out-of-order stream and return monthly and quarterly revenue."""
    feed = replay_table(_read_orders(spark, data_dir))
    output_dir = new_scratch_path(spark, "revenue-stream")
    return cast_money_to_double(
        stream_period_revenue(spark, feed.folder, output_dir, **feed.sizing)
    )


PERIOD_REVENUE_STREAM_SQL = f"""
WITH {DATED}
SELECT grain, label, count(*) AS order_count, {_REVENUES}
FROM (SELECT *, unnest(['month', 'quarter']) AS grain,
             unnest([month_label, quarter_label]) AS label FROM dated)
GROUP BY 1, 2
"""


def order_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before the cutoff and predict the completion probability of the rest."""
    output_dir = new_scratch_path(spark, "completion")
    return train_completion_model(
        _read_orders(spark, data_dir), COMPLETION_CUTOFF, output_dir
    )


def addon_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily add-on revenue per product type for the next four weeks."""
    return forecast_addon_revenue(_read_orders(spark, data_dir))


ADDON_REVENUE_FORECAST_SQL = f"""
WITH {DATED}, observed AS (
    SELECT product_type, isodow(order_day) AS weekday, max(order_day) OVER () AS latest,
           order_day - latest AS x, {sum_money("addon_total")} AS y
    FROM dated WHERE product_type IS NOT NULL GROUP BY product_type, order_day
), levels AS (
    SELECT product_type, weekday, avg(x) AS mean_x, avg(y) AS mean_y FROM observed GROUP BY 1, 2
), trends AS (
    SELECT product_type, latest, count(*)::INT AS observed_days,
           sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) * (x - mean_x)) AS slope,
           unnest(generate_series(1, 28))::INT AS ahead
    FROM observed JOIN levels USING (product_type, weekday)
    GROUP BY 1, 2 HAVING count(*) >= 28 AND count(DISTINCT weekday) = 7
)
SELECT product_type, latest + ahead AS calendar_day,
       mean_y + slope * (ahead - mean_x) AS forecast, observed_days
FROM trends JOIN levels USING (product_type) WHERE weekday = isodow(latest + ahead)
"""
