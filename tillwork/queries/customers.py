"""Queries for customer profiles, preferences, rankings and segments."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs import deliveries
from tillwork.jobs.sales import build_customer_profiles
from tillwork.jobs.summaries import summarise_customers
from tillwork.jobs.training import segment_customers
from tillwork.operators import customers, sketches
from tillwork.operators.orders import cast_money_to_double
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import DATED, EXPORTED, sum_money, profiles
from tillwork.sources.archive import restore_log
from tillwork.sources.tables import read_table, read_tables
from tillwork.streaming.replay import replay_table
from tillwork.streaming.sales import stream_customer_profiles

_PROFILES = profiles("shop_orders", "seq")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's completed order count and spend on goods and add-ons."""
    return cast_money_to_double(
        customers.customer_spend(read_table(spark, data_dir, "shop_orders"))
    )


CUSTOMER_SPEND_SQL = f"""
WITH {_PROFILES} SELECT customer_id, order_count, total_spend, addon_spend FROM profiles
"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, add-on spend and preferred payment method."""
    return cast_money_to_double(
        customers.customer_profile(read_table(spark, data_dir, "shop_orders"))
    )


CUSTOMER_PROFILE_SQL = f"""
WITH {_PROFILES} SELECT customer_id, total_spend, addon_spend, preferred_payment FROM profiles
"""


def customer_profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five customer profiles, ordered by customer id rather than spend."""
    return cast_money_to_double(
        customers.preview_profiles(read_table(spark, data_dir, "shop_orders"))
    )


CUSTOMER_PROFILE_PREVIEW_SQL = f"{CUSTOMER_PROFILE_SQL} ORDER BY customer_id LIMIT 5"


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store customer profiles from the order export's CSV files."""
    export_folder = restore_log(read_table(spark, data_dir, "order_export"))
    output_folder = new_scratch_path(spark, "profiles")
    profiles_df = build_customer_profiles(
        spark, export_folder, output_folder, in_pieces=True
    )
    return cast_money_to_double(profiles_df)


CUSTOMER_PROFILE_JOB_SQL = f"""
WITH {EXPORTED}, {profiles("exported", "(file_name, line_no)")}
SELECT customer_id, total_spend, addon_spend, preferred_payment FROM profiles
"""


def customer_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order export into the stored profiles and return each with its change type."""
    orders, export_lines = read_tables(spark, data_dir, "shop_orders", "order_export")
    store_folder = new_scratch_path(spark, "profile-store")
    deliveries.store_profiles(orders, store_folder)
    return cast_money_to_double(
        deliveries.merge_profiles(export_lines, store_folder).drop("order_count")
    )


CUSTOMER_PROFILE_MERGE_SQL = f"""
WITH {EXPORTED}, all_orders AS (
    SELECT *, 0 AS delivery, '' AS file_name, seq AS line_no FROM shop_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (purchase_date), 1 AS delivery FROM exported
), {profiles("all_orders", "(delivery, file_name, line_no)")}, changes AS (
    SELECT customer_id, CASE WHEN min(delivery) = 1 THEN 'inserted'
                             WHEN max(delivery) = 0 THEN 'unchanged' ELSE 'updated' END AS change
    FROM kept GROUP BY 1
)
SELECT customer_id, total_spend, addon_spend, preferred_payment, change
FROM profiles JOIN changes USING (customer_id)
"""


def customer_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders as an out-of-order stream and return the final customer profiles."""
    replay = replay_table(read_table(spark, data_dir, "shop_orders"))
    output_folder = new_scratch_path(spark, "profile-stream")
    profiles_df = stream_customer_profiles(
        spark, replay.folder, output_folder, **replay.sizing
    )
    return cast_money_to_double(profiles_df)


CUSTOMER_PROFILE_STREAM_SQL = (
    f"WITH {_PROFILES} SELECT * EXCLUDE (exact_spend) FROM profiles"
)


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent payment, shipping and product, ignoring row order."""
    return customers.customer_preferences(read_table(spark, data_dir, "shop_orders"))


CUSTOMER_PREFERENCES_SQL = """
WITH counted AS (
    SELECT *, count(payment_method) OVER (PARTITION BY customer_id, payment_method) AS payments,
           count(shipping_type) OVER (PARTITION BY customer_id, shipping_type) AS shipments,
           count(product_type) OVER (PARTITION BY customer_id, product_type) AS products
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
)
SELECT customer_id,
       first(payment_method ORDER BY payments DESC, payment_method) AS preferred_payment,
       first(shipping_type ORDER BY shipments DESC, shipping_type) AS preferred_shipping,
       first(product_type ORDER BY products DESC, product_type) AS preferred_product,
       count(DISTINCT payment_method) FILTER (payments = most) > 1 AS payment_tied
FROM (SELECT *, max(payments) OVER (PARTITION BY customer_id) AS most FROM counted) GROUP BY 1
"""


def payment_preference_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer spend and payment method loyalty by preferred payment method."""
    return cast_money_to_double(
        customers.payment_segments(read_table(spark, data_dir, "shop_orders"))
    )


PAYMENT_PREFERENCE_SEGMENTS_SQL = f"""
WITH {_PROFILES}, segments AS (
    SELECT preferred_payment, count(*) AS customers,
           median(exact_spend::DECIMAL(30, 3))::DOUBLE AS median_spend
    FROM profiles GROUP BY 1
)
SELECT preferred_payment, customers, {sum_money("total_price")} AS total_spend,
       {sum_money("addon_total")} AS addon_spend, median_spend,
       count(*) FILTER (payment_method = preferred_payment) / count(payment_method) AS loyalty
FROM kept JOIN preferred USING (customer_id) JOIN segments USING (preferred_payment)
GROUP BY preferred_payment, customers, median_spend
"""


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each quarter."""
    orders = read_table(spark, data_dir, "shop_orders")
    return cast_money_to_double(customers.top_customers_per_quarter(orders))


TOP_CUSTOMERS_PER_QUARTER_SQL = f"""
WITH {DATED}
SELECT quarter_label, row_number() OVER ranking::INT AS place, customer_id, count(*) AS order_count,
       {sum_money("total_price")} AS total_spend, {sum_money("addon_total")} AS addon_spend
FROM dated WHERE customer_id IS NOT NULL GROUP BY quarter_label, customer_id
WINDOW ranking AS (
    PARTITION BY quarter_label ORDER BY coalesce(sum(total_price), 0) DESC, customer_id
)
QUALIFY place <= 10
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts grouped by first order month."""
    return cast_money_to_double(
        customers.cohort_retention(read_table(spark, data_dir, "shop_orders"))
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {DATED}, cohorts AS (
    SELECT customer_id, min(month_label) AS cohort_label, min(order_day) AS first_day,
           count(*) OVER (PARTITION BY min(month_label)) AS cohort_size
    FROM dated WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT cohort_label, date_diff('month', first_day, order_day)::INT AS months_later,
       count(DISTINCT customer_id) AS customers, customers / any_value(cohort_size) AS retention,
       {sum_money("total_price")} AS total_spend, {sum_money("addon_total")} AS addon_spend
FROM dated JOIN cohorts USING (customer_id) GROUP BY 1, 2
"""


def approx_customers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month, per quarter and overall from monthly sketches."""
    orders = read_table(spark, data_dir, "shop_orders")
    return summarise_customers(orders, new_scratch_path(spark, "customer-sketches"))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of customer spend for each product type."""
    return sketches.spend_percentiles(read_table(spark, data_dir, "shop_orders"))


def customer_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by order count, spend and add-on spend."""
    orders = read_table(spark, data_dir, "shop_orders")
    return cast_money_to_double(
        segment_customers(orders, new_scratch_path(spark, "segments"))
    )


def product_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of product types bought by the same customers."""
    return customers.cross_sell(read_table(spark, data_dir, "shop_orders"))


PRODUCT_CROSS_SELL_SQL = """
WITH owned AS (
    SELECT customer_id, product_type, count(*) OVER (PARTITION BY product_type) AS owners
    FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND product_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT one.product_type, other.product_type AS other_type, count(*) AS customers,
       customers / one.owners AS confidence,
       confidence / (other.owners / (SELECT count(DISTINCT customer_id) FROM owned)) AS lift
FROM owned one JOIN owned other USING (customer_id)
WHERE one.product_type <> other.product_type GROUP BY 1, 2, one.owners, other.owners
"""
