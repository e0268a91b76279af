"""Tests for customer profiles and revenue reports, with hand-computed expected results."""

from decimal import Decimal
from math import nan

import pytest

from tests.support import as_multiset, make_df, get_executed_plan
from tillwork.operators import customers, revenue
from tillwork.operators.orders import cast_money_to_double
from tillwork.queries.customers import top_customers_per_quarter
from tillwork.queries.revenue import addon_revenue_by_month
from tillwork.sources.tables import SCHEMAS

ORDERS = [
    (1, 1, "Completed", "Cash", 100, 10, "Standard", "Phone", "2023-09-30"),
    (2, 1, "Completed", "Card", 200, None, "Express", "Laptop", "2023-10-01"),
    (3, 1, "Cancelled", "Card", 999, 99, "Express", "Laptop", "2023-10-02"),
    (4, 2, "Completed", None, 50, None, None, "Phone", "2024-09-01"),
    (5, None, "Completed", "Card", 25, 5, "Standard", "Phone", "2023-12-31"),
    (6, 3, "completed", "Cash", 70, 7, "Standard", "Phone", "2024-01-01"),
]


@pytest.fixture
def orders():
    return make_df("shop_orders", reversed(ORDERS)).repartition(3)


def in_order(df):
    return [tuple(row) for row in df.collect()]


def test_customer_profile_breaks_ties_by_first_used_payment_method(orders):
    assert as_multiset(customers.customer_profile(orders)) == as_multiset(
        [(1, 300, 10, "Cash"), (2, 50, 0, None)]
    )


def test_customer_preferences_breaks_ties_by_lowest_value(orders):
    assert as_multiset(customers.customer_preferences(orders)) == as_multiset(
        [(1, "Card", "Express", "Laptop", True), (2, None, None, "Phone", False)]
    )


def test_revenue_by_excludes_null_group_keys(orders):
    shipping = revenue.revenue_by(orders, "shipping_type")
    products = revenue.revenue_by(orders, "product_type")
    assert in_order(shipping) == [("Express", 200), ("Standard", 125)]
    assert in_order(products) == [("Laptop", 200), ("Phone", 175)]


def test_addon_revenue_omits_periods_without_orders(orders):
    months, quarters = (
        revenue.addon_revenue(orders, grain) for grain in ("month", "quarter")
    )
    assert in_order(months) == [
        ("2023-09", 10),
        ("2023-10", 0),
        ("2023-12", 5),
        ("2024-09", 0),
    ]
    assert in_order(quarters) == [("2023Q3", 10), ("2023Q4", 5), ("2024Q3", 0)]


def test_order_is_late_if_it_arrives_after_any_later_month(orders):
    restated_df = revenue.monthly_restatement(orders).filter("late_orders > 0")
    assert as_multiset(restated_df) == as_multiset([("2023-12", 1, 1, 0, 0, 25, 5)])


def test_nan_amounts_are_skipped_like_nulls():
    double_schema = SCHEMAS["shop_orders"].replace("decimal(12,2)", "double")
    orders = make_df(
        double_schema,
        [ORDERS[0], (7, 1, "Completed", "Cash", nan, nan, None, None, None)],
    )
    assert as_multiset(customers.customer_spend(orders)) == as_multiset(
        [(1, 2, 100.0, 10.0)]
    )


def test_sums_and_medians_are_exact():
    prices = [(1, "0.10"), (1, "0.20"), (2, "0.31"), (3, "0.01"), (4, "99.00")]
    rows = [
        (seq, customer, "Completed", "Cash", Decimal(price), None, None, None, None)
        for seq, (customer, price) in enumerate(prices)
    ]
    segments = cast_money_to_double(
        customers.payment_segments(make_df("shop_orders", rows))
    )
    assert as_multiset(segments) == as_multiset([("Cash", 4, 99.62, 0.0, 0.305, 1.0)])


def test_reports_push_down_filters_and_prune_columns(spark, shop_dir):
    plan = get_executed_plan(addon_revenue_by_month(spark, shop_dir))
    assert "EqualTo(order_status,Completed)" in plan
    assert (
        "struct<order_status:string,addon_total:decimal(12,2),purchase_date:string>"
        in plan
    )
    assert plan.count("RLIKE") == 1


def test_top_customers_are_limited_before_shuffle(spark, shop_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        top_customers_per_quarter(spark, shop_dir)
    )
