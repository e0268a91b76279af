"""Tests for the purchase lookup and funnel on a dataset small enough to verify by hand."""

import pytest

from tests.support import as_multiset, make_df, get_executed_plan
from tillwork.operators.funnel import buyer_lookup, funnel, preview_lookup
from tillwork.operators.traffic import category_overwrites, reconcile_users
from tillwork.queries.funnel import purchase_funnel

PURCHASES = [
    (1, "plain", "Чай"),
    (2, "stays_away", "Обувь"),
    (3, "switches", "old"),
    (4, "blanked", "books"),
    (5, "nulled", "toys"),
    (6, "switches", "new"),
    (7, "blanked", ""),
    (8, "nulled", None),
    (9, None, "nobody's"),
    (10, "undecided", None),
]
VISITORS = [
    "plain",
    "plain",
    "switches",
    "blanked",
    "nulled",
    "browses",
    "undecided",
    None,
]


@pytest.fixture
def purchases():
    return make_df("purchases", reversed(PURCHASES)).repartition(3)


@pytest.fixture
def visits():
    return make_df("visits", [(seq, user, "ad") for seq, user in enumerate(VISITORS)])


def test_uses_latest_purchase_even_if_category_is_missing(visits, purchases):
    assert as_multiset(funnel(visits, buyer_lookup(purchases))) == as_multiset(
        [
            (0, "plain", "ad", "Чай"),
            (1, "plain", "ad", "Чай"),
            (2, "switches", "ad", "new"),
        ]
    )


def test_preview_shows_first_seen_users_with_latest_category(purchases):
    assert [row.printed for row in preview_lookup(purchases).collect()] == [
        "plain 'Чай'",
        "stays_away 'Обувь'",
        "switches 'new'",
        "blanked ''",
        "nulled 'None'",
    ]


def test_reconciliation_assigns_status_to_every_user(visits, purchases):
    assert dict(
        reconcile_users(visits, purchases).select("user_id", "status").collect()
    ) == {
        "plain": "in_funnel",
        "switches": "in_funnel",
        "stays_away": "no_visit",
        "browses": "no_purchase",
        "blanked": "erased",
        "nulled": "erased",
        "undecided": "no_category",
    }


def test_repeat_purchases_count_as_category_overwrites(purchases):
    assert as_multiset(category_overwrites(purchases)) == as_multiset(
        [("old", "new", 1, 1, 1.0), ("books", "", 1, 1, 1.0), ("toys", "", 1, 1, 1.0)]
    )


def test_broadcasting_buyers_avoids_shuffling_visits(spark, shop_dir):
    plan = get_executed_plan(purchase_funnel(spark, shop_dir))
    assert "BroadcastHashJoin" in plan
    assert "partitioning" not in plan
    assert "ReadSchema: struct<user_id:string,source:string>" in plan
