"""Tests for incremental deliveries: upserts, idempotent replays and failure recovery."""

import pytest
from tests.support import (
    as_multiset,
    make_df,
    numbered,
    purchase_json,
    stopped_at_commit,
    read_stored_rows,
)
from tillwork.jobs import deliveries
from tillwork.operators.funnel import buyer_lookup, funnel

EARLIER_PURCHASES = [
    ("keeps", "tea"),
    ("rebuys", "tea"),
    ("moves", "tea"),
    ("leaves", "tea"),
    ("idle", None),
]
LATER_PURCHASES = [
    ("rebuys", "tea"),
    ("moves", "cups"),
    ("leaves", None),
    ("idle", ""),
    ("joins", "tea"),
]


def make_purchases(pairs):
    return make_df("purchases", [(seq, *pair) for seq, pair in enumerate(pairs)])


def purchase_log(pairs):
    lines = ["header", *(purchase_json(*pair) for pair in pairs), "not JSON"]
    return make_df("purchase_log", numbered({"log": lines}))


def test_upsert_is_idempotent_even_after_newer_delivery(spark, tmp_path):
    store_dir = str(tmp_path)
    deliveries.store_lookup(make_purchases(EARLIER_PURCHASES), store_dir)
    with stopped_at_commit(1):
        deliveries.upsert_lookup(purchase_log(LATER_PURCHASES), store_dir)
    assert as_multiset(deliveries.lookup_table(spark, store_dir).read()) == as_multiset(
        EARLIER_PURCHASES
    )

    expected = [
        ("keeps", "tea", "tea", "unchanged"),
        ("rebuys", "tea", "tea", "unchanged"),
        ("moves", "cups", "tea", "updated"),
        ("leaves", None, "tea", "updated"),
        ("idle", "", None, "updated"),
        ("joins", "tea", None, "inserted"),
    ]
    assert as_multiset(
        deliveries.upsert_lookup(purchase_log(LATER_PURCHASES), store_dir)
    ) == as_multiset(expected)
    deliveries.upsert_lookup(purchase_log([("moves", "pots")]), store_dir)
    assert as_multiset(
        deliveries.upsert_lookup(purchase_log(LATER_PURCHASES), store_dir)
    ) == as_multiset(expected)
    assert (
        dict(deliveries.lookup_table(spark, store_dir).read().collect())["moves"]
        == "pots"
    )
    assert read_stored_rows(tmp_path / "rejected", "line") == as_multiset(
        [("not JSON",)] * 2
    )


@pytest.mark.parametrize("stopped_commit", [1, 2])
def test_incremental_funnel_refresh_matches_full_rebuild(
    spark, tmp_path, stopped_commit
):
    users = [user for user, _ in EARLIER_PURCHASES + LATER_PURCHASES]
    visits_df = make_df(
        "visits", [(seq, user, "ad") for seq, user in enumerate([*users, None])]
    )
    store_dir = str(tmp_path)
    initial_rows = as_multiset(
        deliveries.store_funnel(visits_df, make_purchases(EARLIER_PURCHASES), store_dir)
    )
    with stopped_at_commit(stopped_commit):
        deliveries.refresh_funnel(visits_df, purchase_log(LATER_PURCHASES), store_dir)
    assert as_multiset(deliveries.funnel_table(spark, store_dir).read()) == initial_rows

    rebuilt_rows = as_multiset(
        funnel(
            visits_df, buyer_lookup(make_purchases(EARLIER_PURCHASES + LATER_PURCHASES))
        )
    )
    for _ in range(2):
        changes_df = deliveries.refresh_funnel(
            visits_df, purchase_log(LATER_PURCHASES), store_dir
        )
        assert as_multiset(changes_df.select("user_id", "change")) == as_multiset(
            [("joins", "insert"), *[("moves", "update"), ("leaves", "delete")] * 2]
        )
        assert (
            as_multiset(deliveries.funnel_table(spark, store_dir).read())
            == rebuilt_rows
        )


def test_redelivered_log_does_not_overwrite_newer_data(tmp_path):
    old_log, new_log = (
        {name: ["header", purchase_json("a", name)]} for name in ("old", "new")
    )
    for files in (old_log, old_log | new_log):
        lookup_df = deliveries.upsert_lookup(
            make_df("purchase_log", numbered(files)), str(tmp_path)
        )
    assert as_multiset(lookup_df) == as_multiset([("a", "new", "old", "updated")])
