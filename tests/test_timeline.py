"""Tests for next purchases, abandoned visits and category history, with hand-computed results."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_multiset,
    make_df,
    save_table,
    save_tables,
    sql_rows,
    stages_run,
    read_stored_rows,
)
from tillwork.operators.timeline import (
    HOUR_MICROS,
    category_history,
    lookup_as_of,
    timed_funnel,
)
from tillwork.plans.skew import find_hot_keys
from tillwork.queries.timeline import PURCHASE_HISTORY_JOB_SQL, purchase_history_job
from tillwork.streaming import abandoned


def make_event(event_id, hours, event_type="view", user=1, value=None):
    return (
        event_id,
        datetime(2024, 3, 30) + timedelta(hours=hours),
        user,
        event_type,
        value,
    )


def test_timed_funnel_matches_visit_to_first_strictly_later_purchase():
    events = [
        make_event(1, 0),
        make_event(2, 5, "click"),
        make_event(3, 5.25),
        make_event(4, 99),
        make_event(5, 0, user=None),
    ]
    events += [
        make_event(event_id, 5, "purchase", value=value)
        for event_id, value in ((7, None), (7, 3), (8, 1))
    ]
    events += [make_event(9, 5.5, "purchase"), make_event(6, 1, "purchase", user=2)]
    assert as_multiset(timed_funnel(make_df("events", events))) == as_multiset(
        [
            (1, 1, "view", 7, 3.0, 5 * HOUR_MICROS),
            (2, 1, "click", 9, None, HOUR_MICROS // 2),
            (3, 1, "view", 9, None, HOUR_MICROS // 4),
        ]
    )


def test_abandoned_visits_are_correct_after_late_purchase_and_restart(
    spark, tmp_path, monkeypatch
):
    def run_batch(file_name, *events):
        save_table(tmp_path / "in" / file_name, "events", events)
        abandoned_df = abandoned.stream_abandoned_visits(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        return sorted(row.event_id for row in abandoned_df.collect())

    first_batch = [
        make_event(1, -2, user=2),
        make_event(2, 0),
        make_event(3, -1, "purchase", 3),
        make_event(4, 24.5, user=4),
    ]
    assert run_batch("a", *first_batch) == [1, 2]
    assert read_stored_rows(tmp_path / "out/abandoned", "event_id") == as_multiset(
        [(1,)]
    )

    def write_then_fail(df, folder):
        df.write.parquet(folder)
        raise OSError("the machine was switched off")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="switched off"
    ):
        patched.setattr(abandoned, "write_table", write_then_fail)
        run_batch("b", make_event(5, 24, "purchase"), make_event(6, 60, user=5))
    assert run_batch("c") == [1, 4]
    assert read_stored_rows(tmp_path / "out/pending/0", "event_id") == as_multiset(
        [(6,)]
    )


def test_recurring_category_creates_new_version():
    categories = ["tea", "tea", None, None, "", "tea"]
    rows = [(10 * i, "", category) for i, category in enumerate(categories)] + [
        (5, None, "x")
    ]
    history = category_history(make_df("purchases", rows))
    assert as_multiset(history.drop("user_id")) == as_multiset(
        [
            (1, "tea", 0, 20, 2),
            (2, None, 20, 40, 2),
            (3, "", 40, 50, 1),
            (4, "tea", 50, None, 1),
        ]
    )
    assert as_multiset(lookup_as_of(history, 20)) == as_multiset([("", None)])


@pytest.mark.parametrize("other_users", [0, 2000])
def test_category_history_edge_cases_match_for_hot_and_regular_keys(other_users):
    user_purchases = [
        (None, "tea"),
        (1, "tea"),
        (2, None),
        (2, None),
        (3, None),
        (4, ""),
        (5, "tea"),
    ]
    rows = [(seq, "", category) for seq, category in user_purchases] + [
        (5, "", "tea"),
        (6, None, "x"),
    ]
    purchases = make_df(
        "purchases", rows + [(i, str(i), "tea") for i in range(other_users)]
    )
    hot_df = purchases.filter(find_hot_keys(purchases, "user_id").is_hot())
    assert hot_df.filter("user_id = ''").isEmpty() == bool(other_users)
    versions = [
        (1, "tea", None, 2, 2),
        (2, None, 2, 4, 3),
        (3, "", 4, 5, 1),
        (4, "tea", 5, None, 2),
    ]
    assert as_multiset(category_history(purchases)) == as_multiset(
        [("", *version) for version in versions]
        + [(str(i), 1, "tea", i, None, 1) for i in range(other_users)]
    )


@pytest.mark.parametrize("hot_rows", [0, 6000])
def test_purchase_history_reshuffles_only_hot_keys(
    spark, tmp_path, no_broadcast, hot_rows
):
    users = [str(i % 1000) for i in range(12_000)] + ["robot"] * hot_rows
    rows = [
        (seq, user, ("tea", "", None)[seq % 7 // 3]) for seq, user in enumerate(users)
    ]
    data_dir = save_tables(tmp_path, {"purchases": rows})
    with stages_run() as stages:
        history = purchase_history_job(spark, data_dir)
    assert as_multiset(history) == as_multiset(
        sql_rows(data_dir, PURCHASE_HISTORY_JOB_SQL)
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 12_000 + 8 * hot_rows
    )


def test_category_history_distributes_hot_key_across_partitions(
    no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    rows = [(seq, str(seq) if seq % 2 else "robot", str(seq)) for seq in range(8000)]
    history_rows = as_multiset(
        category_history(make_df("purchases", rows)).select(F.spark_partition_id(), "*")
    )
    sizes = Counter(partition_id for partition_id, *_ in history_rows)
    assert sizes.total() == 8000 and max(sizes.values()) < 8000 / 4
