"""Tests for streaming jobs, including recovery from failures around writes and commits."""

from unittest import mock

import pytest

from tests.support import (
    as_multiset,
    make_df,
    save_files,
    save_table,
    stages_run,
    stopped_at_commit,
    read_stored_rows,
)
from tillwork.jobs.profile_store import ProfileStore
from tillwork.streaming import funnel
from tillwork.streaming.funnel_counts import stream_funnel_counts
from tillwork.streaming.plates import stream_plate_registry
from tillwork.streaming.runner import format_batch_tag
from tillwork.streaming.sales import stream_customer_profiles, stream_period_revenue

parametrize_commit_state = pytest.mark.parametrize("committed", [False, True])


@pytest.fixture
def arrive(tmp_path):
    """Return a function that adds a Parquet file to a table's streaming source folder."""

    def write_input_file(table, *rows):
        folder = tmp_path / table
        save_table(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)

    return write_input_file


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *tables, **options):
        return as_multiset(
            job(spark, *(f"{tmp_path}/{name}" for name in (*tables, "out")), **options)
        )

    return run_job


def make_order(seq, payment_method="Cash", day="2024-01-01", customer=1):
    return seq, customer, "Completed", payment_method, 10, 1, None, None, day


def test_restart_does_not_duplicate_visits(tmp_path, tiny_splits):
    purchases = make_df("purchases", [(1, "a", "tea")])
    files = {name: ["a,header", *[f"a,{name}"] * 60, "b,ad", "bad"] for name in "xy"}
    watched_folder = save_files(tmp_path / "in", files)
    original_write = funnel.write_visit_funnel

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("the machine was switched off")

    with mock.patch.object(funnel, "write_visit_funnel", write_then_fail):
        with pytest.raises(Exception, match="switched off"):
            funnel.stream_funnel(
                purchases, watched_folder, f"{tmp_path}/out", files_per_batch=1
            )
    save_files(tmp_path / "in", {"z": ["a,header", "a,z"]})
    result_df = funnel.stream_funnel(purchases, watched_folder, f"{tmp_path}/out")
    assert as_multiset(result_df) == as_multiset(
        ("a", source, "tea") for source in "xy" * 60 + "z"
    )
    assert read_stored_rows(
        tmp_path / "out/rejected", "file_name", "line_no"
    ) == as_multiset([("x", 63), ("y", 63)])


@parametrize_commit_state
def test_late_arriving_purchase_does_not_overwrite_newer_purchase(
    arrive, run, committed
):
    arrive("purchases", (5, "a", None), (6, "b", "old"), (7, None, "x"))
    with stopped_at_commit(1, committed):
        run(funnel.stream_purchase_lookup, "purchases", interval="1 second")
    arrive("purchases", (1, "a", "straggler"), (8, "b", "new"))
    assert run(funnel.stream_purchase_lookup, "purchases") == as_multiset(
        [("a", None, 1, 5, 2), ("b", "new", 6, 8, 2)]
    )


@parametrize_commit_state
def test_new_purchases_recategorize_or_retract_earlier_visits(arrive, run, committed):
    tables = "visits", "purchases"
    arrive("visits", (1, "a", "ad"), (2, "a", "ad"), (3, "b", None), (4, "c", "ad"))
    arrive("purchases", (5, "a", "tea"), (6, "b", "tea"))
    assert run(stream_funnel_counts, *tables) == as_multiset(
        [("ad", "tea", 2, 1), ("", "tea", 1, 1)]
    )

    arrive("visits", (5, "a", "ad"), (6, "b", ""))
    arrive(
        "purchases",
        (7, "a", "cups"),
        (1, "a", "straggler"),
        (8, "b", ""),
        (9, "c", "cups"),
    )
    with stopped_at_commit(2, committed):
        run(stream_funnel_counts, *tables)
    assert run(stream_funnel_counts, *tables) == as_multiset([("ad", "cups", 4, 2)])


@parametrize_commit_state
def test_replayed_batch_does_not_double_count_spend(arrive, run, committed):
    arrive("shop_orders", make_order(5, "Card"), make_order(6, None, customer=2))
    with stopped_at_commit(1, committed):
        run(stream_customer_profiles, "shop_orders")
    arrive("shop_orders", make_order(1, "Cash"))
    assert run(stream_customer_profiles, "shop_orders") == as_multiset(
        [(1, 2, 20, 2, "Cash"), (2, 1, 10, 1, None)]
    )


def test_order_batch_writes_only_affected_customers(spark, arrive, run, tmp_path):
    arrive(
        "shop_orders",
        make_order(5, "Card"),
        make_order(6, "Card"),
        make_order(7),
        make_order(8, customer=2),
    )
    run(stream_customer_profiles, "shop_orders")
    # Card wins the tie as it was used first. Cash then leads, and null payment methods are ignored.
    batches = [([make_order(9)], 4, "Card"), ([make_order(10)], 5, "Cash")]
    batches.append(([make_order(seq, None) for seq in range(4)], 9, "Cash"))
    for batch_id, (orders, count, preferred_method) in enumerate(batches, 1):
        arrive("shop_orders", *orders)
        expected = [
            (1, count, 10 * count, count, preferred_method),
            (2, 1, 10, 1, "Cash"),
        ]
        assert run(stream_customer_profiles, "shop_orders") == as_multiset(expected)
        (batch_path,) = tmp_path.glob(
            f"out/profiles/data/*{format_batch_tag(batch_id)}"
        )
        assert read_stored_rows(batch_path, "customer_id") == as_multiset([(1,)])
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def test_late_orders_restate_their_period(spark, arrive, run, tmp_path):
    arrive("shop_orders", make_order(1, day="2024-03-31"), make_order(2, day="someday"))
    with stopped_at_commit(1, committed=True):
        run(stream_period_revenue, "shop_orders")
    assert not spark.streams.active
    arrive("shop_orders", make_order(3, day="2024-1-1"), make_order(4, day=None))
    assert run(stream_period_revenue, "shop_orders") == as_multiset(
        [
            ("month", "2024-01", 1, 10, 1),
            ("month", "2024-03", 1, 10, 1),
            ("quarter", "2024Q1", 2, 20, 2),
        ]
    )
    assert read_stored_rows(tmp_path / "out/undated", "seq") == as_multiset(
        [(2,), (4,)]
    )


def test_plate_reads_are_deduplicated_across_restarts(arrive, run, tmp_path):
    plate = "А222ВС96"
    arrive("plate_reads", (5, plate), (6, None))
    with stopped_at_commit(1):
        run(stream_plate_registry, "plate_reads")
    arrive("plate_reads", (5, plate), (6, None), (2, plate))
    assert run(stream_plate_registry, "plate_reads") == as_multiset(
        [(plate, "А222ВС", "96", 2, 2, 5)]
    )
    assert read_stored_rows(tmp_path / "out/invalid") == as_multiset([(6, None)])
    offset_log = (tmp_path / "out/checkpoints/registry/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log


def stream_funnel_of_one_buyer(spark, watched_folder, output_folder):
    return funnel.stream_funnel(
        make_df("purchases", [(1, "a", "tea")]), watched_folder, output_folder
    )


parametrize_streaming_jobs = pytest.mark.parametrize(
    "job, tables, result",
    [
        (stream_funnel_of_one_buyer, ["visit_log"], "funnel/batch=2"),
        (funnel.stream_purchase_lookup, ["purchases"], "lookup/data"),
        (stream_funnel_counts, ["visits", "purchases"], "activity/data"),
        (stream_customer_profiles, ["shop_orders"], "profiles/data"),
        (stream_period_revenue, ["shop_orders"], "undated"),
        (stream_plate_registry, ["plate_reads"], "registry/data"),
    ],
)


@parametrize_streaming_jobs
def test_stream_rejects_existing_output_without_checkpoint(
    run, tmp_path, job, tables, result
):
    save_files(tmp_path / "out" / result, {"part-0": ["from an earlier run"]})
    for table in tables:
        save_files(tmp_path / table, {})
    with pytest.raises(RuntimeError, match="no checkpoint"):
        run(job, *tables)


@parametrize_streaming_jobs
def test_stream_fails_on_hidden_data_file(run, tmp_path, job, tables, result):
    for table in tables:
        save_files(tmp_path / table, {".day1.csv": ["header", "a,ad"]})
    with pytest.raises(ValueError, match=".day1.csv"):
        run(job, *tables)


def test_stream_rejects_existing_profile_store_without_checkpoint(
    spark, arrive, run, tmp_path
):
    store = ProfileStore(spark, f"{tmp_path}/out")
    store.replace(make_df("shop_orders", [make_order(1)]))
    arrive("shop_orders", make_order(2))
    with pytest.raises(RuntimeError, match="no checkpoint"):
        run(stream_customer_profiles, "shop_orders")


def test_one_visit_writes_one_activity_row_and_one_count(arrive, run, tmp_path):
    arrive("visits", *((seq, "robot", f"link {seq}") for seq in range(20_000)))
    arrive("purchases", (1, "robot", "tea"))
    run(stream_funnel_counts, "visits", "purchases")
    arrive("visits", (20_000, "robot", "link 7"))
    counts = run(stream_funnel_counts, "visits", "purchases")
    assert counts.total() == 20_000 and ("link 7", "tea", 2, 1) in counts
    for table in ("activity", "counts"):
        (batch_path,) = tmp_path.glob(f"out/{table}/data/*{format_batch_tag(1)}")
        assert read_stored_rows(batch_path, "source", "visit_count") == as_multiset(
            [("link 7", 2)]
        )


def test_batch_scans_stored_visits_twice_and_changes_once(arrive, run):
    def run_batch(source, *purchases):
        arrive("visits", *((seq, str(seq), source) for seq in range(5000)))
        arrive("purchases", *purchases)
        return run(stream_funnel_counts, "visits", "purchases")

    run_batch("ad", (1, "1", "tea"), (2, "2", "tea"))
    with stages_run() as stages:
        counts = run_batch("mail", (3, "2", "cups"))
    assert counts == as_multiset(
        (s, c, 1, 1) for s in ("ad", "mail") for c in ("tea", "cups")
    )
    assert 5000 < sum(stage.inputRecords() for stage in stages) < 5 * 5000


def test_edge_case_rows_count_once_after_crash_between_activity_and_counts(
    arrive, run, tmp_path
):
    tables = "visits", "purchases"
    arrive(
        "visits",
        (1, "", None),
        (1, "", None),
        (2, None, "ad"),
        (3, "a", "ad"),
        (4, "b", "ad"),
    )
    arrive("purchases", (1, "", " "), (1, "", " "), (2, None, "tea"), (3, "a", "tea"))
    assert run(stream_funnel_counts, *tables) == as_multiset(
        [("", " ", 2, 1), ("ad", "tea", 1, 1)]
    )

    arrive("visits", (5, "", ""), (6, "a", "mail"), (7, "b", "ad"), (8, "c", "ad"))
    arrive(
        "purchases",
        (4, "a", None),
        (5, "b", "cups"),
        (5, "b", "cups"),
        (None, "c", "tea"),
    )
    with stopped_at_commit(1, committed=True):
        run(stream_funnel_counts, *tables)
    arrive("visits")
    assert run(stream_funnel_counts, *tables) == as_multiset(
        [("", " ", 3, 1), ("ad", "cups", 2, 1)]
    )
    (batch_path,) = tmp_path.glob(f"out/activity/data/*{format_batch_tag(1)}")
    visit_keys = [("", ""), ("a", "mail"), ("b", "ad"), ("c", "ad")]
    assert read_stored_rows(batch_path, "user_id", "source") == as_multiset(
        visit_keys + [(user, None) for user in "abc"]
    )
