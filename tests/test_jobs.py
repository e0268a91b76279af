"""Tests for batch job outputs. The malformed input lines are synthetic."""

import pytest
from tests.support import (
    as_multiset,
    read_csv_records,
    make_df,
    numbered,
    list_part_files,
    purchase_json,
    save_files,
    save_table,
    read_stored_rows,
)
from tillwork.jobs import dates, funnel, line_counts, loads, plates, sales
from tillwork.plans.joins import Lookup, PrepartitionedLookup
from tillwork.sources import rejects
from tillwork.sources.tables import write_table
from tillwork.sources.visit_log import decode_visits
from tillwork.streaming.funnel import stream_funnel

PURCHASE_LOG = {
    "10.txt": [
        purchase_json("skipped", "x"),
        *(purchase_json("a", f"c{i}") for i in range(30)),
        "{torn",
    ],
    "2.txt": ["", purchase_json("b", "Чай"), purchase_json("a", 'last, "really"')],
}
VISIT_LOG = {
    "clean.csv": ["a,header", "a, ad ", "b,", "b,", "skipped,ad"],
    "dirty.csv": ["user_id,source", "b,mail", "b", "", "b,x,y"],
}


def test_lookup_respects_log_order_across_splits(spark, tmp_path, tiny_splits):
    log_dir = save_files(tmp_path / "in", PURCHASE_LOG)
    funnel.build_purchase_lookup(spark, log_dir, f"{tmp_path}/out")
    assert read_stored_rows(tmp_path / "out/lookup") == as_multiset(
        [("a", 'last, "really"', "10.txt", 2), ("b", "Чай", "2.txt", 2)]
    )
    assert read_stored_rows(tmp_path / "out/rejected") == as_multiset(
        [("10.txt", 32, "malformed", "{torn")]
    )


def test_cached_block_loss_does_not_change_results(
    spark, tmp_path, tiny_splits, monkeypatch
):
    def write_and_evict_cache(df, output_dir):
        write_table(df, output_dir)
        block_manager_master = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        cached_ids = list(spark._jsc.getPersistentRDDs().keySet())
        assert cached_ids
        for rdd_id in cached_ids:
            block_manager_master.removeRdd(rdd_id, True)

    log_dir = save_files(tmp_path / "in", PURCHASE_LOG)
    expected = as_multiset(
        funnel.build_purchase_lookup(spark, log_dir, f"{tmp_path}/out")
    )
    monkeypatch.setattr(rejects, "write_table", write_and_evict_cache)
    assert (
        as_multiset(funnel.build_purchase_lookup(spark, log_dir, f"{tmp_path}/out"))
        == expected
    )


def test_build_funnel_overwrites_output_and_preserves_inputs(spark, tmp_path):
    purchases_dir = save_files(tmp_path / "in/purchases", PURCHASE_LOG)
    visits_dir = save_files(tmp_path / "in/visits", VISIT_LOG)
    original_inputs = {path: path.read_bytes() for path in tmp_path.glob("in/*/*")}

    funnel.build_funnel(spark, purchases_dir, visits_dir, f"{tmp_path}/out")
    parts = [
        read_csv_records(part) for part in list_part_files(tmp_path / "out/funnel")
    ]
    assert all(part[0] == ["user_id", "source", "category"] for part in parts)
    assert as_multiset(record for part in parts for record in part[1:]) == as_multiset(
        [
            ("a", " ad ", 'last, "really"'),
            ("b", "", "Чай"),
            ("b", "", "Чай"),
            ("b", "mail", "Чай"),
        ]
    )
    assert read_stored_rows(tmp_path / "out/rejected/visits", "line") == as_multiset(
        zip(["b", "", "b,x,y"])
    )
    assert read_stored_rows(tmp_path / "out/rejected/purchases", "line") == as_multiset(
        [("{torn",)]
    )
    assert {
        path: path.read_bytes() for path in tmp_path.glob("in/*/*")
    } == original_inputs

    funnel.build_funnel(
        spark, purchases_dir, save_files(tmp_path / "none", {}), f"{tmp_path}/out"
    )
    part_contents = [
        part.read_bytes() for part in list_part_files(tmp_path / "out/funnel")
    ]
    assert part_contents == [b"user_id,source,category\r\n"]


def test_rejects_input_inside_output_dir(spark, tmp_path):
    log_dir = save_files(tmp_path / "lookup", PURCHASE_LOG)
    with pytest.raises(ValueError, match="overlaps"):
        funnel.build_purchase_lookup(spark, log_dir, tmp_path.as_uri())


def test_ordered_funnel_export_preserves_visit_order(tmp_path):
    visits_df = make_df(
        "visits", [(seq, "ab"[seq % 2], str(seq)) for seq in range(400)]
    ).repartition(5)
    funnel.export_ordered_funnel(
        visits_df, make_df("purchases", [(1, "a", "x")]), str(tmp_path)
    )
    parts = list_part_files(tmp_path / "funnel")
    assert len(parts) > 1
    sources = [record[1] for part in parts for record in read_csv_records(part)[1:]]
    assert sources == [str(seq) for seq in range(0, 400, 2)]


def test_order_writes_are_partitioned_by_period_and_idempotent(tmp_path):
    days = ["2024-3-31", "2024-04-01", "2024-04-31", None]
    orders = [
        (seq, 1, "Completed", None, 1, 1, None, None, day)
        for seq, day in enumerate(days)
    ]
    for _ in range(2):
        sales.store_completed_orders(make_df("shop_orders", orders), str(tmp_path))
    assert [
        str(part.parent.relative_to(tmp_path))
        for part in list_part_files(tmp_path / "orders")
    ] == [
        "orders/quarter_label=2024Q1/month_label=2024-03",
        "orders/quarter_label=2024Q2/month_label=2024-04",
    ]
    assert read_stored_rows(tmp_path / "orders", "seq") == as_multiset([(0,), (1,)])
    assert read_stored_rows(tmp_path / "undated", "seq") == as_multiset([(2,), (3,)])


@pytest.mark.parametrize(
    ("load", "files", "good", "rejected"),
    [
        (loads.load_purchase_log, PURCHASE_LOG, 32, ["{torn"]),
        (loads.load_visit_log, VISIT_LOG, 5, ["b", "", "b,x,y"]),
    ],
)
def test_load_rerun_overwrites_records_and_rejects(
    tmp_path, load, files, good, rejected
):
    for _ in range(2):
        load(make_df("visit_log", numbered(files)), str(tmp_path))
    assert (
        read_stored_rows(tmp_path / "records", "file_name", "line_no").total() == good
    )
    assert read_stored_rows(tmp_path / "rejected", "line") == as_multiset(zip(rejected))


def test_strict_load_skips_all_records_from_rejected_files(tmp_path):
    log_dfs = make_df("purchase_log", numbered(PURCHASE_LOG)), make_df(
        "visit_log", numbered(VISIT_LOG)
    )
    loads.load_logs_strictly(*log_dfs, str(tmp_path))
    assert read_stored_rows(tmp_path / "purchase_log", "file_name") == as_multiset(
        [("2.txt",)] * 2
    )
    assert read_stored_rows(tmp_path / "visit_log", "file_name") == as_multiset(
        [("clean.csv",)] * 4
    )
    assert read_stored_rows(
        tmp_path / "refused", "file_name", "first_bad_line_no", "first_bad_line"
    ) == as_multiset([("10.txt", 32, "{torn"), ("dirty.csv", 3, "b")])


def test_unparseable_datelines_are_saved_with_raw_text(spark, tmp_path):
    rows = [
        (1, "Bugle", "Friday, 11.10.13"),
        (2, "Bugle", "smudged"),
        (3, None, "Friday, 1.1.13"),
    ]
    datelines_path = save_table(tmp_path / "datelines", "datelines", rows)
    newspapers_path = save_table(
        tmp_path / "papers", "newspapers", [("Bugle", "dotted")]
    )
    dates.normalize_newspaper_dates(
        spark, datelines_path, newspapers_path, f"{tmp_path}/out"
    )
    assert read_stored_rows(tmp_path / "out/dates").total() == 3
    unparseable_rows = read_stored_rows(
        tmp_path / "out/unreadable", "dateline_id", "source", "date_text"
    )
    assert unparseable_rows == as_multiset(rows[1:])


def test_range_days_are_stored_as_arrays(spark, tmp_path):
    rows = [(1, "2024-02-28", "2024-3-1"), (2, "2024-03-01", "2024-02-28")]
    ranges_path = save_table(tmp_path / "in", "date_ranges", rows)
    dates.list_range_days(spark, ranges_path, f"{tmp_path}/out")
    assert dict(spark.read.parquet(f"{tmp_path}/out/days").collect()) == {
        1: ["2024-02-28", "2024-02-29", "2024-03-01"],
        2: [],
    }


def test_preserves_duplicate_plate_reads(spark, tmp_path):
    reads_path = save_table(tmp_path / "in", "plate_reads", [(1, "?"), (1, "?")])
    plates.check_plates(spark, reads_path, f"{tmp_path}/out")
    assert read_stored_rows(
        tmp_path / "out/plates", "read_id", "is_valid"
    ) == as_multiset([(1, False)] * 2)


def test_writes_counts_and_errors_to_separate_text_files(tmp_path):
    save_files(tmp_path, {"notes": ["g", "g", "g"]})
    entries = [(name, str(tmp_path / name)) for name in ("notes", "not\nthere")]
    manifest_df = make_df("file_name string, path string", entries)
    line_counts.count_listed_files(manifest_df, f"{tmp_path}/out", f"{tmp_path}/errors")

    def read_output_text(subdir):
        return "".join(part.read_text() for part in list_part_files(tmp_path / subdir))

    assert read_output_text("out/counts") == "3 notes\n"
    assert read_output_text("errors/missing") == "not\\nthere: file not found\n"


MULTILINE_TEXTS = ["a\nb", "a\rb", "a\r\nb", "\n", "a\r"]


@pytest.mark.parametrize("job", ["ordered", "batch", "stream"])
def test_funnel_writers_preserve_line_breaks(spark, tmp_path, job):
    user_categories = [(str(i), text) for i, text in enumerate(MULTILINE_TEXTS)]
    purchases_df = make_df(
        "purchases", [(int(user), user, text) for user, text in user_categories]
    )
    visits_dir = save_files(
        tmp_path / "visits",
        {"log": ["", *(f"{user},ad" for user, _ in user_categories)]},
    )
    output_dir = f"{tmp_path}/out"
    if job == "ordered":
        visits_df = purchases_df.selectExpr("seq", "user_id", "'ad' AS source")
        result_df = funnel.export_ordered_funnel(
            visits_df, purchases_df, output_dir
        ).drop("row_no", "seq")
    elif job == "batch":
        log_dir = save_files(
            tmp_path / "log",
            {"log": ["", *(purchase_json(*pair) for pair in user_categories)]},
        )
        result_df = funnel.build_funnel(spark, log_dir, visits_dir, output_dir)
    else:
        result_df = stream_funnel(purchases_df, visits_dir, output_dir)
    written_rows = (
        row
        for part in list_part_files(tmp_path / "out/funnel")
        for row in read_csv_records(part)[1:]
    )
    assert (
        as_multiset(written_rows)
        == as_multiset(result_df)
        == as_multiset((user, "ad", text) for user, text in user_categories)
    )


@pytest.mark.parametrize("lookup", [Lookup, PrepartitionedLookup])
def test_each_visit_is_decoded_once_even_without_broadcasts(
    spark, tmp_path, no_broadcast, lookup
):
    decode_count = spark.sparkContext.accumulator(0)

    def count_decoded_rows(batches):
        for batch in batches:
            decode_count.add(len(batch))
            yield batch

    decoded_df = decode_visits(make_df("visit_log", numbered(VISIT_LOG)))
    buyers = lookup(
        make_df("user_id string, category string", [("b", "tea")]), "user_id"
    )
    instrumented_df = decoded_df.mapInArrow(count_decoded_rows, decoded_df.schema)
    funnel.write_visit_funnel(
        instrumented_df, buyers, f"{tmp_path}/funnel", f"{tmp_path}/rejected"
    )
    assert decode_count.value == 8
    assert funnel.read_funnel(spark, f"{tmp_path}/funnel").count() == 3
