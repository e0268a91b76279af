"""Tests for reading and writing files. All malformed lines are synthetic."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tests.support import (
    apply_column_function,
    as_multiset,
    read_csv_records,
    make_df,
    numbered,
    list_part_files,
    save_files,
    sql_rows,
)
from tillwork.functions.text import line_count, newline_count
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.logs import ORDER_EXPORT_LOAD_SQL, order_export_inferred
from tillwork.sources import csv_files
from tillwork.sources.csv_files import (
    join_quoted_lines,
    read_csv,
    read_written_csv,
    write_csv,
)
from tillwork.sources.lines import file_fingerprints, fingerprint, open_lines
from tillwork.sources.listed_files import count_lines, read_file_list, resolve_paths
from tillwork.sources.rejects import fail_on_rejects
from tillwork.sources.visit_log import decode_visits

FILES = {
    "long.txt": [f"строка {i}" * (i % 4) for i in range(200)],
    "a b+%41.txt": ["", "second"],
    "older/long.txt": ["x" * 1000, "", ""],
}


@pytest.mark.parametrize("splits", ["whole_files", "tiny_splits"])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, request, splits):
    if splits == "tiny_splits":
        request.getfixturevalue(splits)
    with open_lines(spark, save_files(tmp_path / "my logs", FILES)) as lines:
        assert as_multiset(lines) == as_multiset(numbered(FILES))


def test_open_lines_handles_gzip_and_all_line_endings(spark, tmp_path):
    (tmp_path / "log.gz").write_bytes(gzip.compress(b"a\r\nb\rc\nd"))
    with open_lines(spark, str(tmp_path / "log.gz")) as lines:
        assert as_multiset(lines) == as_multiset(
            numbered({"log.gz": ["a", "b", "c", "d"]})
        )
    with open_lines(spark, str(tmp_path), line_end="\n") as lines:
        assert as_multiset(lines) == as_multiset(
            numbered({"log.gz": ["a\r", "b\rc", "d"]})
        )


def test_open_lines_fails_when_input_splits_change(spark, tmp_path, configure):
    with open_lines(spark, save_files(tmp_path, FILES)) as lines:
        configure("spark.sql.files.maxPartitionBytes", 500)
        with pytest.raises(SparkRuntimeException, match="split anew"):
            lines.collect()


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    configure("spark.sql.files.openCostInBytes", 0)
    with open_lines(spark, save_files(tmp_path, FILES)) as lines:
        configure("spark.sql.leafNodeDefaultParallelism", 3)
        assert as_multiset(lines) == as_multiset(numbered(FILES))


def test_path_resembling_file_chunk_is_read_as_regular_file(spark, tmp_path):
    files = {"file_name=a/first_line=8/log": ["x"]}
    with open_lines(spark, save_files(tmp_path, files)) as lines:
        assert as_multiset(lines) == as_multiset(numbered(files))


@pytest.mark.parametrize(
    "name", ["_late.txt", ".day1.csv", "2024/01/_late.txt", "_old/a.txt"]
)
def test_hidden_data_file_raises_error_naming_path(spark, tmp_path, name):
    folder = save_files(
        tmp_path, dict.fromkeys(["A.txt", "_SUCCESS", ".upload.tmp"], ["x"])
    )
    with open_lines(spark, folder) as lines:
        assert as_multiset(lines) == as_multiset([("A.txt", 1, "x")])
    save_files(tmp_path, {name: ["y"]})
    with pytest.raises(ValueError, match=name.removesuffix("/a.txt")), open_lines(
        spark, folder
    ):
        pass


def test_fingerprint_depends_on_content_not_row_order():
    lines = numbered({"a": ["x", "y"]})
    reordered = lines[::-1]
    modified = numbered({"a": ["y", "x"]})
    fingerprints = [
        fingerprint(file_fingerprints(make_df("visit_log", rows)))
        for rows in (lines, reordered, modified)
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_write_csv_uses_expected_dialect(tmp_path):
    df = make_df(
        "a string, b string", [(" x ", 'say "hi", \\'), (None, ""), ("Чай", "NA")]
    )
    write_csv(df.coalesce(1), str(tmp_path))
    expected = 'a,b\r\n x ,"say ""hi"", \\"\r\n,\r\nЧай,NA\r\n'
    assert [part.read_bytes() for part in list_part_files(tmp_path)] == [
        expected.encode()
    ]


VALUES = st.text('a, "\\#\r\n\t\x00\N{BYTE ORDER MARK}\U0001f600', max_size=5)


@given(st.lists(st.tuples(VALUES, VALUES), min_size=80, max_size=150))
def test_csv_round_trips_arbitrary_text(spark, records):
    folder = new_scratch_path(spark, "csv")
    records = [*records, ("a", "b")]
    write_csv(make_df("a string, b string", records), folder)
    parts = [
        read_csv_records(part) for part in list_part_files(Path(urlparse(folder).path))
    ]
    assert all(part[0] == ["a", "b"] for part in parts)
    assert as_multiset(record for part in parts for record in part[1:]) == as_multiset(
        records
    )
    assert as_multiset(read_written_csv(spark, folder, ["a", "b"])) == as_multiset(
        records
    )
    normalized = (
        [value.replace("\r\n", "\n") for value in record] for record in records
    )
    assert as_multiset(read_csv(spark, folder, "a string, b string")) == as_multiset(
        normalized
    )


def test_read_csv_fails_on_wrong_field_count(spark, tmp_path):
    folder = save_files(tmp_path, {"ragged.csv": ["x,y", "1,2,3"]})
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, folder, "a string, b string", multi_line=False).collect()


def test_fail_on_rejects_raises_despite_column_pruning():
    def count_visits(*lines):
        return fail_on_rejects(
            decode_visits(make_df("visit_log", numbered({"log": lines})))
        ).count()

    assert count_visits("header", "a,ad") == 1
    with pytest.raises(SparkRuntimeException, match="log, line 3: wrong_field_count"):
        count_visits("header", "a,ad", "a,ad,more")


def make_order_export(*files):
    return make_df(
        "order_export", numbered({f"{i}.csv": lines for i, lines in enumerate(files)})
    )


def test_order_export_with_inferred_schema_matches_typed_load(spark, shop_dir):
    expected = [row[:-1] for row in sql_rows(shop_dir, ORDER_EXPORT_LOAD_SQL)]
    assert as_multiset(
        order_export_inferred(spark, shop_dir).drop("Purchase Date")
    ) == as_multiset(expected)


def test_unterminated_last_line_counts_as_line_but_not_newline():
    texts = ["g\ng\ng\n", "g\ng\ng", "", None]
    assert apply_column_function(newline_count, texts) == [3, 2, 0, None]
    assert apply_column_function(line_count, texts) == [3, 3, 0, None]


@pytest.mark.parametrize("range_bytes", [1, 3, 1000])
def test_count_lines_is_independent_of_byte_range_size(spark, tmp_path, range_bytes):
    for name, text in {
        "_draft": "я\nя\nя\n",
        ".saved": "я\r\n\nя",
        "empty.gz": "",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    names = [
        "_draft",
        "_draft",
        ".saved",
        "empty.gz",
        "",
        "gone",
        f"file://{tmp_path}/.saved",
        ".",
    ]
    (tmp_path / "list").write_text("\n".join(names))
    file_list = read_file_list(spark, str(tmp_path / "list"), str(tmp_path))
    counts = count_lines(file_list, range_bytes)
    assert as_multiset(counts.filter("found").drop("found", "error")) == as_multiset(
        [("_draft", 3, 3), (".saved", 2, 3), ("empty.gz", 0, 0), (names[-2], 2, 3)]
    )
    missing = [(name, False, None, None, "file not found") for name in ("gone", ".")]
    assert as_multiset(counts.filter("NOT found")) == as_multiset(missing)


def test_path_without_scheme_resolves_to_default_filesystem():
    paths = ["/data/a.txt", "b.txt", "file:/c", "s3a://bucket/d"]
    resolved = apply_column_function(
        lambda path: resolve_paths(path, "hdfs://head:8020/user/shop/"), paths
    )
    assert resolved == [
        "hdfs://head:8020/data/a.txt",
        "hdfs://head:8020/user/shop/b.txt",
        *paths[2:],
    ]


def test_count_lines_reports_unreadable_file_without_failing(tmp_path):
    save_files(tmp_path, {"good": ["x"]})
    files = [("good", f"{tmp_path}/good"), ("bad", "nowhere://host/bad")]
    bad, good = sorted(
        count_lines(make_df("file_name string, path string", files)).collect()
    )
    assert tuple(good) == ("good", True, 1, 1, None)
    assert not bad.found and "nowhere" in bad.error


def test_multiline_records_are_joined_and_fail_above_line_limit(
    no_broadcast, monkeypatch
):
    lines = make_order_export(
        ["h", 'a,"b', "", 'c""', 'd","e', 'f"', "g", '"never closed', "i"], ['"x"', "y"]
    )
    records = [
        (1, "h"),
        (2, 'a,"b\n\nc""\nd","e\nf"'),
        (7, "g"),
        (8, '"never closed'),
        (9, "i"),
    ]
    assert as_multiset(join_quoted_lines(lines).drop("file_name")) == as_multiset(
        [*records, (1, '"x"'), (2, "y")]
    )
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 3)
    with pytest.raises(
        SparkRuntimeException, match="0.csv, line 2: a quote stays open"
    ):
        join_quoted_lines(lines)
