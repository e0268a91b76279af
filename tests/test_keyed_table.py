"""Tests for KeyedTable upserts, time travel and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, make_df, stopped_at_commit
from tillwork.sources import keyed_table
from tillwork.sources.keyed_table import KeyedTable

SCHEMA = "key string, value int"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def make_key_value_df(**values):
    return make_df(SCHEMA, values.items())


def read_as_dict(table, before=None):
    rows = table.read(before).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_inserts_updates_and_deletes(reopen):
    assert read_as_dict(reopen()) == {}
    reopen().replace(make_key_value_df(a=1, b=2, c=3))
    reopen().upsert(
        make_key_value_df(b=20, c=0, d=None),
        "2024-01-01 a/b*",
        delete_if=F.col("value") == 0,
    )
    reopen().upsert(
        make_key_value_df(b=0, c=30), "second", delete_if=F.col("value") == 0
    )
    assert reopen().tags == ["2024-01-01 a/b*", "second"]
    assert read_as_dict(reopen()) == {"a": 1, "c": 30, "d": None}
    assert read_as_dict(reopen(), before="second") == {"a": 1, "b": 20, "d": None}
    assert as_multiset(
        reopen().read_matching(make_key_value_df(b=0, c=0, z=0), "key")
    ) == as_multiset([("c", 30)])


def test_upsert_key_matching_is_null_safe(reopen):
    for value in (1, 2):
        reopen().upsert(make_df(SCHEMA, [(None, value)]), f"tag {value}")
    assert read_as_dict(reopen()) == {None: 2}


def test_failed_write_leaves_table_unchanged(reopen):
    reopen().replace(make_key_value_df(a=1))
    with stopped_at_commit(1):
        reopen().upsert(make_key_value_df(a=2), "delivery")
    assert (read_as_dict(reopen()), reopen().tags) == ({"a": 1}, [])
    reopen().upsert(make_key_value_df(a=2), "delivery")
    assert read_as_dict(reopen()) == {"a": 2}
    assert len(reopen().unused_folders()) == 1


def test_compaction_preserves_rows_and_tags(reopen, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    for i in range(6):
        reopen().upsert(make_key_value_df(last=i, **{f"k{i}": i}), str(i))
    assert read_as_dict(reopen()) == {"last": 5, **{f"k{i}": i for i in range(6)}}
    assert reopen().tags == list("012345")
    active_files = reopen().read().inputFiles()
    unused_dirs = reopen().unused_folders()
    assert unused_dirs and not any(
        directory in file for directory in unused_dirs for file in active_files
    )


def test_expired_commit_markers_are_safe_to_delete(reopen, monkeypatch, tmp_path):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    reopen().replace(make_key_value_df(gone=1, kept=1))
    reopen().upsert(
        make_key_value_df(gone=0), "deletion", delete_if=F.col("value") == 0
    )
    for i in range(8):
        reopen().upsert(make_key_value_df(last=i), str(i))
        for marker in reopen().expired_markers(keep=3):
            Path(marker).unlink()
            assert read_as_dict(reopen()) == {"kept": 1, "last": i}
    assert len(list(tmp_path.glob("table/commits/0*"))) <= 3 + 2
    assert reopen().tags[-2:] == ["6", "7"]
    assert read_as_dict(reopen(), before="7") == {"kept": 1, "last": 6}


def test_replace_clears_applied_tags(reopen):
    reopen().upsert(make_key_value_df(a=1), "delivery")
    reopen().replace(make_key_value_df(b=2))
    assert (read_as_dict(reopen()), reopen().tags) == ({"b": 2}, [])


def test_small_upserts_do_not_rewrite_large_table(spark, reopen):
    reopen().replace(
        spark.range(100_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    base_files = set(reopen().read().inputFiles())
    for i in range(30):
        reopen().upsert(
            make_key_value_df(**{str(i): i % 2}), str(i), delete_if=F.col("value") == 0
        )
    current_df = reopen().read()
    assert base_files < set(current_df.inputFiles())
    assert len({file.rpartition("/")[0] for file in current_df.inputFiles()}) <= 13
    assert dict(current_df.filter("int(key) < 30").collect()) == {
        str(i): 1 for i in range(1, 30, 2)
    }
    assert (current_df.count(), reopen().read(before="2").count()) == (
        100_000 - 15,
        100_000 - 1,
    )
