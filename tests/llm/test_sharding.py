"""Tests for sharding against a pure-Python prefix sum reference."""

from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import as_multiset
from tillwork.llm.prefix_sums import assign_quantile_slices, with_prefix_sums
from tillwork.llm.sharding import assign_shards, write_shards


def reference_shards(rows, num_shards: int):
    sizes = {row: len((row[1] or "").encode()) + 1 for row in rows}
    total_size = sum(sizes[row] for row in rows)
    prefix_sum = 0
    row_counts = [0] * num_shards
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        shard = (2 * prefix_sum + sizes[row]) * num_shards // (2 * total_size)
        yield *row, sizes[row], shard, row_counts[shard]
        prefix_sum += sizes[row]
        row_counts[shard] += 1


def test_writes_contiguous_balanced_shards(tmp_path):
    rng = Random(4)
    ids = [*range(300), *(2**63 - i for i in range(1, 200)), -(2**63), None]
    rows = [
        (doc_id, rng.choice([None, "", "é" * rng.randrange(400)])) for doc_id in ids
    ]
    rows += rows[:5]
    written_df = write_shards(documents(rows), str(tmp_path / "shards"), 16)
    expected = list(reference_shards(rows, 16))
    assert as_multiset(
        written_df.select("doc_id", "text", "size", "shard", "slot")
    ) == as_multiset(expected)
    assert as_multiset(written_df.select("key", "`a.b`").distinct()) == as_multiset(
        [("key", "a.b")]
    )
    shard_sizes = [
        sum(row[2] for row in expected if row[3] == shard) for shard in range(16)
    ]
    assert max(abs(size - sum(shard_sizes) / 16) for size in shard_sizes) < 800
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16


def test_prefix_sums_split_skewed_key_across_slices(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1500 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(3000).selectExpr(key_expr, "xxhash64(id) AS tie", "2L AS size")
    assert max(as_multiset(assign_quantile_slices(df).select("slice")).values()) < 200
    prefix_sums_df, total_size = with_prefix_sums(df)
    actual = (
        prefix_sums_df.orderBy("key", "tie")
        .select("size_before", "rows_before")
        .collect()
    )
    assert (total_size, actual) == (6000, [(2 * i, i) for i in range(3000)])


def test_heavily_duplicated_rows_do_not_skew_partitions():
    rows = [(i, "x" * (i % 9)) for i in range(0, 2000, 2)]
    rows += [(501, "again")] * 1001 + [(None, None)] * 999
    extra_columns = {"tags": F.create_map(F.lit("a"), F.lit(1)), "zero": F.lit(-0.0)}
    sharded_df = assign_shards(documents(rows).withColumns(extra_columns), 16)
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assignments = as_multiset(
        (row.doc_id, row.text, row.size, row.shard, row.slot) for row in actual
    )
    assert assignments == as_multiset(reference_shards(rows, 16))
    assert {(row.tags["a"], str(row.zero)) for row in actual} == {(1, "-0.0")}
    assert max(as_multiset([row.task] for row in actual).values()) < len(rows) / 5


def test_oversized_row_leaves_empty_shards():
    rows = [(1, "a"), (2, "b" * 500_000), (3, "c")]
    sharded_df = assign_shards(documents(rows), 5).select("doc_id", "shard", "slot")
    assert as_multiset(sharded_df) == as_multiset([(1, 0, 0), (2, 2, 0), (3, 4, 0)])


def test_write_fails_if_output_path_exists(tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents([(1, "a")]), str(tmp_path), 2)
