"""Tests for the scaling utilities, using skewed data where one key holds a third of all rows."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import as_multiset, make_df, get_executed_plan
from tillwork.plans.joins import (
    BROADCAST_SETTING,
    Lookup,
    PrepartitionedLookup,
    estimate_size_bytes,
)
from tillwork.plans.ordering import Ranking, with_previous
from tillwork.plans.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_scratch_root,
)
from tillwork.plans.shares import with_share
from tillwork.plans.skew import find_hot_keys

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 100 != 1, (row_id % 2000).cast("string")
    )
    return spark.range(ROW_COUNT).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


@pytest.fixture
def names(skewed):
    keys_df = skewed.filter(F.length("key") == 3).select("key").distinct()
    return keys_df.withColumn("name", F.upper("key"))


def largest_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(10**6, "BroadcastHashJoin"), (20_000, "ShuffledHashJoin"), (0, "SortMergeJoin")],
)
def test_lookup_strategies_match_plain_join(
    skewed, names, configure, how, limit, strategy
):
    configure(BROADCAST_SETTING, limit)
    joined = Lookup(names, "key").join(skewed, how, spread_by=["id"])
    assert strategy in get_executed_plan(joined)
    assert as_multiset(joined) == as_multiset(skewed.join(names, "key", how))


def test_shuffled_lookup_distributes_hot_key(skewed, names, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(Lookup(names, "key").join(skewed, "left", ["id"]))
        < 3 / 32
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_prepartitioned_lookup_is_not_reshuffled(skewed, names, no_broadcast, how):
    joined = PrepartitionedLookup(names, "key").join(skewed, how, spread_by=["id"])
    base_plan, salted_plan = get_executed_plan(joined).split("SortMergeJoin")[1:]
    assert (base_plan.count("Exchange"), salted_plan.count("Exchange")) == (1, 2)
    assert as_multiset(joined) == as_multiset(skewed.join(names, "key", how))


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same type"):
        Lookup(make_df("id int", [(1,)]), "id").join(skewed, "left", ["id"])


def test_size_estimate_accounts_for_value_bytes():
    assert (
        estimate_size_bytes(make_df("key string", [("я" * 50_000,), (None,)])) > 100_000
    )


def test_hot_key_detection_has_few_false_positives(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    flagged = {row.key for row in skewed.filter(hot_keys.is_hot()).collect()}
    assert hot_keys.row_count == ROW_COUNT
    assert "hot" in flagged and len(flagged) < 20


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ranking_matches_row_number_window(skewed, within):
    window = Window.partitionBy(*within)
    row_no = F.row_number().over(window.orderBy(F.desc("value"), "id"))
    ranking = Ranking(skewed, [F.desc("value"), "id"], within)
    assert as_multiset(ranking.numbered()) == as_multiset(
        skewed.select("*", row_no, F.count("*").over(window))
    )
    assert largest_partition_share(ranking.in_order()) < 1 / 4


@pytest.mark.parametrize("keys", ["key IS NOT NULL", "key <> 'hot'"])
def test_with_previous_matches_lag_window(skewed, keys):
    df = skewed.filter(keys)
    previous = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    assert as_multiset(with_previous(df, "key", "id", "value")) == as_multiset(
        df.select("*", previous)
    )


def test_with_previous_distributes_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    assert (
        largest_partition_share(with_previous(skewed.dropna(), "key", "id", "value"))
        < 3 / 32
    )


def test_share_is_null_when_group_total_is_zero():
    df = make_df("key string, amount int", [("a", 1), ("a", 3), ("b", 0)])
    shares = with_share(df, "amount", "key", "share")
    assert as_multiset(shares) == as_multiset(
        [("a", 1, 0.25), ("a", 3, 0.75), ("b", 0, None)]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "any")
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


def test_configured_checkpoint_dir_overrides_existing_dir():
    dirs = ["file:/tmp/earlier"]
    context = SimpleNamespace(
        getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_scratch_root(session) == get_scratch_root(session) == "hdfs:///shared/"
    assert len(dirs) == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
