"""Compare estimates with exact results on shop tables, edge cases and inputs beyond exact mode."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from tillwork.operators import bloom as bloom_filter
from tillwork.operators.bloom import build_bloom_filter, apply_bloom_filter
from tillwork.operators.sketches import source_reach
from tillwork.queries.customers import (
    approx_customers_per_period,
    approx_spend_percentiles,
)
from tillwork.queries.funnel import approx_buyer_prefilter
from tillwork.queries.traffic import (
    SOURCE_CONVERSION_SQL,
    approx_heavy_visitors,
    approx_source_reach,
)


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_source_reach_counts_few_buyers_among_many_visitors(spark):
    users = spark.range(300_000).select(
        F.col("id").alias("seq"), F.hex("id").alias("user_id")
    )
    purchases = users.filter("seq < 3").withColumn("category", F.lit("tea"))
    reach = source_reach(users.withColumn("source", F.lit("ad")), purchases)
    assert tuple(reach.first()) == ("ad", 300_000, approx_count(300_000), 3)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(200_000).withColumn("key", F.hex("id"))
    bloom = build_bloom_filter(keys_df.filter("id < 50000"), "key")
    filtered_df = apply_bloom_filter(keys_df, "key", bloom)
    assert bloom.agg(F.sum(F.size("words"))).first()[0] * 8 < 2 * 50_000
    assert filtered_df.filter("id < 50000").count() == 50_000
    assert filtered_df.filter("id >= 50000").count() < 0.005 * 150_000


def test_bloom_filter_above_broadcast_threshold_avoids_shuffle(
    spark, request, monkeypatch
):
    keys_df = spark.range(300_000).withColumn("key", F.hex("id"))
    bloom = build_bloom_filter(keys_df.filter("id < 100000"), "key").checkpoint()
    unchunked_df = apply_bloom_filter(keys_df, "key", bloom)
    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(bloom_filter, "checkpoint", lambda df: df)
    chunked_df = apply_bloom_filter(keys_df, "key", bloom)
    assert get_executed_plan(chunked_df).count("BroadcastHashJoin") == 3
    assert "hashpartitioning" not in get_executed_plan(chunked_df)
    assert chunked_df.toArrow().sort_by("id") == unchunked_df.toArrow().sort_by("id")
