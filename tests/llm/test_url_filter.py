"""Tests for URL rule matching and exact Bloom filter cascade membership. URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import as_multiset, make_df, get_executed_plan
from tillwork.llm.bloom_cascade import BloomCascade, digest
from tillwork.llm.recipe import URL_RULES
from tillwork.llm.url_filter import RULE_SCHEMA, apply_url_rules

CASES = [
    ("https://example.org/es/x", "example.org", "/es/x", "example.org/es/", "block"),
    (
        "http://A.B.Example.ORG/en/12?q#f",
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/", "com", "/de/", "com/de/", "block"),
    ("https://É.com/fr/\n?u=http://x.com/de/", "É.com", "/fr/\n", "com/fr/", "allow"),
    ("https://x.com/de", "x.com", "/de", None, "allow"),
    (
        "https://" + "a." * 5000 + "com/de/",
        "a." * 5000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(rows):
    return documents(rows, "page_id long, url string")


def test_applies_longest_matching_rule_without_join():
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result_df = apply_url_rules(
        pages([(page_id, case[0]) for page_id, case in rows]),
        make_df(RULE_SCHEMA, URL_RULES),
    )
    assert as_multiset(result_df) == as_multiset(
        (page_id, *case[1:]) for page_id, case in rows
    )
    assert "Join" not in get_executed_plan(result_df)


def test_rule_tie_breaking_and_edge_cases():
    rules = [("a.net", "/", "allow"), ("net", "/x/", "block"), (None, "/", "allow")]
    rules += [("B.net", None, "allow"), ("b.net", "", "block")] * 2
    pages_df = pages(enumerate(["x://a.net/x/", "x://b.net", "x:///"]))
    result_df = apply_url_rules(pages_df, make_df(RULE_SCHEMA, rules), default="block")
    assert as_multiset(result_df.select("page_id", "rule", "verdict")) == as_multiset(
        [(0, "a.net/", "allow"), (1, "b.net", "block"), (2, None, "block")]
    )
    assert as_multiset(
        apply_url_rules(pages_df, make_df(RULE_SCHEMA, [])).select("verdict")
    ) == as_multiset([("allow",)] * 3)
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages_df, make_df(RULE_SCHEMA, [("net", "/", "maybe")]))


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(200_000).withColumn("key", digest(F.col("id")))
    cascade = BloomCascade(universe_df.filter("id < 3000"), universe_df)
    membership_df = cascade.probe(
        universe_df.select("id", F.array("key").alias("keys"))
    )
    assert membership_df.filter(F.get("is_member", 0) != (F.col("id") < 3000)).isEmpty()
    assert len(cascade.level_bytes) > 3
    assert 8 * sum(cascade.level_bytes) < 16 * 3000
