"""URL filtering with host and path allow/block rules, without joining pages to the rules.

Each URL is expanded into every (host suffix, path prefix) key that a rule could match. These keys
form the universe of a Bloom filter cascade, so lookups have no false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.bloom_cascade import BloomCascade, digest
from tillwork.llm.frames import text_or_empty
from tillwork.llm.urls import url_host, url_path

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"


def _count_host_labels(host: Column) -> Column:
    return F.array_size(F.split(host, r"\."))


def _ranked_rule(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule struct that compares greater than any rule with lower precedence."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
    )


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the candidate rules for a row's ``host`` and ``path``, one per applicable rule shape.

    A shape is a (label count, path length, verdict) tuple, so there are few enough to collect.
    """
    host, path = F.col("host"), F.col("path")
    shapes = (
        rules.select(_count_host_labels(host), F.length(path), "verdict")
        .distinct()
        .collect()
    )
    if invalid_verdicts := {verdict for *_, verdict in shapes} - set(VERDICTS):
        raise ValueError(
            f"A rule's verdict is 'allow' or 'block', not {invalid_verdicts.pop()!r}"
        )
    shapes_array = F.expr(
        f"array({', '.join(repr(tuple(shape)) for shape in sorted(shapes))})"
    )
    applicable_shapes = F.filter(
        shapes_array.cast("array<struct<labels: int, chars: int, verdict: string>>"),
        lambda shape: (shape["labels"] <= _count_host_labels(host))
        & (shape["chars"] <= F.length(path)),
    )

    def build_candidate(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return _ranked_rule(
            suffix, F.substring(path, 1, shape["chars"]), shape["verdict"]
        )

    return F.transform(applicable_shapes, build_candidate)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the ID, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host, then by ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. In a rule, a null path matches
    every path and a null or empty host matches nothing. Duplicate rows are preserved and IDs may be
    null. Other columns are ignored, and empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict is 'allow' or 'block', not {default!r}")
    clean_rules = rules.filter(F.col("host") != "").select(
        url_host(F.concat(F.lit("://"), "host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    url = text_or_empty(url_col)
    urls = (
        pages.select(
            F.col(id_col).alias("id"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
        )
        .withColumn("possible", _candidate_rules(clean_rules))
        .withColumn("keys", F.transform("possible", lambda rule: digest(rule)))
    )
    cascade = BloomCascade(
        clean_rules.select(
            digest(_ranked_rule(*map(F.col, clean_rules.columns))).alias("key")
        ),
        urls.select(F.explode("keys").alias("key")),
    )
    best_match = F.array_max(
        F.zip_with(
            "possible", "is_member", lambda rule, is_member: F.when(is_member, rule)
        )
    )
    return cascade.probe(urls).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        best_match["rule"].alias("rule"),
        F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict"),
    )
