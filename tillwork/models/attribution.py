"""Markov chain attribution of purchases to traffic sources, based on removal effects.

Each visitor's path runs from a start state through their sources to a bought or lost state. A
source's removal effect is the drop in conversion probability when every walk that enters it is
treated as lost (Anderl et al., "Mapping the customer journey", 2016).

This drop is the probability of first reaching the source and converting afterwards. It is derived
from three probability series: arrival at the source, return to it and conversion from it. To avoid
traversing the full chain per source, walks are split at hubs (the states with the highest
out-degree) and all sources share the hub-to-hub walks. The result is exact for any set of hubs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import null_to_empty, total
from tillwork.models.chain import MarkovChain
from tillwork.models.series import all_walks, first_passage_probabilities, convolve
from tillwork.operators.funnel import find_buyers
from tillwork.plans.ordering import with_previous
from tillwork.plans.scratch import checkpoint

# Source states are prefixed with SOURCE_PREFIX so they cannot collide with these reserved states.
START, BOUGHT, LOST = "start", "bought", "lost"
SOURCE_PREFIX = ">"

# Hub-to-hub walks are computed in a single task and broadcast: 17 MB for 30 steps.
DEFAULT_HUB_COUNT = 256

_MAX_SEQ = 2**63 - 1
_ROUNDING_ERROR = 1e-14
_WALK_SCHEMA = "origin string, target string, series array<double>"


def removal_effects(
    visits: DataFrame,
    purchases: DataFrame,
    max_steps: int = 30,
    hub_count: int = DEFAULT_HUB_COUNT,
) -> DataFrame:
    """Return the conversion probability with and without each source, and their ratio.

    Only conversions within ``max_steps`` transitions are counted.
    """
    chain = MarkovChain(_count_transitions(visits, purchases))
    sources = checkpoint(
        chain.moves.filter(F.col("origin") != START).groupBy("origin").count()
    )
    top_sources = (
        sources.orderBy(F.desc("count"), "origin").limit(hub_count).select("origin")
    )
    endpoints = visits.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([START, BOUGHT]))
    )
    hubs = F.broadcast(checkpoint(top_sources.union(endpoints)))
    segments = _walk_segments(chain, hubs, max_steps)
    series = _series_by_source(sources.select("origin"), hubs, segments, max_steps)

    def sum_probabilities(probabilities: Column | str) -> Column:
        return F.aggregate(probabilities, F.lit(0.0), lambda acc, x: acc + x)

    remaining_prob = F.col("base_chance") - sum_probabilities("through")
    return (
        series.withColumn(
            "through", convolve(first_passage_probabilities("arrive", "return"), "buy")
        )
        .withColumn("base_chance", sum_probabilities("base"))
        .select(
            F.substr("source", F.lit(len(SOURCE_PREFIX) + 1)).alias("source"),
            "base_chance",
            F.when(
                remaining_prob > _ROUNDING_ERROR * F.col("base_chance"), remaining_prob
            )
            .otherwise(0.0)
            .alias("chance_without"),
        )
        .withColumn("kept_share", F.try_divide("chance_without", "base_chance"))
    )


def _count_transitions(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the observed transitions from ``origin`` to ``target`` across all visitor paths."""
    touchpoints = visits.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        "seq",
        F.concat(F.lit(SOURCE_PREFIX), null_to_empty(F.col("source"))).alias("target"),
    )
    conversions = checkpoint(find_buyers(purchases).select("user_id")).withColumns(
        {"seq": F.lit(_MAX_SEQ), "target": F.lit(BOUGHT)}
    )
    transitions = (
        with_previous(touchpoints.unionByName(conversions), "user_id", "seq", "target")
        .filter(F.col("previous").isNotNull() | (F.col("target") != BOUGHT))
        .groupBy(F.coalesce("previous", F.lit(START)).alias("origin"), "target")
        .count()
    )
    # A source's transition count to LOST is its inbound count minus its outbound count.
    origin = F.col("origin")
    target = F.col("target")
    count = F.col("count")
    lost = F.lit(LOST)
    entries = F.stack(
        F.lit(3), origin, target, count, target, lost, count, origin, lost, -count
    )
    return (
        transitions.select(entries.alias("origin", "target", "count"))
        .groupBy(origin, target)
        .agg(F.sum(count).alias("count"))
        .filter((count > 0) & (origin != BOUGHT))
    )


def _walk_segments(chain: MarkovChain, hubs: DataFrame, max_steps: int) -> DataFrame:
    """Compute the probability ``series`` of walks with no intermediate hub.

    Only walks that start at a hub, end at a hub or return to their origin are included.
    """

    def with_hub_flag(walks: DataFrame, endpoint: str) -> DataFrame:
        flags = hubs.select(
            F.col("origin").alias(endpoint), F.lit(True).alias(f"{endpoint}_is_hub")
        )
        return walks.join(flags, endpoint, "left").fillna(False)

    walks, segments = with_hub_flag(chain.moves, "origin"), None
    for step in range(1, max_steps + 1):
        walks = with_hub_flag(walks.filter(F.col("target") != LOST), "target")
        walks = checkpoint(walks.withColumn("moves", F.lit(step)))
        segments = walks if segments is None else segments.unionByName(walks)
        active_walks = walks.filter(~F.col("target_is_hub"))
        if active_walks.isEmpty():
            break
        frontier = active_walks.select("origin", "origin_is_hub", "target", "chance")
        walks = (
            chain.follow(frontier.toDF("first", "origin_is_hub", "origin", "mass"))
            .groupBy(F.col("first").alias("origin"), "origin_is_hub", "target")
            .agg(F.sum(F.col("mass") * F.col("chance")).alias("chance"))
        )
    step_probs = (
        total(F.when(F.col("moves") == n, F.col("chance")))
        for n in range(max_steps + 1)
    )
    return checkpoint(
        segments.filter("origin_is_hub OR target_is_hub OR origin = target")
        .groupBy("origin", "origin_is_hub", "target", "target_is_hub")
        .agg(F.array(*step_probs).alias("series"))
    )


def _series_by_source(
    sources: DataFrame, hubs: DataFrame, segments: DataFrame, max_steps: int
) -> DataFrame:
    """Compute the ``arrive``, ``return``, ``buy`` and baseline (``base``) series per ``source``.

    A return consists of an outbound segment to a hub, a hub-to-hub walk and an inbound segment. The
    other three series substitute START for the outbound segment, BOUGHT for the inbound, or both.
    """
    from_hub = F.col("origin_is_hub")
    to_hub = F.col("target_is_hub")
    hub_edges = segments.filter(from_hub & to_hub).select("origin", "target", "series")
    hub_walks = hub_edges.groupBy().applyInArrow(all_walks, _WALK_SCHEMA)

    identity = F.lit([1.0] + [0.0] * max_steps)
    hub_identity = sources.join(hubs, "origin", "left_semi").select(
        "origin", "origin", identity
    )
    outbound = (
        segments.filter(~from_hub & to_hub)
        .select("origin", "target", "series")
        .union(hub_identity)
    )
    inbound = (
        segments.filter(from_hub & ~to_hub)
        .select("target", "origin", "series")
        .union(hub_identity)
    )
    outbound = outbound.union(sources.select("origin", F.lit(START), identity))
    inbound = inbound.union(sources.select("origin", F.lit(BOUGHT), identity))

    from_start = F.col("origin") == START
    to_bought = F.col("target") == BOUGHT
    kind = (
        F.when(from_start & to_bought, "base")
        .when(from_start, "arrive")
        .when(to_bought, "buy")
        .otherwise("return")
    )
    via_hubs = (
        outbound.toDF("source", "origin", "out")
        .join(inbound.toDF("source", "target", "back"), "source")
        .join(F.broadcast(hub_walks), ["origin", "target"])
        .select("source", kind, convolve(convolve("out", "series"), "back"))
    )
    non_hub_loops = segments.filter(~from_hub & ~to_hub).select(
        "origin", F.lit("return"), "series"
    )
    non_hub_identity = sources.join(hubs, "origin", "left_anti").select(
        "origin", F.lit("return"), identity
    )
    series_sum = F.array(*(F.sum(F.col("series")[n]) for n in range(max_steps + 1)))
    zeros = F.lit([0.0] * (max_steps + 1))
    return (
        via_hubs.union(non_hub_loops)
        .union(non_hub_identity)
        .toDF("source", "kind", "series")
        .groupBy("source", "kind")
        .agg(series_sum.alias("series"))
        .groupBy("source")
        .agg(
            *(
                F.coalesce(
                    F.max(F.when(F.col("kind") == name, F.col("series"))), zeros
                ).alias(name)
                for name in ("base", "arrive", "return", "buy")
            )
        )
    )
