"""Projection of the buyer category mix using a Markov chain over purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import is_non_empty, total
from tillwork.models.chain import MarkovChain
from tillwork.operators.funnel import purchase_lookup
from tillwork.operators.traffic import category_steps
from tillwork.plans.scratch import checkpoint

STEPS_PER_CHECKPOINT = 6


def project_category_shares(purchases: DataFrame, steps: int = 12) -> DataFrame:
    """Project each category's ``buyer_share`` from now (``step`` 0) over ``steps`` more purchases.

    Purchases without a category are ignored. Users are assumed to switch categories at their
    historical rates, and a category with no observed outbound transitions is an absorbing state.
    """
    valid_purchases = purchases.filter(
        F.col("user_id").isNotNull() & is_non_empty(F.col("category"))
    )
    chain = MarkovChain(_count_transitions(valid_purchases))
    is_self_loop = F.col("origin") == F.col("target")
    current_share = F.col("users") / chain.moves.agg(F.sum("users")).scalar()
    state = chain.moves.filter(is_self_loop).select(
        "origin", F.array(current_share).alias("shares")
    )
    # Carry each category's share history on its self-loop, so each step needs only one join.
    history = F.max(F.when(is_self_loop, F.col("shares")))
    next_share = F.sum(F.element_at("shares", -1) * F.col("chance"))
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = (
            chain.follow(state)
            .groupBy("target")
            .agg(F.array_append(history, next_share).alias("shares"))
            .withColumnRenamed("target", "origin")
        )
    shares_by_step = state.select(
        "origin", F.posexplode("shares").alias("step", "buyer_share")
    )
    return shares_by_step.select(
        "step", F.col("origin").alias("category"), "buyer_share"
    )


def _count_transitions(purchases: DataFrame) -> DataFrame:
    """Count the category transitions from ``origin`` to ``target``.

    Every category has a self-loop row, even if its ``count`` is 0. That row's ``users`` column
    holds the number of users currently in the category.
    """
    old = F.col("old_category")
    new = F.col("new_category")
    zero = F.lit(0).cast("long")
    transition_and_self_loop = F.stack(
        F.lit(2), old, new, F.col("count"), old, old, zero
    )
    transitions = (
        category_steps(purchases)
        .groupBy(old, new)
        .count()
        .select(transition_and_self_loop.alias("origin", "target", "count"))
    )
    current_user_counts = (
        purchase_lookup(purchases)
        .groupBy(F.col("category").alias("origin"), F.col("category").alias("target"))
        .agg(F.count("*").alias("users"))
    )
    return (
        transitions.unionByName(current_user_counts, allowMissingColumns=True)
        .groupBy("origin", "target")
        .agg(total("count").alias("count"), total("users").alias("users"))
    )
