"""A Markov chain stored as a DataFrame of transitions, so it scales to any number of states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.plans.joins import broadcast_limit, estimate_size_bytes
from tillwork.plans.scratch import checkpoint
from tillwork.plans.shares import with_share
from tillwork.plans.skew import SALT_COLUMN, find_hot_keys


class MarkovChain:
    """A Markov chain estimated from transition counts.

    ``moves`` holds the probability (``chance``) of each transition from ``origin`` to ``target``.
    If a state's only transition has a ``count`` of 0, it gets probability 1.
    """

    def __init__(self, counts: DataFrame):
        probabilities = with_share(counts, "count", within="origin", name="chance")
        self.moves = checkpoint(probabilities.fillna(1.0, "chance").drop("count"))
        self.is_small = estimate_size_bytes(self.moves) <= broadcast_limit(
            counts.sparkSession
        )
        self._hubs = None if self.is_small else find_hot_keys(self.moves, "origin")

    def follow(self, states: DataFrame) -> DataFrame:
        """Join each row of ``states`` to the outbound transitions of its ``origin``.

        If the chain is too large to broadcast, hot keys are salted to spread them across tasks.
        """
        if self.is_small:
            return states.join(F.broadcast(self.moves), "origin")
        salted = self._hubs.deal(self.moves, spread_by=["target"])
        return (
            self._hubs.copy(states)
            .join(salted.hint("merge"), ["origin", SALT_COLUMN])
            .drop(SALT_COLUMN)
        )
