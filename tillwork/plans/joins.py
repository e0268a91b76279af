"""Many-to-one joins that broadcast a lookup if its measured size fits, or else salt hot keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillwork.functions.basics import total
from tillwork.plans.scratch import checkpoint
from tillwork.plans.skew import (
    SALT_COLUMN,
    find_hot_keys,
    shuffle_partitions,
    repartition_across_tasks,
)
from tillwork.session import temporary_setting

BROADCAST_SETTING = "spark.tillwork.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Hash table overhead per row and per field, excluding string data.
_ROW_BYTES = 40
_FIELD_BYTES = 12


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of an in-memory hash table built from ``df``."""
    row_size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType)):
            row_size += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    return df.agg(total(row_size)).first()[0]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes from ``spark.tillwork.broadcastBytes``."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold.

    Estimating the size triggers an action, so ``df`` should be cached or materialized.
    """
    return (
        F.broadcast(df)
        if estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)
        else df
    )


class Lookup:
    """A lookup table with one row per ``key``, checkpointed and sized once for reuse across joins.

    Within the broadcast threshold, joins need no shuffle. Above it, both sides are shuffled: the
    rows of each hot key are salted, and its lookup row is replicated for each salt value.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.table = checkpoint(table)
        self.size = estimate_size_bytes(self.table)

    def join(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is ``inner`` or ``left``.

        ``spread_by`` lists the columns used to derive the salt. They should distinguish rows with
        the same join key, for example a row ID.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
        if (
            df.schema[self.key].simpleString()
            != self.table.schema[self.key].simpleString()
        ):
            raise TypeError(
                f"{self.key} must have the same type on both sides to hash alike"
            )
        threshold = broadcast_limit(df.sparkSession)
        if self.size <= threshold:
            return df.join(F.broadcast(self.table), self.key, how)
        # A hash join avoids sorting the large side, but each lookup partition must fit in memory.
        fits_in_memory = self.size <= threshold * shuffle_partitions(df.sparkSession)
        hot_keys = find_hot_keys(df, self.key)
        hint = "shuffle_hash" if fits_in_memory else "merge"
        return self._join_lanes(
            hot_keys.deal(df, spread_by), hot_keys.copy(self.table), how, hint
        )

    def _join_lanes(
        self, salted: DataFrame, replicated: DataFrame, how: str, hint: str
    ) -> DataFrame:
        return salted.join(replicated.hint(hint), [self.key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


class PrepartitionedLookup(Lookup):
    """A ``Lookup`` for reuse across batches, shuffled only once if too large to broadcast.

    The lookup rows for salt 0 are checkpointed, already partitioned for the join. Each batch then
    shuffles only its own rows and the extra lookup replicas for its hot keys. The batch is read
    twice, so it should be cached.
    """

    @cached_property
    def _first_lanes(self) -> DataFrame:
        spark = self.table.sparkSession
        base_df = checkpoint(self.table.withColumn(SALT_COLUMN, F.lit(0)))
        # A checkpoint preserves its partitioning only if adaptive query execution is disabled.
        with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
            return checkpoint(
                repartition_across_tasks(
                    base_df, self.key, SALT_COLUMN
                ).sortWithinPartitions(self.key, SALT_COLUMN)
            )

    def _join_lanes(
        self, salted: DataFrame, replicated: DataFrame, how: str, hint: str
    ) -> DataFrame:
        is_base_salt = F.col(SALT_COLUMN) < 1
        base_joined = super()._join_lanes(
            salted.filter(is_base_salt), self._first_lanes, how, hint
        )
        extra_joined = super()._join_lanes(
            salted.filter(~is_base_salt), replicated.filter(~is_base_salt), how, hint
        )
        return base_joined.unionByName(extra_joined)
