"""Hot key detection, key salting and repartitioning to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Split hot keys into pieces of a quarter of a task's rows, so hash partitioning balances them.
PIECES_PER_TASK = 4
MAX_PIECES = 16_384

# With this many hash buckets per piece, at most 1 in 32 non-hot keys falls in a hot bucket.
BUCKETS_PER_PIECE = 32

# The column that salts a join key.
SALT_COLUMN = "_lane"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks per stage for this session."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def repartition_across_tasks(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition ``df`` across all tasks before a step that is expensive for its input size."""
    return df.repartition(task_count(df.sparkSession), *cols)


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of a key column that each hold at least ``1 / pieces`` of the rows.

    Every key that reaches this threshold falls in a hot bucket, and there are at most ``pieces``
    hot buckets regardless of key cardinality. ``loads`` maps each hot bucket to its row count.
    """

    key: str
    pieces: int
    row_count: int
    loads: dict[int, int]

    def is_hot(self) -> Column:
        """Return a boolean column that is true when the row's key falls in a hot bucket."""
        return _bucket(self.key, self.pieces).isin(list(self.loads))

    def deal(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a salt in ``SALT_COLUMN``. Larger hot buckets get more salt values.

        ``spread_by`` names columns that distinguish rows with the same key, such as a row id. The
        salt is a hash of these columns, so it is deterministic across task retries.
        """
        return df.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), self._lanes).cast("int")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, to join with the salted side."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )

    @cached_property
    def _lanes(self) -> Column:
        salt_counts = [
            count * self.pieces // self.row_count + 1 for count in self.loads.values()
        ]
        if not salt_counts:
            return F.lit(1)
        by_bucket = F.map_from_arrays(F.lit(list(self.loads)), F.lit(salt_counts))
        return F.when(
            self.is_hot(), by_bucket[_bucket(self.key, self.pieces)]
        ).otherwise(1)


def _bucket(key: str, pieces: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(pieces * BUCKETS_PER_PIECE)).cast("int")


def find_hot_keys(df: DataFrame, key: str, pieces: int | None = None) -> HotKeys:
    """Count rows in a fixed number of hash buckets of ``key`` and return the hot buckets.

    This scans the key column once and shuffles only bucket counts. By default ``pieces`` scales
    with the session's task count.
    """
    pieces = pieces or min(PIECES_PER_TASK * task_count(df.sparkSession), MAX_PIECES)
    top_buckets = (
        df.groupBy(_bucket(key, pieces).alias("bucket"))
        .count()
        .rollup("bucket")
        .agg(F.sum("count").alias("load"))
        .orderBy(F.desc("load"))
        .take(pieces + 1)
    )
    counts = dict(top_buckets)
    row_count = counts.pop(None, 0)
    hot_buckets = {
        bucket: count for bucket, count in counts.items() if count * pieces >= row_count
    }
    return HotKeys(key, pieces, row_count, hot_buckets)
