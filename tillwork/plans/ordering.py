"""Order-dependent operations that avoid sorting an entire table or hot group in one task."""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.plans.scratch import checkpoint
from tillwork.plans.skew import find_hot_keys, task_count

# Part files are numbered with five digits; beyond this their names no longer sort in order.
MAX_SLICES = 100_000


def head(df: DataFrame, order_by: Column | str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based row number in ``place``."""
    row_no = F.row_number().over(Window.orderBy(order_by))
    return df.orderBy(order_by).limit(n).select(row_no.alias("place"), "*")


class Ranking:
    """Rows sorted by ``order_by`` per ``within`` group, in range partitions of similar size.

    A large group spans multiple partitions. The result is checkpointed, so partition boundaries
    are stable across downstream reads and task retries.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        within: Sequence[str] = (),
    ):
        self._columns = df.columns
        self._within = list(within)
        num_partitions = min(task_count(df.sparkSession), MAX_SLICES)
        self._sorted = checkpoint(
            df.repartitionByRange(num_partitions, *within, *order_by)
            .sortWithinPartitions(*within, *order_by)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_id": F.monotonically_increasing_id(),
                }
            )
        )

    def in_order(self) -> DataFrame:
        """Return the rows partitioned so that output file names follow the sort order."""
        return self._sorted.select(*self._columns)

    def numbered(self, total_of: str | None = None) -> DataFrame:
        """Return the rows with ``row_no`` (1-based within each group) and ``group_total``.

        ``group_total`` is the group's sum of ``total_of``, or its row count by default. The window
        processes only one summary row per group and partition, which is joined back to the data.
        """
        segment_key = F.struct("_slice", *self._within).alias("_run")
        group_window = Window.partitionBy(
            *(F.col("_run")[name] for name in self._within)
        )
        rows_before = F.sum("length").over(group_window.orderBy("_run._slice")) - F.col(
            "length"
        )
        offsets_df = (
            self._sorted.groupBy(segment_key)
            .agg(
                F.count("*").alias("length"),
                F.min("_id").alias("first_id"),
                F.sum(total_of or F.lit(1)).alias("total"),
            )
            .select(
                "_run",
                (rows_before + 1 - F.col("first_id")).alias("_shift"),
                F.sum("total").over(group_window).alias("group_total"),
            )
        )
        if not self._within:
            # Without groups there is one offset per partition, so at most MAX_SLICES small rows.
            offsets_df = F.broadcast(offsets_df)
        row_no = (F.col("_id") + F.col("_shift")).alias("row_no")
        joined_df = self._sorted.select("*", segment_key).join(offsets_df, "_run")
        return joined_df.select(*self._columns, row_no, "group_total")


def with_previous(df: DataFrame, key: str, order_by: str, column: str) -> DataFrame:
    """Add ``previous``: the lag of ``column`` per ``key``, null for each key's first row.

    ``order_by`` must be numeric, ``column`` breaks ties, and no column may be null. Hot keys are
    split into buckets at quantiles of ``order_by``. Each bucket is a separate window partition
    whose first row takes the last value of the preceding bucket.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys.loads:
        key_window = Window.partitionBy(key).orderBy(order_by, column)
        return df.withColumn("previous", F.lag(column).over(key_window))

    quantiles = [i / hot_keys.pieces for i in range(1, hot_keys.pieces)]
    splits = df.filter(hot_keys.is_hot()).approxQuantile(
        order_by, quantiles, 0.25 / hot_keys.pieces
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(splits)), inf], inputCol=order_by, outputCol="_cut"
    )
    bucket = F.when(hot_keys.is_hot(), F.col("_cut").cast("int")).otherwise(0)
    bucketed_df = bucketizer.transform(df).select(*df.columns, bucket.alias("_stretch"))

    boundary_window = Window.partitionBy(key).orderBy("_stretch")
    boundary_values = (
        bucketed_df.filter(hot_keys.is_hot())
        .groupBy(key, "_stretch")
        .agg(F.max(F.struct(order_by, column))[column].alias("_last"))
        .select(key, "_stretch", F.lag("_last").over(boundary_window).alias("_carried"))
    )
    bucket_lag = F.lag(column).over(
        Window.partitionBy(key, "_stretch").orderBy(order_by, column)
    )
    return (
        bucketed_df.withColumn("_lagged", bucket_lag)
        .join(boundary_values, [key, "_stretch"], "left")
        .select(*df.columns, F.coalesce("_lagged", "_carried").alias("previous"))
    )
