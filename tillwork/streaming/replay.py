"""Replay historical data into a streaming job, for backfills or validation against a batch job."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.plans.scratch import new_scratch_path
from tillwork.plans.skew import shuffle_partitions
from tillwork.sources.archive import restore_log
from tillwork.sources.folders import count_matches

DEFAULT_BATCH_COUNT = 3


class ReplaySource(NamedTuple):
    """A folder to stream from, with its micro-batch size and number of state partitions."""

    folder: str
    files_per_batch: int
    state_partitions: int

    @property
    def sizing(self) -> dict[str, int]:
        """The sizing keyword arguments for a stateful streaming job."""
        return {
            "files_per_batch": self.files_per_batch,
            "state_partitions": self.state_partitions,
        }


def replay_table(rows: DataFrame, batches: int = DEFAULT_BATCH_COUNT) -> ReplaySource:
    """Write ``rows`` as Parquet files to replay out of order in about ``batches`` micro-batches."""
    folder = new_scratch_path(rows.sparkSession, "feed")
    batch_index = F.floor(F.rand(seed=0) * batches)
    rows.withColumn("wave", batch_index).write.partitionBy("wave").parquet(folder)
    return _build_replay_source(rows.sparkSession, folder, "*/part-*", batches)


def replay_by_day(
    rows: DataFrame, time_column: str, folder: str, batches: int = DEFAULT_BATCH_COUNT
) -> Iterator[int]:
    """Write ``rows`` to ``folder`` in batches of whole days, oldest first, yielding after each."""
    day = F.unix_date(F.to_date(time_column))
    min_day, max_day = (
        value or 0 for value in rows.agg(F.min(day), F.max(day)).first()
    )
    batch_index = F.coalesce(
        F.floor((day - min_day) * batches / (max_day - min_day + 1)), F.lit(0)
    )
    for i in range(batches):
        rows.filter(batch_index == i).write.parquet(f"{folder}/wave={i}")
        yield i


def replay_log(lines: DataFrame, batches: int = DEFAULT_BATCH_COUNT) -> ReplaySource:
    """Restore archived ``lines`` as text files to replay in about ``batches`` micro-batches."""
    return _build_replay_source(
        lines.sparkSession, restore_log(lines), "*/*/part-*", batches
    )


def _build_replay_source(
    spark: SparkSession, folder: str, file_glob: str, batches: int
) -> ReplaySource:
    file_count = count_matches(spark, f"{folder}/{file_glob}")
    # Spark never coalesces state partitions, so cap their number for small inputs.
    max_partitions = max(file_count, spark.sparkContext.defaultParallelism)
    return ReplaySource(
        folder,
        max(ceil(file_count / batches), 1),
        min(max_partitions, shuffle_partitions(spark)),
    )
