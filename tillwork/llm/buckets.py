"""Skew-tolerant candidate pair generation within hash buckets.

A skewed bucket is salted into sub-buckets (lanes), and each pair of lanes forms a tile of bounded
size. Tasks process a tile's candidate pairs in bounded batches without materializing them as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches, rebatch_by_key
from tillwork.llm.frames import salt_count, store
from tillwork.plans.joins import broadcast_if_small

ROWS_PER_SALT = 512

_ROWS_PER_BATCH = 10_000


def with_skewed_bucket_sizes(
    entries_df: DataFrame, lane_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Add a ``size`` column: the row count of the ``bucket`` if above ``lane_rows``, else 1."""
    sizes_df = entries_df.groupBy("bucket").agg(F.count("*").alias("size"))
    skewed_df = store(sizes_df.filter(F.col("size") > lane_rows), "crowded-buckets")
    return entries_df.join(broadcast_if_small(skewed_df), "bucket", "left").fillna(
        1, "size"
    )


def assign_tiles(entries_df: DataFrame, lane_rows: int = ROWS_PER_SALT) -> DataFrame:
    """Salt and replicate bucket entries, assigning each copy a ``tile`` and ``side``.

    Expects ``bucket``, ``size``, ``item`` and ``listed`` columns. An entry is either indexed in
    its bucket (``listed``) or only probes it. Any two entries of a bucket are paired in exactly
    one tile.
    """
    salt_cols = ("lane", "other")
    return (
        entries_df.withColumn("lanes", salt_count(lane_rows))
        .withColumn("lane", F.pmod(F.xxhash64("item"), "lanes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .select(
            *entries_df.drop("bucket", "size").columns,
            F.xxhash64("bucket", F.least(*salt_cols), F.greatest(*salt_cols)).alias(
                "tile"
            ),
            F.signum(F.col("lane") - F.col("other")).cast("byte").alias("side"),
        )
    )


def search_tiles(
    tiles_df: DataFrame, search_func: Callable[[pa.Table], pa.RecordBatch], schema: str
):
    """Apply ``search_func`` to tables of complete tiles, sorted for ``iter_candidate_pairs``."""

    def search_partition(batches: Batches) -> Batches:
        return map(search_func, rebatch_by_key(batches, "tile", _ROWS_PER_BATCH))

    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "side")
    return map_batches(partitioned_df, search_partition, schema)


def iter_candidate_pairs(
    tiles: pa.Table, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs, about ``batch_size`` pairs at a time.

    The first entry of each pair is always ``listed``. Pairs of probe-only entries are skipped.
    """
    tile, side, listed = (tiles[name].to_numpy() for name in ("tile", "side", "listed"))
    row_idx = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, side="right")
    right_rows_before = np.concatenate([[0], np.cumsum(side > 0)])
    right_rows_after = right_rows_before[tile_end] - right_rows_before[row_idx]
    pair_counts = np.select(
        [side == 0, side < 0], [tile_end - row_idx - 1, right_rows_after], 0
    )
    for batch_rows in np.split(
        row_idx, np.flatnonzero(np.diff(np.cumsum(pair_counts) // batch_size)) + 1
    ):
        counts = pair_counts[batch_rows]
        left = np.repeat(batch_rows, counts)
        right = np.arange(len(left)) + np.repeat(
            tile_end[batch_rows] - np.cumsum(counts), counts
        )
        left, right = np.where(listed[left], (left, right), (right, left))
        yield left[listed[left]], right[listed[left]]
