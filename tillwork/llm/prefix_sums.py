"""Compute global running totals from the subtotals of key ranges (slices)."""

from collections import Counter
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.frames import make_broadcast_table
from tillwork.plans.skew import PIECES_PER_TASK, repartition_across_tasks, task_count

# Limits the number of slice totals, which are collected to the driver, accumulated and broadcast.
MAX_SLICES = 50_000

# Above this, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53

_COPIES_PER_BATCH = 100_000


def _key_as_double() -> Column:
    return F.coalesce(F.col("key").cast("double"), F.lit(-inf))


def with_slice(df: DataFrame, boundaries: list[float]) -> DataFrame:
    """Add ``slice``, the number of ``boundaries`` at or below ``key``. Null keys get slice 0."""
    splits = [
        -inf,
        *sorted({boundary for boundary in boundaries if -inf < boundary < inf}),
        inf,
    ]
    if len(splits) == 2:
        return df.withColumn("slice", F.lit(0).cast("long"))
    bucketizer = Bucketizer(
        splits=splits, inputCol="position", outputCol="slice", handleInvalid="keep"
    )
    sliced_df = bucketizer.transform(df.withColumn("position", _key_as_double())).drop(
        "position"
    )
    return sliced_df.withColumn("slice", F.col("slice").cast("long"))


def assign_quantile_slices(df: DataFrame) -> DataFrame:
    """Add a ``slice`` id ordered by ``key`` and then the ``tie`` hash, with a few slices per task.

    Boundaries are quantiles of the key. A hot key that spans several slices is split by ``tie``.
    """
    num_slices = min(PIECES_PER_TASK * task_count(df.sparkSession), MAX_SLICES)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = df.select(_key_as_double().alias("key")).approxQuantile(
        "key", probabilities, 0.25 / num_slices
    )
    hot_keys = {
        boundary: count
        for boundary, count in Counter(boundaries).items()
        if count > 1 and (boundary == -inf or abs(boundary) < _MAX_EXACT_DOUBLE_INT)
    }
    subslice = F.lit(num_slices - 1)
    if hot_keys:
        num_subslices = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )[_key_as_double()]
        subslice = F.coalesce(
            F.floor((F.shiftright("tie", 32) / 2**32 + 0.5) * num_subslices), subslice
        )
    return with_slice(df, boundaries).withColumn(
        "slice", F.col("slice") * num_slices + subslice
    )


def _add_running_totals(df: DataFrame, copies: Column) -> DataFrame:
    """Add exclusive running totals to each slice's offsets, counting each row ``copies`` times."""
    slice_window = Window.partitionBy("task", "slice").orderBy("key", "tie")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    increments = {"size_before": F.col("size") * copies, "rows_before": copies}
    return df.withColumns(
        {
            name: F.col(name) + F.sum(value).over(running_window) - value
            for name, value in increments.items()
        }
    )


def _add_running_totals_for_duplicates(df: DataFrame) -> DataFrame:
    """Apply ``_add_running_totals`` to duplicate rows, which slice boundaries cannot separate.

    Duplicates are collapsed into counts, summed, and then expanded again across many tasks.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    copy_index = F.col("copy")
    counts_df = df.groupBy(*df.columns).agg(
        F.first(F.struct(*df.columns)).alias("one"), F.count("*").alias("copies")
    )
    target_batches = PIECES_PER_TASK * task_count(df.sparkSession)
    batch_size = F.least(F.ceil(copies / target_batches), F.lit(_COPIES_PER_BATCH))
    summed_df = _add_running_totals(counts_df.select("one.*", "copies"), copies)
    batches_df = summed_df.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, batch_size))
    )
    return (
        repartition_across_tasks(batches_df, F.col("rows_before") + first_copy)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + batch_size, copies) - 1)
            ),
        )
        .withColumn("size_before", F.col("size_before") + copy_index * F.col("size"))
        .withColumn("rows_before", F.col("rows_before") + copy_index)
        .select(*df.columns)
    )


def with_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with ``size_before`` and ``rows_before`` added, along with the total size.

    Rows are ordered by ``key`` and ``tie``. Slice totals are pre-aggregated map-side, and each
    slice's running totals start from the sum of the preceding slices. Adjacent slices are
    distributed evenly across tasks; a slice too large for one task has its duplicate rows
    aggregated first. The result doesn't depend on the slice boundaries.
    """
    sliced_df = assign_quantile_slices(df)
    slice_totals = sliced_df.groupBy("slice").agg(F.sum("size"), F.count("*")).collect()

    offsets, total_size, total_rows = [], 0, 0
    for slice_id, slice_size, row_count in sorted(slice_totals):
        offsets.append((slice_id, total_size, total_rows))
        total_size, total_rows = total_size + slice_size, total_rows + row_count
    schema = "slice long, size_before long, rows_before long"
    offsets_df = make_broadcast_table(df.sparkSession, schema, offsets)

    num_tasks = task_count(df.sparkSession)
    task_id = (F.col("size_before") / (total_size + 1) * num_tasks).cast("int")
    assigned_df = sliced_df.join(offsets_df, "slice").withColumn("task", task_id)
    skewed_slices = [
        slice_id
        for slice_id, _, row_count in slice_totals
        if row_count > total_rows / num_tasks + 1
    ]
    is_skewed = F.col("slice").isin(skewed_slices)
    summed_df = _add_running_totals(
        assigned_df.filter(~is_skewed).repartitionById(num_tasks, "task"), F.lit(1)
    )
    if skewed_slices:
        summed_df = summed_df.unionByName(
            _add_running_totals_for_duplicates(assigned_df.filter(is_skewed))
        )
    return summed_df.drop("task", "slice"), total_size
