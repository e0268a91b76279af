"""Split a corpus into contiguous shards of approximately equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.frames import row_hash, utf8_bytes
from tillwork.llm.prefix_sums import with_prefix_sums
from tillwork.plans.scratch import checkpoint

MAX_SHARDS = 1_000_000


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    order_by: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's consecutive 0-based index in its shard.

    A row's size is its text's UTF-8 byte length (0 if null) plus one for a separator. Rows are
    ordered by the numeric column ``order_by``, the total bytes are split into equal ranges, and
    each row is assigned to the range containing its midpoint. A shard therefore deviates from the
    target size by less than the largest row, and may be empty if a row exceeds the target size.
    Duplicate texts remain separate rows and may be assigned to different shards.

    Null keys sort first and ties are broken by row hash, so duplicate rows get adjacent slots.
    Other columns pass through, but the three new columns overwrite any with the same names. Empty
    input produces empty output.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {num_shards}")
    keyed_df = docs_df.select(
        F.col(order_by).alias("key"),
        (F.length(utf8_bytes(text_col)).cast("long") + 1).alias("size"),
        F.struct("*").alias("row"),
    )
    summed_df, total_size = with_prefix_sums(
        keyed_df.withColumn("tie", row_hash("row"))
    )
    twice_midpoint = (2 * F.col("size_before") + F.col("size")).cast("decimal(20,0)")
    shard_id = F.call_function(
        "div", twice_midpoint * num_shards, F.lit(2 * max(total_size, 1))
    )
    assigned_df = summed_df.withColumn("shard", shard_id.cast("int"))
    offsets_df = checkpoint(
        assigned_df.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    output_row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("rows_before") - F.col("first_row"))
    )
    return (
        assigned_df.join(F.broadcast(offsets_df), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs_df: DataFrame,
    output_dir: str,
    num_shards: int,
    order_by: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the output of ``assign_shards`` to ``output_dir/shard=N`` and return the stored rows.

    The directory must not already exist. Multiple tasks can write to a shard, each producing a
    file sorted by slot.
    """
    assigned_df = assign_shards(docs_df, num_shards, order_by, text_col)
    sorted_df = assigned_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs_df.sparkSession.read.schema(assigned_df.schema).parquet(output_dir)
