"""A blocked Bloom filter stored as a DataFrame so that it can scale beyond a single machine.

Each key sets one bit in each of the eight words of one 512-bit block (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It is built with a ``bit_or`` aggregation.
Blocks are packed into 64 KiB pages, one per row, to minimize broadcast overhead.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.plans.joins import broadcast_limit
from tillwork.plans.scratch import checkpoint

# About 14 bits per key, giving a false positive rate of 0.2%.
KEYS_PER_BLOCK = 36
BLOCKS_PER_PAGE = 1024

_WORDS = [f"word_{i}" for i in range(8)]
_PAGE_BYTES = BLOCKS_PER_PAGE * len(_WORDS) * 8


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _page_index() -> Column:
    return F.floor(F.col("block") / BLOCKS_PER_PAGE)


def _bits(key: str) -> list[Column]:
    """Return the key's bit position in each word, using six bits of a second hash per word."""
    key_hash = F.xxhash64(key, F.lit("bits"))
    return [F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized by row count."""
    keys = checkpoint(df.select(key))
    block_count = keys.count() // KEYS_PER_BLOCK + 1
    has_key = F.col(key).isNotNull().cast("long")
    word_aggs = [
        F.bit_or(F.call_function("shiftleft", has_key, bit.cast("int"))).alias(word)
        for word, bit in zip(_WORDS, _bits(key))
    ]
    all_blocks = df.sparkSession.range(block_count).toDF("block")
    sorted_blocks = F.array_sort(
        F.collect_list(F.struct("block", F.array(*_WORDS).alias("words")))
    )
    return (
        keys.withColumn("block", _block_index(key, block_count))
        .unionByName(all_blocks, allowMissingColumns=True)
        .groupBy("block")
        .agg(*word_aggs)
        .groupBy(_page_index().alias("page"))
        .agg(F.flatten(sorted_blocks["words"]).alias("words"))
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def apply_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Keep rows whose non-null ``key`` may be in the filter, including a few false positives.

    ``df`` is never shuffled. A filter that exceeds the broadcast limit is probed in chunks, with
    one scan of ``df`` per chunk.
    """
    (block_count,) = bloom_filter.select("block_count").first()
    probe_df = df.filter(F.col(key).isNotNull()).withColumn(
        "block", _block_index(key, block_count)
    )
    word_offset = (F.col("block") % BLOCKS_PER_PAGE * len(_WORDS)).cast("int")
    bit_checks = [
        F.bit_get(F.get("words", word_offset + i), bit.cast("int")) == 1
        for i, bit in enumerate(_bits(key))
    ]
    pages_per_chunk = max(broadcast_limit(df.sparkSession) // _PAGE_BYTES, 1)
    chunks = (
        bloom_filter.filter(
            F.col("page").between(start_page, start_page + pages_per_chunk - 1)
        )
        for start_page in range(0, ceil(block_count / BLOCKS_PER_PAGE), pages_per_chunk)
    )
    matched_dfs = [
        probe_df.withColumn("page", _page_index())
        .join(F.broadcast(chunk), "page")
        .filter(reduce(and_, bit_checks))
        .select(*df.columns)
        for chunk in chunks
    ]
    return reduce(
        DataFrame.union, [*map(checkpoint, matched_dfs[:-1]), matched_dfs[-1]]
    )
