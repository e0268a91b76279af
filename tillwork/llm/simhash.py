"""Detect near-duplicate documents with SimHash, using multi-index hashing for exact search.

Fingerprints are split into segments. Two fingerprints within a small Hamming distance must be very
close in at least one segment, so they are found by enumerating small Hamming balls around each
segment (Norouzi, Punjani and Fleet, 2012). The radius is split between the index and the probes.
This makes it practical to use two 32-bit segments, whose buckets stay small even with billions of
fingerprints.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwork.llm.batches import Batches, map_batches, values
from tillwork.llm.buckets import (
    ROWS_PER_SALT,
    assign_tiles,
    iter_candidate_pairs,
    search_tiles,
    with_skewed_bucket_sizes,
)
from tillwork.llm.components import EDGE_SCHEMA, to_star_edges, with_component_min
from tillwork.llm.frames import document_key, row_hash, store, utf8_bytes
from tillwork.plans.skew import repartition_across_tasks

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535
_PAIRS_PER_BATCH = 250_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed fingerprint by strict bitwise majority vote over XXH64 shingle hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a
    text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [simhash(text, shingle_words) for text in values(batch["text"])]
        yield batch.select(["doc"]).append_column(
            "item", pa.array(fingerprints, pa.int64())
        )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _hamming_ball_entries(
    fingerprints_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Expand each fingerprint into bucket entries for the Hamming ball around each segment.

    The sum of (radius + 1) over the segments is ``max_distance`` + 1, so a matching pair is within
    the radius in at least one segment. Index entries (``listed``) cover half the radius, rounded
    down, and probes cover the remainder. A pair only needs to be found in one direction, so probes
    that don't clear a bit are dropped.
    """
    flip_literals = []
    for segment in range(min(num_segments, max_distance + 1)):
        radius = (max_distance - segment) // num_segments
        bits = [
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_segments // FINGERPRINT_BITS == segment
        ]
        for num_flips in range((radius + 1) // 2 + 1):
            flip_literals += [
                f"({_to_signed(sum(bits))}L, {_to_signed(sum(flipped_bits))}L, {num_flips <= radius // 2})"
                for flipped_bits in combinations(bits, num_flips)
            ]
    entries_df = fingerprints_df.selectExpr(
        "item", f"inline(array({', '.join(flip_literals)})) AS (mask, flip, listed)"
    )
    entries_df = entries_df.filter(
        F.col("listed") | (F.col("item").bitwiseAND(F.col("flip")) != 0)
    )
    neighbour = F.col("item").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask"))
    return entries_df.select(
        F.xxhash64("mask", neighbour).alias("bucket"), "item", "listed"
    )


def _link_close_pairs(max_distance: int, tiles: pa.Table) -> pa.RecordBatch:
    fingerprints = tiles["item"].to_numpy()
    items = parents = fingerprints[:0]
    for left, right in iter_candidate_pairs(tiles, _PAIRS_PER_BATCH):
        left = fingerprints[left]
        right = fingerprints[right]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        items, parents = to_star_edges(
            np.append(items, left[is_match]), np.append(parents, right[is_match])
        )
    return pa.record_batch([items, parents], ["item", "parent"])


def hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return edges that connect near duplicates among the distinct fingerprints in ``item``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    By default, use the fewest segments that keep each Hamming ball's radius within one bit.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    entries_df = _hamming_ball_entries(
        repartition_across_tasks(fingerprints_df, "item"),
        max_distance,
        num_segments or max_distance // 3 + 1,
    )
    tiles = assign_tiles(with_skewed_bucket_sizes(entries_df, lane_rows), lane_rows)
    return search_tiles(tiles, partial(_link_close_pairs, max_distance), EDGE_SCHEMA)


def _cluster_documents(
    docs_df: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
):
    """Return the document fingerprints and the smallest document key in each one's cluster."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("doc"), utf8_bytes(text_col).alias("text")
    )
    schema = texts_df.select("doc", F.lit(None).cast("long").alias("item")).schema
    fingerprints_df = store(
        map_batches(texts_df, partial(_compute_fingerprints, shingle_words), schema),
        "simhashes",
    )
    distinct_df = store(
        fingerprints_df.groupBy("item").agg(F.min("doc").alias("first")),
        "distinct-simhashes",
    )
    edges_df = hamming_links(distinct_df.select("item"), max_distance)
    return fingerprints_df, store(
        with_component_min(distinct_df, edges_df, "first"), "simhash-groups"
    )


def simhash_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved. Rows with null ids are clustered too, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints_df, clusters_df = _cluster_documents(
        docs_df, id_col, text_col, shingle_words, max_distance
    )
    return fingerprints_df.join(clusters_df, "item").select(
        F.col("doc.id").alias(id_col),
        F.col("item").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` cluster, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    _, clusters_df = _cluster_documents(
        docs_df, id_col, text_col, shingle_words, max_distance
    )
    keyed_df = docs_df.select(
        document_key(id_col, text_col).alias("first"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("first").orderBy(row_hash("row"))
    deduped_df = keyed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter(F.col("repeat") == 1)
    return deduped_df.join(
        clusters_df.select("first").distinct(), "first", "left_semi"
    ).select("row.*")
