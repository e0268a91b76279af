"""Embedding deduplication: cross-polytope LSH candidates verified by exact cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches
from tillwork.llm.buckets import (
    ROWS_PER_SALT,
    assign_tiles,
    iter_candidate_pairs,
    search_tiles,
)
from tillwork.llm.components import to_star_edges, with_component_min
from tillwork.llm.cross_polytope import CrossPolytopeLSH
from tillwork.llm.frames import filter_candidate_buckets, store

_VALUES_PER_BATCH = 2_000_000
_MATCH_SCHEMA = pa.schema(
    [("item", pa.int64()), ("parent", pa.int64()), ("links", pa.int64())]
)


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and matrix for each vector dimension, rescaled exactly to avoid overflow."""
    dims = pc.list_value_length(table["vector"])
    for dim in pc.unique(dims):
        group = table.filter(pc.equal(dims, dim))
        matrix = (
            pc.list_flatten(group["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(group), -1)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield group, np.ldexp(matrix, -exponents)


def _add_hash_codes(hashing: CrossPolytopeLSH, batches: Batches) -> Batches:
    for batch in batches:
        for group, matrix in _group_by_dimension(pa.table(batch)):
            codes = hashing.codes(matrix).ravel()
            offsets = np.arange(0, len(codes) + 1, hashing.tables * hashing.probes)
            code_lists = pa.ListArray.from_arrays(offsets, codes)
            yield from group.append_column("codes", code_lists).to_batches()


def _filter_first_collisions(
    codes: np.ndarray, table_idx: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Deduplicate pairs without a shuffle by dropping those that collide in an earlier bucket."""
    row_codes = codes[np.arange(len(codes)), table_idx]
    seen_reversed = (row_codes[left] == row_codes[right, :1]).any(axis=1) & (
        row_codes[right, 0] < row_codes[left, 0]
    )
    left = left[~seen_reversed]
    right = right[~seen_reversed]
    for earlier_idx in range(table_idx.max()):
        left_codes = codes[left, earlier_idx]
        right_codes = codes[right, earlier_idx]
        collided = (
            (left_codes == right_codes[:, :1]) | (right_codes == left_codes[:, :1])
        ).any(axis=1)
        is_new = ~collided | (table_idx[left] <= earlier_idx)
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_candidates(
    hashing: CrossPolytopeLSH, threshold: float, tiles: pa.Table
) -> pa.RecordBatch:
    """Return the match count and component parent of each vector with new matches in ``tiles``."""
    results = []
    for group, matrix in _group_by_dimension(tiles):
        item_ids, table_idx, copies = (
            group[name].to_numpy() for name in ("item", "table", "copies")
        )
        label = group["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        codes = (
            pc.list_flatten(group["codes"])
            .to_numpy()
            .reshape(len(group), hashing.tables, -1)
        )
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        unique_ids, item_idx = np.unique(item_ids, return_inverse=True)
        match_counts = np.zeros(len(unique_ids), np.int64)
        children = roots = item_idx[:0]
        for pairs in iter_candidate_pairs(
            group, _VALUES_PER_BATCH // matrix.shape[1] + 1
        ):
            left, right = _filter_first_collisions(codes, table_idx, *pairs)
            dot_products = np.einsum("ij,ij->i", matrix[left], matrix[right])
            similarities = dot_products / np.sqrt(
                squared_norms[left] * squared_norms[right]
            )
            is_match = (similarities >= threshold) & (label[left] == label[right])
            left, right = left[is_match], right[is_match]
            np.add.at(match_counts, item_idx[left], copies[right])
            np.add.at(match_counts, item_idx[right], copies[left])
            children, roots = to_star_edges(
                np.append(children, item_idx[left]), np.append(roots, item_idx[right])
            )
        parents = unique_ids.copy()
        parents[children] = unique_ids[roots]
        results.append(
            np.stack([unique_ids, parents, match_counts])[:, match_counts > 0]
        )
    return pa.record_batch(list(np.concatenate(results, axis=1)), _MATCH_SCHEMA)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def embedding_groups(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links`` (match count), ``component_id`` (smallest id in its
    component) and ``kept``.

    Two rows match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``threshold``. There are no false positives. The default LSH is tuned
    for thresholds of 0.98 and above, where it misses fewer than one pair in 10,000; lower
    thresholds need more tables or fewer hashes.

    A row never matches if its label is null or its vector is null, empty, zero or contains a null
    or non-finite value. Duplicate rows match each other and are all returned. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"A cosine threshold lies between -1 and 1, not at {threshold}"
        )
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    vector = F.col(vector_col)
    digest_cols = (
        F.xxhash64(F.lit(field), label, vector).alias(field)
        for field in ("high", "low")
    )
    keyed_df = vectors_df.select(
        F.col(id_col).alias("id"),
        F.when(
            label.isNotNull() & _is_finite_nonzero(vector), F.struct(*digest_cols)
        ).alias("content"),
        label.alias("label"),
        vector.alias("vector"),
    )
    distinct_df = (
        keyed_df.filter(F.col("content").isNotNull())
        .groupBy("content", "label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    schema = distinct_df.withColumn("codes", F.lit(None).cast("array<long>")).schema
    hashed_df = map_batches(distinct_df, partial(_add_hash_codes, hashing), schema)
    items_df = store(
        hashed_df.withColumn("item", F.monotonically_increasing_id()), "vectors"
    )

    # Shuffle only the bucket keys first, then join the vectors for buckets with a candidate pair.
    table_idx = F.floor(F.col("slot") / hashing.probes)
    entries_df = items_df.select(
        "item", "label", F.posexplode("codes").alias("slot", "code")
    ).select(
        F.xxhash64("label", table_idx, "code").alias("bucket"),
        "item",
        (F.col("slot") % hashing.probes == 0).alias("listed"),
        table_idx.alias("table"),
    )
    assignments_df = assign_tiles(filter_candidate_buckets(entries_df), lane_rows)
    tiles_df = assignments_df.join(items_df.drop("content", "first"), "item")
    verify = partial(_verify_candidates, hashing, threshold)
    matches_df = store(
        search_tiles(tiles_df, verify, "item long, parent long, links long"),
        "cosine-links",
    )

    counts_df = matches_df.groupBy("item").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    groups_df = (
        with_component_min(
            items_df, matches_df.filter(F.col("item") != F.col("parent")), "first"
        )
        .join(counts_df, "item", "left")
        .select("content", "first", n_links.alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    component_id = F.coalesce("first", "id")
    return keyed_df.join(store(groups_df, "vector-groups"), "content", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
