"""Test connected components and bucket tiling against brute-force references."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import reference_components
from tests.support import as_multiset, make_df
from tillwork.llm.batches import rebatch_by_key
from tillwork.llm.buckets import (
    assign_tiles,
    iter_candidate_pairs,
    with_skewed_bucket_sizes,
)
from tillwork.llm.components import connected_components, to_star_edges


def test_star_edges_preserve_connectivity():
    edges = np.random.default_rng(0).integers(300, size=(260, 2))
    roots = reference_components(300, edges.tolist())
    assert dict(zip(*to_star_edges(*edges.T))) == {
        n: root for n, root in enumerate(roots) if n != root
    }


def test_connects_long_chains_and_large_stars_across_partitions(
    separate_tasks, no_broadcast
):
    chain = Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((400, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
    ]
    roots = reference_components(502, edges)
    actual_df = connected_components(make_df("item long, parent long", edges))
    assert as_multiset(actual_df) == as_multiset(
        (node, roots[node]) for node in {n for edge in edges for n in edge}
    )


def test_rebatch_by_key_does_not_split_groups():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    tables = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 2)]
    assert tables == [[1, 1, 2], [3, 3, 3, 3, 3], [4]]


def test_skewed_bucket_yields_each_pair_once_with_bounded_tile_size():
    entries = [(1, item, item % 3 > 0) for item in range(90)]
    entries += [
        (2, 100, True),
        (2, 101, False),
        (3, 102, False),
        (3, 103, False),
        (4, 104, True),
    ]
    sized_df = with_skewed_bucket_sizes(
        make_df("bucket long, item long, listed boolean", entries), 10
    )
    tiles = assign_tiles(sized_df, lane_rows=10).orderBy("tile", "side").toArrow()
    items = tiles["item"].to_numpy()
    candidate_pairs = [
        sorted(p)
        for left, right in iter_candidate_pairs(tiles, 50)
        for p in zip(items[left], items[right])
    ]
    assert as_multiset(candidate_pairs) == as_multiset(
        (left[1], right[1])
        for left, right in combinations(entries, 2)
        if left[0] == right[0] and (left[2] or right[2])
    )
    assert max(Counter(tiles["tile"].to_pylist()).values()) < 40
