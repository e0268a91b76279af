"""Test cross-polytope LSH and embedding deduplication against brute-force references."""

from collections import Counter
from itertools import combinations
from math import inf, nan

import numpy as np

from tests.llm.corpus import documents, min_ids_by_component
from tests.support import as_multiset
from tillwork.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from tillwork.llm.embedding_dedup import embedding_groups


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)) * 4, signs)


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(4000, 64)))
    codes, neighbor_codes = map(
        CrossPolytopeLSH().codes,
        (vectors, random_vectors_at_cosine(rng, vectors, 0.98)),
    )

    def collision_rate(left, right):
        return (
            ((left == right[:, :, :1]) | (right == left[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(codes, neighbor_codes) >= 0.999
    assert collision_rate(codes, np.roll(neighbor_codes, 1, axis=0)) <= 0.001
    assert np.array_equal(CrossPolytopeLSH().codes(vectors[7:8]), codes[7:8])


def reference_embedding_groups(rows):
    def to_unit_vector(vector, label):
        is_valid = label is not None and vector and None not in vector and any(vector)
        return (
            l2_normalize(np.array(vector, float))
            if is_valid and np.isfinite(vector).all()
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [to_unit_vector(*row[1:]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(
            [i for i, vec in enumerate(unit_vectors) if vec is not None], 2
        )
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    group_ids = min_ids_by_component(ids, edges)
    return [
        (ids[i], degrees[i], group_ids[i], ids[i] == group_ids[i])
        for i in range(len(rows))
    ]


def test_neighbor_counts_and_groups_match_brute_force(no_broadcast, separate_tasks):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(40, 48)))
    dense_cluster = random_vectors_at_cosine(
        rng, np.tile(centroids[0], (70, 1)), 0.9895
    )
    chain = [centroids[1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.985))
    near_threshold = [
        random_vectors_at_cosine(rng, centroids[2:20], cosine)
        for cosine in (0.9801, 0.9799)
    ]
    vectors = (
        np.vstack(
            [centroids, dense_cluster, chain, *near_threshold, 1e30 * centroids[30]]
        )
        .astype("f4")
        .tolist()
    )
    rows = [(vector, 1) for vector in vectors] + [
        (vectors[0], label) for label in (1, 1, 2, 2)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 0.0],
        [2.0],
        [3.0],
    ]
    rows += [(vectors[0], None), *((vector, 1) for vector in edge_cases)] * 2
    rows = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    rows += [rows[35], (None, vectors[36], 1)]

    df = documents(rows, "vec_id long, embedding array<float>, label int")
    assert as_multiset(
        embedding_groups(df, label_col="label", lane_rows=9)
    ) == as_multiset(reference_embedding_groups(rows))
