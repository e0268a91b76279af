"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    reference_components,
    documents,
    random_text,
    min_ids_by_component,
)
from tests.support import as_multiset, make_df
from tillwork.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    simhash,
    simhash_groups,
)


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints: list[int], max_distance: int):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a b c",
        "a b c d e",
        "É\xa0É\x1cx\vY z\fw",
        "ab cd " * 35_000,
    ],
    ids=len,
)
def test_fingerprints_match_reference(text):
    assert simhash(text.encode(), 4) == signed(reference_simhash(text))


@pytest.mark.parametrize(
    "distance, segments", [(4, None), (4, 3), (4, 7), (0, None), (7, None)]
)
def test_hamming_link_components_match_brute_force(distance, segments):
    rng, fingerprints = Random(distance), set()
    for cluster_id in range(250):
        center = rng.getrandbits(64)
        fingerprints.add(center)
        for _ in range(1 if cluster_id else 120):
            num_flips = (
                rng.randint(1, 4) if not cluster_id else distance + rng.randint(0, 1)
            )
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    fingerprints = sorted(fingerprints)
    indices = {signed(bits): i for i, bits in enumerate(fingerprints)}
    edges = hamming_links(
        make_df("item long", zip(indices)), distance, segments, lane_rows=8
    ).collect()
    actual = reference_components(
        len(fingerprints), [(indices[item], indices[parent]) for item, parent in edges]
    )
    assert actual == reference_components(
        len(fingerprints), find_close_pairs(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    texts = [random_text(rng, 600) for _ in range(6)]
    texts += [
        f"{text} {suffix}" for text in texts[:3] for suffix in ("one", "two more")
    ]
    texts += [texts[0].replace("a", "A")] * 20 + [
        None,
        "",
        " \n",
        random_text(rng, 20_000),
    ]
    docs = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    return [
        *docs,
        *docs[4:6],
        (None, texts[1]),
        (None, "alone"),
        (docs[5][0], "same id"),
    ]


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    return fingerprints, find_close_pairs(fingerprints, 4)


def test_groups_match_brute_force(rows, no_broadcast):
    fingerprints, pairs = expected_groups(rows)
    ids = [doc_id for doc_id, _ in rows]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    expected = zip(ids, map(signed, fingerprints), min_ids_by_component(ids, pairs))
    assert as_multiset(simhash_groups(documents(rows))) == as_multiset(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(rows):
    representatives = {}
    roots = reference_components(len(rows), expected_groups(rows)[1])
    for root, row in sorted(
        zip(roots, rows), key=lambda x: (x[1][0] is None, x[1][0] or 0)
    ):
        representatives.setdefault(root, row)
    assert as_multiset(drop_near_duplicates(documents(rows))) == as_multiset(
        (*r, *CONFLICTING_COLUMNS) for r in representatives.values()
    )
