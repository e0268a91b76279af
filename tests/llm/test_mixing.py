"""Test source mixing: capped targets, min-cost max-flow allocation and sampled word counts."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import as_multiset
from tillwork.llm.mixing import SourceMixer
from tillwork.llm.quota_flow import compute_capped_targets, allocate_quotas


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0, "x": 5}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        None: 0,
        "x": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets(sizes, {"a": -1}, 10, 3)


@pytest.mark.parametrize("seed", range(15))
def test_allocation_is_min_cost_max_flow(seed):
    rng = Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.choice([2, 4]) for pattern in patterns}
    quotas = {source: rng.randint(0, 6) for source in "abc"}
    edges = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        cost = sum(
            2 * word // sizes[p] + 1 for p in sizes for word in range(outflow[p])
        )
        return sum(amounts), -cost

    flow = allocate_quotas(sizes, quotas, max_repeats=2, steps=2)
    amounts = [flow[pattern][source] for pattern, source in edges]
    assert min(amounts) >= 0
    assert score_flow(amounts) == max(
        map(score_flow, product(*(range(quotas[s] + 1) for _, s in edges)))
    )


def count_sampled_words(allocations) -> Counter:
    word_counts = Counter()
    for row in allocations:
        assert len(row.taken_for) <= 3 and set(row.taken_for) <= set(row.sources)
        for source in row.taken_for:
            word_counts[source] += row.size
    return word_counts


def test_sampled_word_counts_approximate_source_targets(no_broadcast):
    rng = Random(5)
    schema = "doc_id long, text string, source string"
    sources = ["hot"] * 300 + ["Zed", "é", "", None] * 60 + ["tiny"]
    rows = [
        (i, "w\tx " * rng.randint(1, 30), source) for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, "hot"),
        (901, " ", "blank"),
        (902, "w " * 9000, "hot"),
        (None, "w", "é"),
    ]
    rows += rows[:3]
    mixer = SourceMixer(documents(rows, schema), block_docs=40)
    assert list(mixer.source_sizes) == ["", "Zed", "blank", "hot", "tiny", "é", None]
    targets = mixer.targets(
        {"": 1, "Zed": 2, "blank": 1, "hot": 9, "tiny": 5, "é": 0.2, None: 1}
    )
    assert sum(targets.values()) == pytest.approx(
        sum(len((row[1] or "").split()) for row in rows)
    )

    allocations = mixer.ledger(targets).collect()
    word_counts = count_sampled_words(allocations)
    assert len(allocations) == len(rows)
    assert {source: word_counts[source] for source in targets} == pytest.approx(
        targets, abs=30
    )

    copy_counts = {row.doc_id: len(row.taken_for) for row in allocations}
    reordered_mixer = SourceMixer(
        documents(rows[::-1], schema).coalesce(1), block_docs=40
    )
    expected = (
        (*row, *CONFLICTING_COLUMNS) for row in rows for _ in range(copy_counts[row[0]])
    )
    assert as_multiset(reordered_mixer.documents(targets)) == as_multiset(expected)


def test_allocates_multi_source_documents_to_minimize_repeats():
    patterns = (
        [["big"]] * 200 + [["small"]] * 20 + [["small", "big", "big"]] * 80 + [[], None]
    )
    rows = [(i, "w " * 10, sources) for i, sources in enumerate(patterns)]
    mixer = SourceMixer(
        documents(rows, "doc_id long, text string, source array<string>"), seed=1
    )
    assert mixer.source_sizes == {"big": 2800, "small": 1000, None: 10}
    allocations = mixer.ledger({"big": 2100, "small": 900}).collect()
    assert count_sampled_words(allocations) == {"big": 2100, "small": 900}
    assert max(len(row.taken_for) for row in allocations) == 1
