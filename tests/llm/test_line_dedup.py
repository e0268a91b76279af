"""Test edit distance and line deduplication against brute-force references."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import as_multiset, make_df, get_executed_plan
from tillwork.llm import line_dedup
from tillwork.llm.edit_distance import to_fixed_width, within_edit_distance
from tillwork.llm.line_dedup import dedup_lines, drop_duplicate_lines


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(max_edits):
    rng = Random(max_edits)
    texts = ["".join(rng.choices("abé🎁"[: 2 + i % 3], k=i % 90)) for i in range(3000)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 3)))
        for text in texts
    ]
    results_df = make_df("a string, b string", pairs).select(
        within_edit_distance(
            to_fixed_width(F.col("a")), to_fixed_width(F.col("b")), max_edits
        ),
        F.levenshtein("a", "b") <= max_edits,
    )
    assert set(as_multiset(results_df)) == {(True, True), (False, False)}


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[x:], b[y:], max_edits - 1)
        for x, y in ((1, 1), (1, 0), (0, 1))
    )


def reference_dedup_lines(rows, max_edits: int):
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        removed_line_nos = []
        non_blank_count = 0
        for line_no, raw_line in enumerate((text or "").split("\n")):
            line = raw_line.strip(" \t\r\f\v")
            near_duplicates = (
                prev
                for prev in seen
                if min(len(prev), len(line)) >= 20
                and is_within_edit_distance(prev, line, max_edits)
            )
            if line and (line in seen or any(near_duplicates)):
                removed_line_nos.append(line_no)
            else:
                retained_lines.append(raw_line)
                non_blank_count += bool(line)
            seen.append(line)
        results[doc_id] = (
            doc_id,
            text and "\n".join(retained_lines),
            non_blank_count,
            len(removed_line_nos),
            removed_line_nos,
        )
    return sorted((results[doc_id] for doc_id, _ in rows), key=str)


@pytest.mark.parametrize("max_edits", [2, 3])
def test_removed_lines_match_brute_force(max_edits, no_broadcast):
    rng = Random(max_edits)
    originals = [random_text(rng, rng.randint(2, 12)) for _ in range(60)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 5))
        for line in originals
        for _ in range(3)
    ]
    lines += [f"Page {rng.randrange(10**5)} of the same long footer" for _ in range(90)]
    lines += [
        "",
        " ",
        "\t",
        "Yes.",
        "Yet.",
        " Yes.\r",
        "a" * 19,
        "a" * 20,
        "a" * 21,
    ] * 2
    lines += [
        long_line := random_text(rng, 8000),
        "x" + long_line[1:-1] + "y",
        f"abcd{long_line}",
    ]
    rng.shuffle(lines)
    rows = [(500 - i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]
    rows += [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        rows[4],
        (None, f"{originals[0]}\nonly here"),
    ]

    actual = dedup_lines(documents(rows), max_edits, lane_lines=8).collect()
    assert sorted(map(tuple, actual), key=str) == reference_dedup_lines(rows, max_edits)


def test_resplitting_templated_lines_preserves_all_matches(monkeypatch):
    split_calls = []
    original_split = line_dedup._split_again
    monkeypatch.setattr(
        line_dedup,
        "_split_again",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    rng = Random(9)
    lines = [f"Comment posted by {rng.getrandbits(28):07x}" for _ in range(100)]
    lines += [
        line[:9] + apply_random_edits(rng, line[9:], rng.randint(2, 4))
        for line in lines * 2
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    actual = dedup_lines(documents(rows), lane_lines=20).collect()
    assert sorted(map(tuple, actual), key=str) == reference_dedup_lines(rows, 2)
    assert len(split_calls) >= 2


def test_drops_emptied_rows_and_preserves_columns_without_python_udfs(monkeypatch):
    plans, original_store = [], line_dedup.store

    def record_plan_and_store(df, label):
        plans.append(get_executed_plan(df))
        return original_store(df, label)

    monkeypatch.setattr(line_dedup, "store", record_plan_and_store)
    line = "A line that is long enough to be near another"
    rows = [
        (1, line),
        (2, f"{line}!\n\n"),
        (3, f"new\n{line}\nnew"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_duplicate_lines(documents(rows))
    assert as_multiset(deduped_df) == as_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(1, line), (3, "new"), (4, None), (5, "")]
    )
    all_plans = "".join([*plans, get_executed_plan(deduped_df)])
    assert not [
        node
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if node in all_plans
    ]
