"""Test tokenization and cut selection against references, and the packing round trip."""

from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text
from tests.support import as_multiset
from tillwork.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_min_cost_cuts,
    assign_runs,
    pack_documents,
)
from tillwork.llm.recipe import TOKENIZER_FILE
from tillwork.llm.tokenizing import TOKEN_DTYPE, SentenceTokenizer, tokenizer_path

TEXT_FRAGMENTS = [
    *"aJsT1.,.'!? \n\t\r\v\x00\x1c\x85",
    "É",
    "ΟΣ",
    "İ",
    "\u030c",
    "\u0308",
    "\u2003",
    "'LL",
]
TEXT_FRAGMENTS += [
    "\N{NO-BREAK SPACE}",
    "🎁",
    "한",
    "\u1161",
    "incomprehensibilities",
    " the ",
    "中",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "file_name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(file_name, by_word):
    tokenizer_json = Path(tokenizer_path(file_name)).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    tokenizer = SentenceTokenizer(tokenizer_json, 300)
    assert tokenizer.goes_by_word == by_word
    rng = Random(0)
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(150)]
        for _ in range(12)
    ]
    for texts in [
        *batches,
        [""],
        ["a <|endoftext|>, b", "<|ENDOFTEXT|>"],
        ["x" * 5000 + " y"],
    ]:
        ids, text_ends, _ = tokenizer.encode([text.encode() for text in texts])
        actual = [part.tolist() for part in np.split(ids, text_ends[:-1])]
        assert actual == [reference_token_ids(reference, text) for text in texts]


def test_sentences_end_at_terminal_punctuation_and_newlines():
    tokenizer = SentenceTokenizer(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text("utf-8")
    )
    *_, sentence_ends = tokenizer.encode([b"One two. Three a.b\nfour! Five"])
    assert sorted(set(sentence_ends)) == [3, 7, 9, 10]


@pytest.mark.parametrize("seed", range(20))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng, window = Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 8) for _ in range(11))]).tolist()
    penalties = {pos: rng.choice([0, 3, 20]) for pos in positions}

    def compute_cost(cuts):
        fits = all(end - start <= window for start, end in pairwise(cuts))
        return (
            sum(window - (b - a) + penalties[b] for a, b in pairwise(cuts))
            if fits
            else np.inf
        )

    interior_cuts = (
        cuts for count in range(11) for cuts in combinations(positions[1:-1], count)
    )
    min_cost = min(compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cuts)
    assert (
        compute_cost(find_min_cost_cuts(positions, list(penalties.values()), window))
        == min_cost
    )


def test_packing_round_trips_all_documents_in_order():
    rng = Random(2)
    path = tokenizer_path(TOKENIZER_FILE)
    config = PackingConfig(256, 2, 4, 32)
    rows = [(3 * i - 40, random_text(rng, rng.randint(1, 200))) for i in range(120)]
    rows += [
        (1000, None),
        (1001, ""),
        (1002, "no stop " * 9000),
        (None, "unnamed"),
        rows[7],
    ]
    packed_df = pack_documents(documents(rows), path, config, run_bytes=25_000)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    reconstructed, sequences = [], defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.length) == (len(reconstructed[-1][2]), len(ids))
        assert piece.offset == len(sequences[piece.sequence_id])
        reconstructed[-1][2].extend(ids)
        sequences[piece.sequence_id].extend(ids)
    tokenizer = Tokenizer.from_file(path)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), 2])
        for doc_id, text in sorted_rows
    ]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in expected]
    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 256 and np.mean(lengths) > 0.9 * 256

    repacked_df = pack_documents(
        documents(rows[::-1]).coalesce(1), path, config, run_bytes=25_000
    )
    assert as_multiset(repacked_df.drop("ids")) == as_multiset(
        piece[:-1] for piece in pieces
    )
    for row in assemble_sequences(packed_df, 256, pad_id=7).collect():
        ids = sequences[row.sequence_id]
        padding = 0 if len(ids).bit_count() == 1 else 256 - len(ids)
        assert np.frombuffer(row.ids, TOKEN_DTYPE).tolist() == ids + [7] * padding


def test_skewed_key_is_split_across_runs(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1500 WHEN 1 THEN NULL ELSE id END AS key"
    texts_df = spark.range(3000).selectExpr(
        key_expr, "id", "binary('same text') AS text"
    )
    runs_df = assign_runs(texts_df, run_bytes=1000)
    run_sizes = as_multiset(runs_df.select("run"))
    assert run_sizes.total() == 3000 and max(run_sizes.values()) < 250
    keys = [row.key or 0 for row in runs_df.orderBy("run", "key").collect()]
    assert keys == sorted(keys)


def test_heavily_duplicated_rows_are_preserved_and_split_across_runs():
    rows = [(i, f"Text {i}.") for i in range(600)] + [(300, "Once more.")] * 301
    rows += [(None, None)] * 1500
    packed_df = pack_documents(
        documents(rows), tokenizer_path(TOKENIZER_FILE), run_bytes=300
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in pieces] == [None] * 1500 + sorted(
        [*range(600), *[300] * 301]
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(rows)
    doc_run_counts = as_multiset(
        (piece.doc_id, piece.sequence_id >> 32) for piece in pieces
    )
    assert max(doc_run_counts.values()) <= 400
    assert max(count for (doc_id, _), count in doc_run_counts.items() if doc_id) <= 40


@pytest.mark.parametrize(
    "key_type, keys",
    [
        ("double", [None, -np.inf, -0.0, 0.0, 1.5, np.inf, np.nan]),
        ("long", [-(2**63), 0, 2**63 - 3, 2**63 - 2, 2**63 - 1]),
    ],
)
def test_extreme_sort_keys_preserve_all_documents(key_type, keys):
    rows = [(i, "Some words. " * 5, keys[i % len(keys)]) for i in range(70)]
    docs = documents(rows, f"doc_id long, text string, rank {key_type}")
    packed_df = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), order_by="rank", run_bytes=200
    )
    pieces = packed_df.collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(70))
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 70


def test_duplicates_can_be_packed_into_separate_sequences():
    rng = Random(5)
    path = tokenizer_path(TOKENIZER_FILE)
    rows = [(i or None, random_text(rng, 30)) for i in range(60)]
    upsampled_rows = [*rows, *rows[::2], *rows[::4]]
    packed_df = pack_documents(
        documents(upsampled_rows), path, PackingConfig(256), repeats_apart=True
    )
    first_pieces = (
        packed_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert [piece.doc_id for piece in first_pieces] == [
        doc_id for doc_id, _ in upsampled_rows
    ]
    assert len({(piece.sequence_id, piece.doc_id) for piece in first_pieces}) == len(
        upsampled_rows
    )
