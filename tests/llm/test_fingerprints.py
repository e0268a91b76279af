"""Test piecewise hashing against a byte-by-byte reference, and fingerprint similarity scores."""

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, random_text
from tests.support import apply_column_function
from tillwork.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def reference_signature(text: bytes, block_size: int) -> str:
    signature, window, start = "", 0, 0
    for end, byte in enumerate(text, 1):
        window = window >> 8 | byte << 48
        triggered = window * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size
        if (
            triggered
            and 4 * (end - start) >= block_size
            or end - start == 4 * block_size
            or end == len(text)
        ):
            signature += BASE64_ALPHABET[xxh3_64_intdigest(text[start:end]) % 64]
            start = end
    return signature


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a",
        "\x00" * 3000,
        "ha " * 999,
        *(random_text(Random(n), n) for n in (5, 300, 180_000)),
    ],
    ids=len,
)
def test_signatures_match_reference_rolling_hash(text):
    block_size, *signatures = piecewise_hash(text.encode()).split(":")
    assert signatures == [
        reference_signature(text.encode(), int(block_size) * factor)
        for factor in (1, 2)
    ]
    assert len(piecewise_hash(text.encode())) < 400


def test_null_and_empty_texts_share_a_fingerprint():
    non_empty_hash = piecewise_hash("é".encode())
    assert apply_column_function(fingerprint, [None, "", "é", "é"]) == [
        "3::",
        "3::",
        non_empty_hash,
        non_empty_hash,
    ]
    assert documents([]).select(fingerprint(F.col("text"))).collect() == []


def test_similarity_reflects_content_overlap():
    rng = Random(6)
    text = random_text(rng, 1000)[:5000]
    unrelated = random_text(rng, 9000)
    cases = {
        "equal": (text, text, 1, 1),
        "both empty": (None, "", 1, 1),
        "one empty": ("", "some words", 0, 0),
        "shifted": (text, "A new start. " + text, 0.9, 0.999),
        "last byte": (text, text[:-1] + "#", 0.9, 0.999),
        "last third": (text, text[:3333] + unrelated[:1667], 0.5, 0.8),
        "next block size": (text, text + unrelated[:2000], 0.55, 0.85),
        "unrelated": (text, unrelated[:5000], 0, 0.2),
        "sizes too far apart": (text, text + unrelated, 0, 0),
    }
    pairs_df = documents(
        [(name, *case[:2]) for name, case in cases.items()],
        "name string, a string, b string",
    )
    left = fingerprint(F.col("a"))
    right = fingerprint(F.col("b"))
    scores_df = pairs_df.select(
        "name", fingerprint_similarity(left, right), fingerprint_similarity(right, left)
    )
    for name, score, reverse_score in scores_df.collect():
        assert cases[name][2] <= score == reverse_score <= cases[name][3], name
