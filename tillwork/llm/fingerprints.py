"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a chunk boundary about once per block size, and each
chunk adds one character to a signature. An edit changes only the characters of the affected chunks,
so the edit distance between two signatures measures how much the texts differ.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwork.llm.batches import map_texts

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_SIGNATURE_LENGTH = 64

_BASE64_ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_BATCH = 1 << 20

# Repetitive text triggers constantly or never, so keep chunks within this factor of the block size.
_SPREAD = 4


def _find_trigger_points(text: bytes, block_size: int) -> tuple[list[int], list[int]]:
    """Return the rolling hash trigger offsets for ``block_size`` and for twice that size."""
    padded = bytes(WINDOW_BYTES) + text
    windows = np.ndarray(len(text), "<u8", padded, strides=1)
    fine, coarse = [], []
    for start in range(0, len(text), _BYTES_PER_BATCH):
        rolling_hashes = (
            windows[start : start + _BYTES_PER_BATCH] >> 8
        ) * _HASH_MULTIPLIER
        hits = np.flatnonzero(rolling_hashes < 2**64 // block_size)
        fine += (hits + start + 1).tolist()
        coarse += (
            hits[rolling_hashes[hits] < 2**63 // block_size] + start + 1
        ).tolist()
    return fine, coarse


def _build_signature(text: bytes, triggers: list[int], block_size: int) -> str:
    boundaries = [0]
    min_size = -(-block_size // _SPREAD)
    max_size = block_size * _SPREAD
    for end in (*triggers, len(text)):
        while end - boundaries[-1] > max_size:
            boundaries.append(boundaries[-1] + max_size)
        if end - boundaries[-1] >= min_size or boundaries[-1] < end == len(text):
            boundaries.append(end)
    return "".join(
        [
            _BASE64_ALPHABET[xxh3_64_intdigest(text[a:b]) % 64]
            for a, b in pairwise(boundaries)
        ]
    )


def piecewise_hash(text: bytes) -> str:
    """Return the fuzzy hash of ``text`` as ``block_size:fine_signature:coarse_signature``.

    The coarse signature uses twice the block size. Both signatures cover the whole text.
    """
    block_size = MIN_BLOCK_SIZE
    while block_size * MAX_SIGNATURE_LENGTH < len(text):
        block_size *= 2
    fine, coarse = _find_trigger_points(text, block_size)
    return f"{block_size}:{_build_signature(text, fine, block_size)}:{_build_signature(text, coarse, 2 * block_size)}"


def _piecewise_hashes(texts: Iterator[bytes]) -> pa.Array:
    return pa.array(map(piecewise_hash, texts), pa.string())


def fingerprint(text: Column) -> Column:
    """Return the ``piecewise_hash`` of the text's UTF-8 bytes. Null or empty text gives ``3::``.

    The hash depends only on the text, so identical texts and duplicate rows have the same
    fingerprint. It stays under 400 characters regardless of text length.
    """
    return map_texts(text, _piecewise_hashes, "string")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is one minus the normalized edit distance between signatures with the same block
    size. If both block sizes are shared, the higher score is used; if neither is, the score is 0.
    Unrelated texts score around 0.05.
    """

    def parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
        block_size, fine, coarse = (
            F.split_part(fingerprint, F.lit(":"), F.lit(n)) for n in (1, 2, 3)
        )
        return block_size.cast("long"), fine, coarse

    def score(sig_a: Column, sig_b: Column) -> Column:
        return 1 - F.levenshtein(sig_a, sig_b) / F.greatest(
            F.length(sig_a), F.length(sig_b), F.lit(1)
        )

    left_block_size, left_fine, left_coarse = parse_fingerprint(left)
    right_block_size, right_fine, right_coarse = parse_fingerprint(right)
    best_score = F.greatest(
        score(left_fine, right_fine), score(left_coarse, right_coarse)
    )
    return (
        F.when(left_block_size == right_block_size, best_score)
        .when(left_block_size * 2 == right_block_size, score(left_coarse, right_fine))
        .when(left_block_size == right_block_size * 2, score(left_fine, right_coarse))
        .when(left_block_size != right_block_size, 0.0)
    )
