"""Word vectors by random indexing (Kanerva, 2000; Sahlgren, 2005), pooled into document vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbors'
index vectors over the corpus, so words in similar contexts get similar vectors. Words are hashed
into a fixed number of buckets, so model size is independent of corpus size. A word vector is the
context vector concatenated with the index vector of the word's shape, such as ``Aa,`` or ``A!!``.
"""

from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches, values
from tillwork.llm.words import (
    between,
    concat_texts,
    chunk_by_bytes,
    word_hashes,
    word_spans,
)

WORD_ROWS = 1 << 16
SHAPE_ROWS = 1 << 12
DIMENSIONS = 32
NON_ZEROS = 4
FEATURES = 4 * DIMENSIONS + 4

# Features of short texts are noisy, so they are smoothed with a prior worth this many words.
PRIOR_WORDS = 5

_BYTES_AT_ONCE = 256 * 1024
_WORDS_AT_ONCE = 100_000


def _word_shapes(data: np.ndarray) -> np.ndarray:
    """Collapse each run of uppercase letters, digits or other letters to ``A``, ``0`` or ``a``."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last in ("AZ", "09", "az"):
        char_classes[between(char_classes, first, last)] = ord(first)
    char_classes[128:] = ord("a")
    shapes = np.frombuffer(data.tobytes().translate(char_classes.tobytes()), np.uint8)
    is_alnum = (shapes == ord("A")) | (shapes == ord("0")) | (shapes == ord("a"))
    return shapes[np.flatnonzero(~is_alnum | (shapes != np.roll(shapes, 1)))]


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, word hash buckets and each text's end offset in words."""
    data, text_ends = concat_texts(texts)
    starts, ends = word_spans(data)
    word_ids = word_hashes(data, starts, ends).view(np.int64) & (WORD_ROWS - 1)
    return data, word_ids, np.searchsorted(starts, text_ends)


@cache
def _index_vectors() -> np.ndarray:
    """Return each index vector's non-zero entries, encoded as ``2 * dimension + is_negative``."""
    shape = (NON_ZEROS, WORD_ROWS)
    return np.random.default_rng(0).integers(2 * DIMENSIONS, size=shape, dtype=np.uint8)


@cache
def _shape_vectors() -> np.ndarray:
    vectors = np.zeros((SHAPE_ROWS, DIMENSIONS), np.float32)
    for entries in _index_vectors()[:, :SHAPE_ROWS]:
        vectors[np.arange(SHAPE_ROWS), entries // 2] += np.where(entries % 2, -1, 1)
    return vectors / np.float32(NON_ZEROS**0.5)


def _sum_contexts(batches: Batches) -> Batches:
    """Compute partial context vector sums for one partition.

    Left neighbors are rotated by one dimension to distinguish them from right neighbors.
    """
    counts = np.zeros(WORD_ROWS * DIMENSIONS * 2, np.int64)
    right_index = _index_vectors()
    left_index = (_index_vectors() + 2) % (2 * DIMENSIONS)
    texts = (text for batch in batches for text in values(batch["text"]))
    for chunk in chunk_by_bytes(texts, _BYTES_AT_ONCE):
        _, word_ids, text_ends = _tokenize(chunk)
        has_prev = np.ones(len(word_ids) + 1, bool)
        has_prev[0] = has_prev[text_ends] = False
        left = word_ids[np.flatnonzero(has_prev) - 1]
        right = word_ids[np.flatnonzero(has_prev)]
        for word, neighbor, index in (
            (left, right, right_index),
            (right, left, left_index),
        ):
            flat_indices = (
                index.take(neighbor, axis=1).T + (word * 2 * DIMENSIONS)[:, None]
            )
            np.add.at(counts, flat_indices.ravel(), 1)
    sums = (counts[::2] - counts[1::2]).reshape(WORD_ROWS, DIMENSIONS)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    offsets = np.arange(len(nonzero_rows) + 1) * DIMENSIONS
    vectors = pa.ListArray.from_arrays(offsets, sums[nonzero_rows].reshape(-1))
    yield pa.record_batch([nonzero_rows, vectors], ["row", "sums"])


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Compute an L2-normalized context vector per word bucket from the binary ``text`` column.

    Unseen buckets get a zero vector. Integer sums keep the result independent of partitioning.
    """
    partial_sums = map_batches(
        texts.select("text"), _sum_contexts, "row long, sums array<long>"
    )
    sums = (F.sum(F.col("sums")[dim]).alias(f"sum_{dim}") for dim in range(DIMENSIONS))
    rows, *columns = (
        col.to_numpy() for col in partial_sums.groupBy("row").agg(*sums).toArrow()
    )
    vectors = np.zeros((WORD_ROWS, DIMENSIONS))
    vectors[rows] = np.stack(columns, axis=1)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def _pool_words(
    word_ids: np.ndarray, shape_ids: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    moments = np.zeros((3, 2, DIMENSIONS))
    for start in range(0, len(word_ids), _WORDS_AT_ONCE):
        span = slice(start, start + _WORDS_AT_ONCE + 1)
        for i, (table, ids) in enumerate(
            ((contexts, word_ids), (_shape_vectors(), shape_ids))
        ):
            vectors = table.take(ids[span], axis=0)
            chunk_vectors = vectors[:_WORDS_AT_ONCE]
            moments[0, i] += np.einsum("ij->j", chunk_vectors)
            moments[1, i] += np.einsum("ij,ij->j", chunk_vectors, chunk_vectors)
            moments[2, i] += np.einsum("ij,ij->j", vectors[:-1], vectors[1:])
    count = max(len(word_ids), 1)
    mean, mean_square, adjacent_product = moments / count
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    repeat_rate = np.count_nonzero(word_ids[:-1] == word_ids[1:]) / count
    return np.concatenate(
        [*mean, *std, adjacent_product.sum(axis=1), [repeat_rate, len(word_ids)]]
    )


def pool_features(texts: Iterable[bytes], contexts: np.ndarray) -> np.ndarray:
    """Return a vector of length ``FEATURES`` for each text, all zeros if it has no words.

    The features are the mean and standard deviation of the word vectors, the context and shape
    similarity of adjacent words, the fraction of adjacent words in the same hash bucket, and the
    word count.
    """
    features = []
    for chunk in chunk_by_bytes(texts, _BYTES_AT_ONCE):
        data, word_ids, text_ends = _tokenize(chunk)
        shapes = _word_shapes(data)
        shape_ids = word_hashes(shapes, *word_spans(shapes)).view(np.int64) & (
            SHAPE_ROWS - 1
        )
        for start, end in pairwise([0, *text_ends]):
            features.append(
                _pool_words(word_ids[start:end], shape_ids[start:end], contexts)
            )
    return np.array(features, np.float32).reshape(-1, FEATURES)


def shrink_features(features: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Shrink ``pool_features`` output towards ``prior`` and drop the word count.

    Shorter texts are shrunk more strongly.
    """
    word_counts = features[:, -1:]
    return (prior + (features - prior) * word_counts / (word_counts + PRIOR_WORDS))[
        :, :-1
    ]
