"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

_HASH_MULTIPLIERS = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def chunk_by_bytes(
    items: Iterable, chunk_bytes: int, size_fn: Callable = len
) -> Iterator[list]:
    """Yield consecutive chunks of ``items``, ending each once it reaches ``chunk_bytes``."""
    chunk, buffered_bytes = [], 0
    for item in items:
        chunk.append(item)
        buffered_bytes += size_fn(item) + 1
        if buffered_bytes >= chunk_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte buffer of newline-prefixed texts and the end offset of each text."""
    joined = b"\n".join([b"", *texts, b" " * 8])
    return np.frombuffer(joined, np.uint8), np.cumsum([len(text) + 1 for text in texts])


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def word_spans(data: np.ndarray, split_after: np.ndarray | bool = False):
    """Return the start and end offsets of each word in a ``concat_texts`` buffer.

    ``split_after`` marks additional split points within words.
    """
    space = is_space(data)
    starts = (space[:-1] > space[1:]) | split_after
    ends = (space[:-1] < space[1:]) | split_after
    return np.flatnonzero(starts) + 1, np.flatnonzero(ends) + 1


def _hash_blocks(
    data: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts]
    hashes &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    hashes += remaining_bytes.view(np.uint64) * _HASH_MULTIPLIERS[0]
    for multiplier in _HASH_MULTIPLIERS[1:]:
        hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its 8-byte blocks."""
    lengths = ends - starts
    hashes = _hash_blocks(data, starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_word_idx] - 1) // 8
    idx = np.repeat(long_word_idx, extra_blocks)
    offsets = 8 * (
        np.repeat(np.cumsum(extra_blocks), extra_blocks) - np.arange(len(idx))
    )
    np.add.at(
        hashes, idx, _hash_blocks(data, starts[idx] + offsets, lengths[idx] - offsets)
    )
    return hashes
