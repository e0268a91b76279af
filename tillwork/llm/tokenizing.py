"""Text tokenization with sentence boundary offsets."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwork.llm.words import (
    between,
    concat_texts,
    chunk_by_bytes,
    is_space,
    word_hashes,
    word_spans,
)

TOKEN_DTYPE = np.dtype("<u4")

# Each cached word uses about 35 bytes.
MAX_CACHED_WORDS = 2_500_000

_UNCACHED_BYTES_PER_BATCH = 2048
_SAMPLE_TEXT = (
    "It's 12 O'Clock.\nTwo  words,\tthen (MORE)... Stop., go.\r\n Été, 3.5 x.y".encode()
)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / file_name)


def _find_sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of newlines and of whitespace following ``.``, ``!`` or ``?``."""
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    return (
        np.flatnonzero(
            is_terminator[:-1] & is_space(data[1:]) | (data[1:] == ord("\n"))
        )
        + 1
    )


class SentenceTokenizer:
    """A ``tokenizers`` wrapper that also returns text, line and sentence boundaries.

    Some models ignore case and whitespace and split punctuation from words. For these, a text's
    token IDs are the concatenated IDs of its words, so each distinct word is encoded once and
    cached by hash, which is much faster. Other models fall back to encoding full texts.
    """

    def __init__(self, definition: str, max_cached_words: int = MAX_CACHED_WORDS):
        self._model = Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = [
            token["content"].encode()
            for token in json.loads(definition)["added_tokens"]
        ]
        self._max_known_words = max_cached_words
        self._known_hashes = np.zeros(0, np.uint64)
        self._known_rows = np.zeros(0, np.int32)
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        sample, sample_end = concat_texts([_SAMPLE_TEXT])
        by_word = self._by_word(sample, sample_end)
        by_text = self._whole([_SAMPLE_TEXT], sample_end)
        self.goes_by_word = np.array_equal(by_word[0], by_text[0])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode UTF-8 texts to concatenated IDs, with token offsets of text and sentence ends."""
        data, text_ends = concat_texts(texts)
        boundaries = np.concatenate([text_ends, _find_sentence_ends(data)])
        # Added tokens are matched verbatim, before the model normalizes or splits the text.
        lowercased = data.tobytes().lower()
        if self.goes_by_word and not any(
            token.lower() in lowercased for token in self._added
        ):
            ids, token_offsets = self._by_word(data, boundaries)
        else:
            ids, token_offsets = self._whole(texts, boundaries)
        return ids, token_offsets[: len(texts)], token_offsets[len(texts) :]

    def _run(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs for ``text`` and the starting byte offset of each token."""
        encoding = self._model.encode(text.decode(), add_special_tokens=False)
        char_starts = np.flatnonzero(
            np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
        )
        starts = char_starts[
            np.array([start for start, _ in encoding.offsets], np.int64)
        ]
        return np.array(encoding.ids, np.uint32), np.minimum(starts, len(text) - 1)

    def _whole(
        self, texts: list[bytes], boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs for ``texts`` and the number of tokens before each boundary.

        ``boundaries`` are byte offsets into the ``concat_texts`` buffer.
        """
        ids, starts = zip(*map(self._run, texts), strict=True)
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        starts = np.concatenate(
            [relative + base for relative, base in zip(starts, text_offsets)]
        )
        return np.concatenate(ids), np.searchsorted(starts, boundaries)

    def _by_word(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Don't lowercase before a combining accent, as Unicode composition can depend on case.
        should_lowercase = between(data[:-1], "A", "Z") & (data[1:] < 0xCC)
        data = data.copy()
        data[:-1] += should_lowercase * np.uint8(32)
        precedes_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
        starts, ends = word_spans(
            data, between(data[:-1], "a", "z") & precedes_punctuation
        )

        words = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
        hashes = words.dictionary.to_numpy()
        codes = words.indices.to_numpy()
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        rows[order] = self._rows(
            hashes[order], data, starts[word_idx[order]], ends[word_idx[order]]
        )
        ids = self._known_ids.take(rows).take(codes)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, boundaries)],
        )

    def _rows(
        self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        """Return the cache row index of each word, encoding and inserting any cache misses."""
        if len(self._known_ids) > self._max_known_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known_ids = self._known_ids[: self._max_known_words * 3 // 4]
            is_retained = self._known_rows < len(self._known_ids)
            self._known_hashes = self._known_hashes[is_retained]
            self._known_rows = self._known_rows[is_retained]
        positions = np.searchsorted(self._known_hashes, hashes)
        is_miss = positions == len(self._known_hashes)
        is_miss[~is_miss] = self._known_hashes[positions[~is_miss]] != hashes[~is_miss]
        if is_miss.any():
            raw = data.tobytes()
            words = [
                raw[start:end]
                for start, end in zip(starts[is_miss].tolist(), ends[is_miss].tolist())
            ]
            lines = [
                b" ".join(chunk)
                for chunk in chunk_by_bytes(words, _UNCACHED_BYTES_PER_BATCH)
            ]
            ids, offsets = self._whole(
                lines, np.cumsum([0, *(len(word) + 1 for word in words)])
            )
            rows = len(self._known_ids) + np.arange(len(words))
            self._known_hashes = np.insert(
                self._known_hashes, positions[is_miss], hashes[is_miss]
            )
            self._known_rows = np.insert(self._known_rows, positions[is_miss], rows)
            self._known_ids = pa.concat_arrays(
                [self._known_ids, pa.ListArray.from_arrays(offsets, ids)]
            )
        return self._known_rows[positions + np.cumsum(is_miss) - is_miss]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> SentenceTokenizer:
    """Return one tokenizer per worker process, so its word cache is reused across tasks."""
    return SentenceTokenizer(definition)
