"""Cached byte-level tokenization that encodes each distinct word only once.

Byte-level BPE encodes each match of ``SPLIT_PATTERN`` independently. A text can therefore be split
at any guaranteed match boundary, and identical segments ("words") have identical token IDs.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringback.llm import tasks

# Pre-tokenization regex used by byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 8192

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

_SPACE, _BREAK, _MAYBE_SPACE, _WIDE, _LETTER, _MARK = range(6)
_BYTE_CLASSES = np.where(np.arange(256) < 0x80, _MARK, _WIDE).astype(np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b"\t\n\v\f\r")] = _BREAK
_BYTE_CLASSES[list(_WIDE_SPACE_LEADS)] = _MAYBE_SPACE
_BYTE_CLASSES[ord(" ")] = _SPACE


class WordCache:
    """Text encoder that calls ``encode_words`` only on cache misses.

    Retains at most ``max_bytes`` of words and token IDs between calls.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[Sequence[int]]],
        max_bytes: int = 32 * 1024**2,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        data, offsets = tasks.get_bytes_and_offsets(texts)
        if not len(data):
            return np.empty(0, "<u4"), offsets
        boundaries = _find_word_boundaries(data, offsets)
        words = tasks.to_binary_array(data, boundaries).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return token_ids.values.to_numpy().astype("<u4", copy=False), token_offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the input words (the smaller side) and probe with the cached ones.
        hits = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(hits) + np.arange(len(misses))

        new_words = words.take(misses)
        word_batches = (
            new_words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = [
            pa.array(self._encode_words(batch), self._ids.type)
            for batch in word_batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        token_ids = self._ids.take(cache_indices[:-1])
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            keep_count = (
                len(words) if words.nbytes + token_ids.nbytes <= self._max_bytes else 0
            )
            self._words, self._ids = words.take(np.arange(keep_count)), token_ids.take(
                np.arange(keep_count)
            )
        return token_ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the match boundaries guaranteed by byte classes alone."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    current = byte_classes[:-1]
    following = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # The last byte of a whitespace run starts a match, and is the whole match unless it is a space.
    is_last_whitespace = (
        (current <= _BREAK) & (following > _MAYBE_SPACE) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= (is_last_whitespace & (current == _BREAK)) | (
        (current == _LETTER) & (following == _MARK)
    )
    return np.flatnonzero(is_boundary)
