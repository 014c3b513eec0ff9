"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder.

The vocabulary is a rank file with one base64 token and its rank per line. It is read once on the
driver and broadcast. Each text's token ids are packed into a single binary value of little-endian
unsigned 32-bit integers, the format that training jobs read.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ringback.llm import tasks
from ringback.llm.word_cache import SPLIT_PATTERN, WordCache

# Number of token ids decoded per batch.
IDS_PER_BATCH = 4096

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text into ``token_ids`` and ``n_tokens``, with no special-token handling.

    If ``round_trip`` is set, the ids are also decoded into ``decoded`` in the same pass. Null or
    empty text produces no ids. All rows are kept, including duplicates, and existing columns with
    these names are overwritten.
    """
    codec = _broadcast_codec(docs.sparkSession.sparkContext, ranks_path)
    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    encode = partial(_encode, codec, round_trip)
    return tasks.with_computed_columns(
        docs, tasks.sanitize_text(text_col), schema, encode
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded``, overwriting it if present. Null ids give an empty string.

    Out-of-vocabulary ids, truncated ids and invalid UTF-8 bytes each decode to U+FFFD.
    """
    codec = _broadcast_codec(df.sparkSession.sparkContext, ranks_path)
    packed = coalesce(token_ids_col, lit(b""))
    return tasks.with_computed_columns(
        df, packed, "decoded string", partial(_decode, codec)
    )


class Transducer:
    """Finite-state transducer that maps bytes to the same token ids as rank-based BPE merging.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
    unchanged by re-encoding. A nondeterministic transducer could therefore guess token boundaries
    and validate each token against the previous one. This is the deterministic equivalent: a state
    holds the bytes consumed but not yet emitted, and represents every candidate start of the
    incomplete token. A transition emits the common prefix of the candidate tokenizations. All
    candidates start within one token length of the end, so the output delay is bounded by the
    vocabulary regardless of the input. Transitions are computed lazily and stored in an LRU cache
    of size ``max_moves``.
    """

    def __init__(self, ranks: dict[bytes, int], max_moves: int = 200_000) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self.move = lru_cache(max_moves)(self._move)
        self.finish = lru_cache(max_moves // 2)(self._finish)
        self._survives = lru_cache(max_moves // 4)(self._survives_merging)

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A match found in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state, transition = [], b"", self.move
        for byte in piece:
            emitted_ids, state = transition(state + _SINGLE_BYTES[byte])
            ids += emitted_ids
        ids += self.finish(state)
        return ids

    def _move(self, pending: bytes) -> tuple[tuple[int, ...], bytes]:
        """Return the emitted ids and next state, given the current state plus one input byte."""
        starts = (
            start
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        )
        emitted_ids = commonprefix([self.finish(pending[:start]) for start in starts])
        return (
            emitted_ids,
            pending[sum(len(self._tokens[rank]) for rank in emitted_ids) :],
        )

    def _finish(self, state: bytes) -> tuple[int, ...]:
        """Return the ids to emit at end of input: the only valid tokenization of ``state``."""
        for start in range(len(state)):
            if (last_id := self._ranks.get(state[start:])) is not None:
                ids = (*self.finish(state[:start]), last_id)
                if self._survives(ids[-2:]):
                    return ids
        return ()

    def _survives_merging(self, ids: tuple[int, ...]) -> bool:
        """Check whether BPE merging the bytes of one or two tokens reproduces the same tokens."""
        tokens = [self._tokens[rank] for rank in ids]
        parts = [_SINGLE_BYTES[byte] for byte in b"".join(tokens)]
        while ranks := [
            self._ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self._tokens[min_rank]]
        return parts == tokens


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers incomplete multi-byte characters."""

    # Number of continuation bytes expected after a lead byte, indexed by its high four bits.
    _OWED = (0, 0, 0, 0, 0, 0, 0, 0, None, None, None, None, 1, 1, 2, 3)

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters that are now complete."""
        data = self._held + data
        remaining = 0
        consumed = 0
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        for byte in data[-3:]:
            if (expected := self._OWED[byte >> 4]) is None:
                remaining = max(remaining - 1, 0)
                consumed = consumed + 1
            else:
                remaining, consumed = expected, 1
        end = len(data) - consumed if remaining else len(data)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, decoding any incomplete trailing character as U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


class Codec:
    """BPE codec whose encoder and decoding table are built lazily and reused across tasks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> Codec:
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def encoder(self) -> WordCache:
        # Use tokenizers only for its regex engine, which matches tiktoken's definition of a letter.
        split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        encode = Transducer(self._ranks).encode

        def encode_word(word: str) -> list[int]:
            return [rank for piece, _ in split(word) for rank in encode(piece.encode())]

        return WordCache(lambda words: list(map(encode_word, words)))

    def decode_stream(self, batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode a stream of token id batches, yielding characters as soon as they are complete."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for ids in batches:
            token_bytes = self._spellings.take(np.minimum(ids, unknown_id))
            yield decoder.feed(token_bytes.buffers()[2].to_pybytes())
        yield decoder.close()

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids into text."""
        ids = np.frombuffer(packed + b"\xff" * (-len(packed) % 4), "<u4")
        batches = (
            ids[i : i + IDS_PER_BATCH] for i in range(0, len(ids), IDS_PER_BATCH)
        )
        return "".join(self.decode_stream(batches))

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens.get(rank, _REPLACEMENT) for rank in range(max(tokens) + 2)]
        )


@lru_cache(maxsize=4)
def _broadcast_codec(context: SparkContext, ranks_path: str) -> Broadcast[Codec]:
    return context.broadcast(Codec.from_file(ranks_path))


def _encode(
    codec: Broadcast[Codec], round_trip: bool, texts: pa.Array
) -> tasks.Columns:
    ids, offsets = codec.value.encoder.encode(texts)
    packed = tasks.to_binary_array(ids, offsets)
    return packed, np.diff(offsets), *(_decode(codec, packed) if round_trip else ())


def _decode(codec: Broadcast[Codec], packed: pa.Array) -> tasks.Columns:
    return ([codec.value.decode(ids.as_py()) for ids in packed],)
