"""b-bit MinHash signatures of word shingles, with an LSH index based on the pigeonhole principle."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftleft,
    size,
    xxhash64,
    zip_with,
)

from ringback.llm import tasks
from ringback.llm.words import split_words

_SEED = 20_240_219
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_PASS = 100_000


@dataclass(frozen=True)
class MinHash:
    """Signatures of ``chunks`` chunks, each with ``chunk_length`` min-hashes of ``bits`` bits.

    Signatures are compared by Hamming distance. If it is at most ``radius``, at least one chunk has
    at most ``chunk_errors`` mismatches. Each chunk is therefore indexed once for every way to omit
    that many positions, so any two signatures within the radius share a bucket. The defaults give
    160 positions and a radius of 63. Two sets exceed that radius with probability 1 in 50,000 at
    Jaccard similarity 0.75, and 1 in 200 million at 0.8.
    """

    shingle_words: int = 5
    bits: int = 16
    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(
                "minima have 1 to 16 bits, and a chunk has fewer errors than places"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles. A text with too few words forms a single shingle."""
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def sign(self, texts: pa.Array) -> tasks.Columns:
        """Return each text's distinct shingle count (by 64-bit hash) and MinHash signature."""
        hash_sets = self._hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in hash_sets])
        multipliers = np.random.default_rng(_SEED).integers(
            0, 2**32, self.length, np.uint32
        )
        min_hashes = np.zeros((self.length, len(texts)), np.uint32)
        non_empty = np.flatnonzero(sizes)
        # Process a few texts at a time so that the working set fits in the CPU cache.
        batch_bounds = tasks.find_run_boundaries(
            np.cumsum(sizes[non_empty]) // _SHINGLES_PER_PASS
        )
        for text_idx in np.split(non_empty, batch_bounds)[1:-1]:
            hashes = (np.concatenate([hash_sets[i] for i in text_idx]) >> 32).astype(
                np.uint32
            )
            starts = tasks.lengths_to_offsets(sizes[text_idx])[:-1]
            for pos, multiplier in enumerate(multipliers | 1):
                min_hashes[pos, text_idx] = np.minimum.reduceat(
                    hashes * multiplier, starts
                )
        values = (min_hashes.T.ravel() % 2**self.bits).astype(np.int16)
        return sizes, pa.FixedSizeListArray.from_arrays(values, self.length)

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode each row into one row per LSH ``bucket``, dropping the ``signature`` column.

        The low bits of a bucket key identify its hash table: the chunk and the positions used.
        """
        chunk, keys = col("chunk"), []
        for i, positions in enumerate(self._choices):
            values = (
                col("signature")[chunk * self.chunk_length + pos] for pos in positions
            )
            table_id = chunk * len(self._choices) + i
            keys.append(shiftleft(xxhash64(*values), self._table_bits) + table_id)
        return (
            signatures.withColumn("chunk", explode(lit(list(range(self.chunks)))))
            .withColumn("bucket", explode(array(*keys)))
            .drop("chunk", "signature")
        )

    def meet_first_in(
        self, bucket: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signature pairs in ``bucket`` that collide in no earlier table."""
        matches = (left == right).T.reshape(self.chunks, self.chunk_length, len(left))
        collisions = np.concatenate(matches[:, self._choices].all(axis=2))
        return ~collisions[: bucket % 2**self._table_bits].any(axis=0)

    def within_radius(self, left_col: str, right_col: str) -> Column:
        """Check whether two signature columns are within the Hamming radius for candidate pairs."""
        mismatches = F.filter(
            zip_with(left_col, right_col, lambda a, b: a != b), lambda differs: differs
        )
        return size(mismatches) <= self.radius

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Hamming distances between ``left`` and ``right`` signatures."""
        mismatches = (left[:, None] != right).view(np.uint8)
        return mismatches.sum(axis=2, dtype=np.min_scalar_type(self.length))

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert an Arrow array of signatures to a matrix with one row per signature."""
        return signatures.flatten().to_numpy().reshape(-1, self.length)

    @property
    def _choices(self) -> list[tuple[int, ...]]:
        return list(
            combinations(
                range(self.chunk_length), self.chunk_length - self.chunk_errors
            )
        )

    @property
    def _table_bits(self) -> int:
        return (self.chunks * len(self._choices)).bit_length()

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        width = self.shingle_words
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        # Zero-pad each text so that shingles never span two texts and a short text still fills one.
        ends = np.repeat(np.cumsum(words.lengths), width - 1)
        padded = np.insert(word_hashes[words.indices], ends, 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> 32
        starts = tasks.lengths_to_offsets(words.lengths + width - 1)
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        return [
            _distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
