"""Pack documents into training sequences using Friesen and Langston's best-two-fit bin packing.

Documents are split only if they exceed the sequence length. Each full-length piece forms its own
sequence. The remaining pieces are hash-partitioned into shards of bounded size, and each shard is
packed within one task. Shards have similar length distributions, so packing them independently
loses little efficiency.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ringback.llm import tasks
from ringback.llm.word_cache import WordCache
from ringback.sources.workspace import materialize_with_metrics

_PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
    pieces_per_shard: int = 50_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Each text is encoded in full, treating special token strings as ordinary text, and ``end_id`` is
    appended. Documents over ``capacity`` are split so that every piece but the first is full length.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the
    document, ``length``, ``ids_crc32``, ``token_ids`` (little-endian uint32, only if ``keep_ids``),
    ``sequence_id`` and ``offset``. A null or empty text encodes to just ``end_id``. Every row is
    treated as a document, even if its id is null or duplicated. Pieces of equal length are assigned
    in ascending ``doc_id`` order. Empty input returns no rows; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(_LazyTokenizer(tokenizer_json))
    raw_pieces = tasks.map_batches(
        docs.select(
            col(doc_id).cast("long").alias("doc_id"), tasks.sanitize_text(text)
        ),
        _PIECE_FIELDS + (", token_ids binary" if keep_ids else ""),
        partial(_cut_into_pieces, tokenizer, capacity, end_id, keep_ids),
    )
    is_short = col("length") < capacity
    # Materialize immediately so that a task retry cannot assign different serial numbers.
    pieces, n_short_pieces = materialize_with_metrics(
        raw_pieces.withColumn("serial", monotonically_increasing_id()),
        count_if(is_short),
    )
    n_shards = max(1, math.ceil(n_short_pieces / pieces_per_shard))
    sharded = (
        pieces.where(is_short)
        .withColumn("shard", pmod(xxhash64("serial"), lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", "length", "doc_id", "serial")
        .select("shard", "length", "serial")
    )
    assignments = tasks.map_batches(
        sharded,
        "serial long, sequence_id long, offset long",
        partial(_pack_shards, capacity),
    )
    full_length_cols = {"sequence_id": col("serial"), "offset": lit(0).cast("long")}
    packed = pieces.where(is_short).join(assignments, "serial")
    return packed.unionByName(
        pieces.where(~is_short).withColumns(full_length_cols)
    ).drop("serial")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into each sequence's ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(parts["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def best_two_fit(
    length_counts: Counter[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern and its number of bins, consuming ``length_counts`` in place.

    Each bin is greedily filled with the longest pieces that fit. Its shortest piece is then
    repeatedly replaced with the best-fitting pair of unpacked pieces, as long as that reduces the
    free space.
    """
    while lengths := sorted(+length_counts):
        pattern, free_space, idx = Counter(), capacity, len(lengths)
        while idx := bisect_right(lengths, free_space, hi=idx):
            idx -= 1
            pattern[lengths[idx]] = min(
                length_counts[lengths[idx]], free_space // lengths[idx]
            )
            free_space -= pattern[lengths[idx]] * lengths[idx]
        while free_space:
            shortest = min(+pattern)
            pair = _tightest_pair(length_counts - pattern, free_space + shortest)
            if sum(pair) <= shortest:
                break
            pattern[shortest] -= 1
            pattern.update(pair)
            free_space -= sum(pair) - shortest
        n_bins = min(
            length_counts[length] // count for length, count in (+pattern).items()
        )
        length_counts.subtract(
            {length: n_bins * count for length, count in pattern.items()}
        )
        yield list(pattern.elements()), n_bins


def _tightest_pair(length_counts: Counter[int], free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which saves small pieces for later bins.
    """
    lengths = np.sort(
        [length for length in length_counts if length < free_space]
    ).astype(np.int64)
    complements = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    indices = np.arange(len(lengths))
    is_valid = complements > indices
    for idx in indices[complements == indices]:
        is_valid[idx] = length_counts[lengths[idx]] > 1
    shorter = lengths[is_valid][::-1]
    longer = lengths[complements[is_valid]][::-1]
    if not len(shorter):
        return ()
    best_idx = np.argmax(shorter + longer)
    return int(longer[best_idx]), int(shorter[best_idx])


def _pack_shards(capacity: int, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch, shards in tasks.rebatch_by_key(batches, ["shard"]):
        for shard in shards:
            serials = batch["serial"][shard].to_numpy()
            patterns = list(
                best_two_fit(Counter(batch["length"][shard].to_pylist()), capacity)
            )
            slot_lengths = np.concatenate(
                [np.tile(lengths, n) for lengths, n in patterns]
            )
            slots_per_bin = np.concatenate(
                [np.full(n, len(lengths)) for lengths, n in patterns]
            )
            first_slot = np.repeat(
                tasks.lengths_to_offsets(slots_per_bin)[:-1], slots_per_bin
            )
            starts = tasks.lengths_to_offsets(slot_lengths)[:-1]
            # Pieces are already sorted by length, so sorting the slots by length aligns the two.
            slot_serials = np.empty_like(serials)
            slot_serials[np.argsort(slot_lengths, kind="stable")] = serials
            yield slot_serials, slot_serials[first_slot], starts - starts[first_slot]


def _cut_into_pieces(
    tokenizer: Broadcast[_LazyTokenizer],
    capacity: int,
    end_id: int,
    keep_ids: bool,
    batches: tasks.Batches,
) -> Iterator[tasks.Columns]:
    for batch in tasks.split_text_batches(batches):
        ids, offsets = tokenizer.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        piece_idx = tasks.positions_within_runs(n_pieces)
        ends = (
            np.repeat(doc_lengths - (n_pieces - 1) * capacity, n_pieces)
            + piece_idx * capacity
        )
        lengths = np.minimum(ends, capacity)
        packed = tasks.to_binary_array(ids, tasks.lengths_to_offsets(lengths))
        checksums = [zlib.crc32(value.as_buffer()) for value in packed]
        doc_ids = batch["doc_id"].take(np.repeat(np.arange(len(batch)), n_pieces))
        yield doc_ids, piece_idx, ends - lengths, lengths, checksums, *(
            [packed] if keep_ids else []
        )


@dataclass(frozen=True)
class _LazyTokenizer:
    """A tokenizer that is lazily built once per worker and released along with its broadcast."""

    definition: str

    @cached_property
    def encode(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        return _encoder(self.definition)


def _encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping texts to token ids and offsets, cached per word where possible."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(encode(texts.to_pylist()), pa.list_(pa.uint32()))
        return ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()

    pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
    supports_word_cache = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return WordCache(encode).encode if supports_word_cache else encode_uncached
