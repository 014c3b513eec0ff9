"""Build a corpus vocabulary and encode texts as symbols for a language model.

The vocabulary grows with the corpus, so it is joined as a table and never broadcast. To keep that
join small, texts are dictionary-encoded in blocks of several megabytes: each block stores its
distinct words once, and its texts become indices into that dictionary. Only the dictionaries are
joined with the vocabulary, so even the most frequent word has just one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    right,
    row_number,
)

from ringback.llm import tasks
from ringback.llm.words import split_words
from ringback.sources.workspace import materialize, materialize_with_metrics

# Appended to every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

SYMBOL_TYPE = np.dtype("<u2")
BLOCK_BYTES = 16 * 1024**2

_BLOCK_FIELDS = "block long, place int, word string, uses long, doc_id long, training boolean, tokens binary"
_TEXT_FIELDS = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_score double, "
    "word_score double, symbols binary"
)


@dataclass(frozen=True)
class SymbolCorpus:
    """Symbol-encoded texts, smoothed training counts per symbol, and the training token count.

    ``texts`` has ``doc_id``, ``training``, ``n_tokens``, ``n_known``, the packed ``symbols``, and
    two log10 probabilities: ``base_score`` for the tokens under an add-one unigram model, and
    ``word_score`` for the tokens given their symbols.
    """

    texts: DataFrame
    symbol_counts: np.ndarray
    train_tokens: int


def encode_corpus(
    docs: DataFrame,
    training: Column,
    own_symbols: int = 4096,
    shared_symbols: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SymbolCorpus:
    """Count the tokens (words and ``END_TOKEN``) in the ``training`` rows, then encode all rows.

    The ``own_symbols`` most frequent tokens each get a dedicated symbol. Other words are hashed by
    suffix into ``shared_symbols`` buckets. Within a bucket, a word's weight is its count plus one,
    so an unseen word has weight one.
    """
    n_symbols = own_symbols + shared_symbols
    if shared_symbols < 1 or n_symbols > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError(
            "there must be a shared symbol, and fewer than 65,536 symbols in all"
        )
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"),
        coalesce(training, lit(False)).alias("training"),
        tasks.sanitize_text(text),
    )
    # One task attempt writes both a block's dictionary and its texts, so they stay consistent.
    blocks = materialize(
        tasks.map_batches(texts, _BLOCK_FIELDS, partial(_tokenize_blocks, BLOCK_BYTES))
    )
    word_rows = blocks.where(col("place").isNotNull())
    freq = col("uses")
    vocabulary, train_tokens, distinct_tokens = materialize_with_metrics(
        word_rows.groupBy("word").agg(F.sum(freq).alias("uses")),
        F.sum(freq),
        count_if(freq > 0),
    )

    order = (freq.desc(), col("word"))
    top_words = vocabulary.where(freq > 0).orderBy(*order).limit(own_symbols)
    ranks = top_words.select(
        "word", (row_number().over(Window.orderBy(*order)) - 1).alias("own")
    )
    hashed_symbol = own_symbols + pmod(
        F.hash(right("word", lit(2))), lit(shared_symbols)
    )
    lookup = vocabulary.join(broadcast(materialize(ranks)), "word", "left").select(
        "word", "uses", coalesce("own", hashed_symbol).alias("symbol")
    )
    symbol_counts = (np.arange(n_symbols) >= own_symbols).astype(np.float64)
    for symbol, count in (
        lookup.where(freq > 0).groupBy("symbol").agg(F.sum(freq + 1)).collect()
    ):
        symbol_counts[symbol] += count

    def encode_block(block_texts: pa.Table, words: pa.Table) -> pa.Table:
        return _encode_block(
            block_texts, words, symbol_counts, train_tokens + distinct_tokens + 1
        )

    block_words = word_rows.select(col("block").alias("asked_by"), "place", "word")
    block_symbols = block_words.join(lookup, "word").drop("word")
    text_rows = blocks.where(col("place").isNull()).select(
        "block", "doc_id", "training", "tokens"
    )
    cogrouped = text_rows.groupBy("block").cogroup(block_symbols.groupBy("asked_by"))
    encoded = materialize(cogrouped.applyInArrow(encode_block, _TEXT_FIELDS))
    return SymbolCorpus(encoded, symbol_counts, train_tokens)


def _tokenize_blocks(
    block_bytes: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each block's word rows with training counts, then its dictionary-encoded text rows."""
    compress = zstandard.ZstdCompressor(level=1).compress
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        tasks.split_text_batches(batches, block_bytes), first_block_id
    ):
        distinct_words, indices, lengths = split_words(batch["text"])
        words = pa.concat_arrays(
            [distinct_words, pa.array([END_TOKEN], distinct_words.type)]
        )
        tokens, lengths = (
            np.insert(indices, np.cumsum(lengths), len(distinct_words)),
            lengths + 1,
        )
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), lengths
        )
        word_counts = np.bincount(tokens[is_training], minlength=len(words))
        # This order compresses well: most indices are small, and rare words are alphabetical.
        sort_keys = [("uses", "descending"), ("word", "ascending")]
        order = pc.sort_indices(
            pa.table({"uses": word_counts, "word": words}), sort_keys
        ).to_numpy()
        index_bytes = (
            np.argsort(order).astype("<u4")[tokens].view(np.uint8).reshape(-1, 4)
        )
        packed = [
            compress(doc.T.tobytes())
            for doc in np.split(index_bytes, np.cumsum(lengths)[:-1])
        ]

        word_columns = np.arange(len(words)), words.take(order), word_counts[order]
        yield np.full(len(words), block_id), *word_columns, *[pa.nulls(len(words))] * 3
        text_columns = batch["doc_id"], batch["training"], packed
        yield np.full(len(batch), block_id), *[pa.nulls(len(batch))] * 3, *text_columns


def _encode_block(
    texts: pa.Table, words: pa.Table, symbol_counts: np.ndarray, unigram_total: int
) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
        for packed in texts["tokens"].to_pylist()
    ]
    word_indices = np.hstack(byte_planes).T.copy().view("<u4").ravel()
    offsets = tasks.lengths_to_offsets([planes.shape[1] for planes in byte_planes])
    words = words.sort_by("place")
    word_counts = words["uses"].to_numpy()
    symbols = words["symbol"].to_numpy()
    log_counts = np.log10(word_counts + 1)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[word_indices], offsets[:-1])

    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "training": texts["training"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text(np.minimum(word_counts, 1)),
            "base_score": sum_per_text(log_counts - math.log10(unigram_total)),
            "word_score": sum_per_text(log_counts - np.log10(symbol_counts[symbols])),
            "symbols": tasks.to_binary_array(
                symbols.astype(SYMBOL_TYPE)[word_indices], offsets
            ),
        }
    )
