"""Language identification using Ziv-Merhav cross-parsing.

A text is greedily split, from left to right, into the longest phrases that occur in a language's
reference text. Encoding a phrase costs log2(reference length) bits, so the total cost per byte of
text estimates the cross-entropy. The language with the lowest cross-entropy is predicted.

Phrases are matched with a suffix automaton built from each reference. Texts are compared as
lowercase UTF-8 bytes, with each run of non-letter ASCII characters collapsed into a single space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ringback.llm import tasks
from ringback.llm.sampling import sampling_hash, sample_passages, sample_texts

UNDETERMINED = "und"

# Limit on the combined size of all reference texts, which bounds the broadcast size.
MAX_MODEL_BYTES = 1024**2
MAX_LANGUAGES = 1024

# Texts are split into segments of this size for vectorised parsing. Phrases never span segments.
SEGMENT_BYTES = 512

_PASSAGE_LENGTH = 160

# A margin of this many bits, about a third of a phrase, doubles a language's odds.
_BITS_PER_DOUBLING = 5

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)
)

# Reserved automaton symbols. Bytes that occur in the reference are numbered after these.
_PADDING, _FOREIGN = 0, 1


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference text. Its automaton is far larger, so each worker builds its own."""

    name: str
    reference: bytes

    def count_phrases(self, segments: bytes) -> np.ndarray:
        """Count the phrases in each segment. Segments must be zero-padded and byte-interleaved."""
        symbol_table, transitions = self._parser
        steps = np.frombuffer(segments.translate(symbol_table), np.uint8).reshape(
            SEGMENT_BYTES, -1
        )
        state = np.zeros(steps.shape[1], np.int32)
        n_phrases = np.zeros(steps.shape[1], np.int16)
        for symbols in steps:
            state = transitions.take(state + symbols)
            n_phrases += state < transitions.shape[1] ** 2
        return n_phrases - (steps == _PADDING).sum(axis=0, dtype=np.int16)

    @cached_property
    def _parser(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-symbol table and a dense transition table for lookup-only parsing.

        A state is the offset of its row in the transition table. Row 0 is the idle state. For every
        other symbol ``s``, row ``s`` is the state in which a phrase has just started with ``s``.
        """
        alphabet = {
            byte: symbol for symbol, byte in enumerate(sorted(set(self.reference)), 2)
        }
        n_symbols = len(alphabet) + 2
        states = _build_suffix_automaton(self.reference)
        transitions = np.tile(
            np.arange(n_symbols, dtype=np.int32), (n_symbols + len(states), 1)
        )
        for row, edges in zip(transitions[n_symbols:], states):
            for byte, target in edges.items():
                row[alphabet[byte]] = n_symbols + target
        for byte, target in states[0].items():
            transitions[alphabet[byte]] = transitions[n_symbols + target]
        symbol_table = bytes(
            [_PADDING, *(alphabet.get(byte, _FOREIGN) for byte in range(1, 256))]
        )
        return symbol_table, transitions * n_symbols


def train_languages(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 1000,
    reference_bytes: int = 64 * 1024,
) -> list[LanguageProfile]:
    """Build a language profile for each value of ``label``, in descending order of frequency.

    Each reference consists of passages sampled from at most ``sample_rows`` distinct texts in that
    language. Its size is capped at ``reference_bytes`` or an equal share of ``MAX_MODEL_BYTES``,
    whichever is smaller. Rows with a null label or no letters are not sampled; if no other rows
    exist, the model is empty.
    """
    labelled = docs.select(
        col(label).cast("string").alias("label"), col(text).alias("text")
    )
    counts = labelled.dropna(subset="label").groupBy("label").count()
    frequency = dict(counts.take(MAX_LANGUAGES + 1))
    if len(frequency) > MAX_LANGUAGES:
        raise ValueError(f"column {label} names more than {MAX_LANGUAGES} languages")
    max_bytes = min(reference_bytes, MAX_MODEL_BYTES // max(len(frequency), 1))

    hashes = labelled.where(col("text").rlike(r"\p{L}")).select(
        "label", sampling_hash("text")
    )
    texts = sample_texts(labelled, "text", hashes, sample_rows)
    samples = sample_passages(
        texts, _PASSAGE_LENGTH, 2 * math.ceil(max_bytes / _PASSAGE_LENGTH)
    )
    languages = [
        LanguageProfile(
            name, _extract_letter_bytes(pa.array(passages))[0][:max_bytes].tobytes()
        )
        for name, passages in samples.collect()
    ]
    return sorted(
        languages, key=lambda language: (-frequency[language.name], language.name)
    )


def identify_languages(
    docs: DataFrame, languages: list[LanguageProfile], text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and ``cross_entropy`` in bits/byte.

    The score is high when the predicted language has a clear margin and its phrases average at
    least two bytes. Ties go to the language listed first. If a text is null or has no letters, or
    the model is empty, the result is ``und`` with score 0 and null cross-entropy. Texts are never
    truncated. All rows are kept, including duplicates; existing columns with these three names are
    overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)
    schema = "lang_pred string, score double, cross_entropy double"
    return tasks.with_computed_columns(
        docs, tasks.sanitize_text(text), schema, partial(_cross_parse, model)
    )


def _cross_parse(
    model: Broadcast[list[LanguageProfile]], texts: pa.Array
) -> tasks.Columns:
    languages = model.value
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    letters, lengths = _extract_letter_bytes(texts)
    n_segments = -(-lengths // SEGMENT_BYTES)
    remaining = np.repeat(
        lengths, n_segments
    ) - SEGMENT_BYTES * tasks.positions_within_runs(n_segments)
    padded = np.zeros((len(remaining), SEGMENT_BYTES), np.uint8)
    padded[np.arange(SEGMENT_BYTES) < remaining[:, None]] = letters
    segments = padded.T.tobytes()

    per_segment = np.array(
        [language.count_phrases(segments) for language in languages], np.int64
    )
    n_phrases = np.add.reduceat(
        per_segment, tasks.lengths_to_offsets(n_segments)[:-1], axis=1
    )
    # Each phrase costs at least 8 bits, however short the reference is.
    bits = n_phrases * np.log2(
        [[max(len(language.reference), 256)] for language in languages]
    )
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    confidence = 1 / np.exp2((min_bits - bits) / _BITS_PER_DOUBLING).sum(axis=0)
    match_quality = np.clip(
        lengths / n_phrases[best_idx, np.arange(len(texts))] - 1, 0, 1
    )

    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    names = pa.array([*(language.name for language in languages), UNDETERMINED])
    return (
        names.take(np.where(has_letters, best_idx, len(languages))),
        confidence * match_quality * has_letters,
        pa.array(min_bits / lengths, mask=~has_letters),
    )


def _extract_letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalised bytes and each text's byte length (always at least 1)."""
    data, offsets = tasks.get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", " ", pc.utf8_lower(texts))
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], np.diff(
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton and return each state's edges. State 0 is the initial state."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return edges
