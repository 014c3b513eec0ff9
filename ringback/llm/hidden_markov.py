"""A hidden Markov language model, trained with Baum-Welch on a whole corpus.

Each hidden state emits a symbol, and each symbol emits a word according to the counts from
``lexicon``. The model therefore covers the full vocabulary, while the parameters that are
re-estimated and sent to the tasks have a fixed size. In every iteration, each task computes partial
expected counts for its texts, and Spark aggregates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ringback.llm import tasks
from ringback.llm.lexicon import SYMBOL_TYPE, SymbolCorpus, encode_corpus

# Training splits texts into sequences of this many tokens to vectorise. Scoring uses whole texts.
TRAINING_SEQUENCE_LENGTH = 256

_TOKENS_PER_TASK = 20_000_000
_TRAINING_SLICE_BYTES = 1024**2

# Emission smoothing: pseudocounts per state, distributed by the corpus symbol frequencies.
_PRIOR_TOKENS = 300
_TRANSITION_PRIOR = 0.1

# A high initial self-transition probability lets states learn languages and styles quickly.
_INITIAL_SELF_TRANSITION_PROB = 0.995
_SEED = 6


class HiddenMarkovModel(NamedTuple):
    """Per-state start, transition (``moves``) and emission probabilities or counts."""

    starts: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each concatenated sequence, over all state paths."""
        log_probs = np.zeros(len(lengths))
        for _, _, _, scales in self._forward(symbols, lengths):
            log_probs[: len(scales)] += np.log10(scales)
        return log_probs[np.argsort(_argsort_by_length_desc(lengths))]

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> HiddenMarkovModel:
        """Compute expected start, transition and emission counts using forward-backward."""
        steps = list(self._forward(symbols, lengths))
        transition_sums = np.zeros(self.moves.shape)
        weighted_beta = self.moves[:, :0]
        for _, emission_probs, state_probs, scales in reversed(steps):
            n_continuing = weighted_beta.shape[1]
            beta = np.ones_like(state_probs)
            beta[:, :n_continuing] = self.moves @ weighted_beta
            transition_sums += state_probs[:, :n_continuing] @ weighted_beta.T
            state_probs *= beta
            weighted_beta = emission_probs * beta / scales
        observed, _, state_probs, _ = zip(*steps)
        observed, n_symbols = np.concatenate(observed), self.emissions.shape[1]
        emissions = np.array(
            [np.bincount(observed, p, n_symbols) for p in np.hstack(state_probs)]
        )
        return HiddenMarkovModel(
            state_probs[0].sum(axis=1), transition_sums * self.moves, emissions
        )

    def _forward(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Run the scaled forward algorithm, with one column per active sequence, longest first.

        Each step yields the observed symbols, their emission probabilities in each state, the state
        probabilities given all symbols so far, and the scaling factors (the probability of each
        symbol given the preceding ones).
        """
        order = _argsort_by_length_desc(lengths)
        offsets = tasks.lengths_to_offsets(lengths)[order]
        predicted = self.starts[:, None]
        transitions_t = self.moves.T.copy()
        for step, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            observed = symbols[offsets[:n_active] + step].astype(np.intp)
            emission_probs = self.emissions.take(observed, axis=1)
            state_probs = predicted[:, :n_active] * emission_probs
            scales = state_probs.sum(axis=0)
            state_probs /= scales
            predicted = transitions_t @ state_probs
            yield observed, emission_probs, state_probs, scales


def score_documents(
    docs: DataFrame,
    training: Column,
    n_states: int = 8,
    iterations: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Returns one row per document: ``doc_id``, ``training``, ``n_tokens`` (words plus the end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, and the log10 probability under an
    add-one unigram model (``base_score``) and under the hidden Markov model (``score``).

    A null or empty text consists of only the end token. Every row is counted and scored, even if
    its id is null or duplicated. Without training rows, all tokens are unknown and the symbols are
    equally likely. Empty input returns no rows; other columns are ignored.
    """
    corpus = encode_corpus(docs, training, doc_id=doc_id, text=text)
    return score_corpus(corpus, train_model(corpus, n_states, iterations))


def train_model(
    corpus: SymbolCorpus, n_states: int, iterations: int
) -> HiddenMarkovModel:
    """Run ``iterations`` Baum-Welch passes over all training texts from a seeded initialisation."""
    symbol_probs = corpus.symbol_counts / corpus.symbol_counts.sum()
    self_transition_prob = _INITIAL_SELF_TRANSITION_PROB
    model = _normalise_counts(
        np.ones(n_states),
        self_transition_prob * np.eye(n_states) + (1 - self_transition_prob) / n_states,
        symbol_probs
        * np.random.default_rng(_SEED).uniform(0.5, 1.5, (n_states, len(symbol_probs))),
    )
    parallelism = corpus.texts.sparkSession.sparkContext.defaultParallelism
    # Each task outputs counts as large as the model, so use large partitions to amortise that cost.
    n_partitions = max(parallelism, corpus.train_tokens // _TOKENS_PER_TASK)
    texts = corpus.texts.where("training").select("symbols").coalesce(n_partitions)
    for _ in range(iterations):
        partial_counts = tasks.map_batches(
            texts, "cell int, count double", partial(_compute_expected_counts, model)
        )
        indices, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
        flat_counts = np.bincount(indices, sums, sum(param.size for param in model))
        starts, transitions, emissions = np.split(
            flat_counts, [n_states, n_states + n_states**2]
        )
        model = _normalise_counts(
            starts + _TRANSITION_PRIOR,
            transitions.reshape(n_states, -1) + _TRANSITION_PRIOR,
            emissions.reshape(n_states, -1) + _PRIOR_TOKENS * symbol_probs,
        )
    return model


def score_corpus(corpus: SymbolCorpus, model: HiddenMarkovModel) -> DataFrame:
    """Score an encoded corpus with ``model``, returning the same schema as ``score_documents``."""
    scored = tasks.with_computed_columns(
        corpus.texts, col("symbols"), "score double", partial(_score, model)
    )
    return scored.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (col("score") + col("word_score")).alias("score"),
    )


def _normalise_counts(*counts: np.ndarray) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        *(array / array.sum(axis=-1, keepdims=True) for array in counts)
    )


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tasks.get_bytes_and_offsets(packed)
    return data.view(SYMBOL_TYPE), np.diff(offsets) // SYMBOL_TYPE.itemsize


def _score(model: HiddenMarkovModel, packed: pa.Array) -> tasks.Columns:
    return (model.log_likelihoods(*_unpack(packed)),)


def _compute_expected_counts(
    model: HiddenMarkovModel, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    # Scaling keeps all values near one, so single precision is enough for counts.
    model = HiddenMarkovModel(*(param.astype(np.float32) for param in model))
    totals = np.zeros(sum(param.size for param in model))
    for batch in batches:
        for row_slice in tasks.slice_by_bytes(batch["symbols"], _TRAINING_SLICE_BYTES):
            symbols, lengths = _unpack(batch["symbols"][row_slice])
            n_sequences = -(-lengths // TRAINING_SEQUENCE_LENGTH)
            remaining = np.repeat(
                lengths, n_sequences
            ) - TRAINING_SEQUENCE_LENGTH * tasks.positions_within_runs(n_sequences)
            expected = model.expected_counts(
                symbols, np.minimum(remaining, TRAINING_SEQUENCE_LENGTH)
            )
            totals += np.concatenate(expected, axis=None)
    indices = np.flatnonzero(totals)
    yield indices, totals[indices]
