"""A compression-based text quality classifier using Zstandard dictionaries.

One dictionary is trained on high-quality text and one on low-quality text. The *margin* is the
difference between a text's two compressed sizes, per input byte. Logistic regression maps it to a
probability. Highly repetitive text compresses to almost nothing with either dictionary, which makes
the margin uninformative, so the fraction of bytes saved by compression is a second feature.

A dictionary overfits its training texts, so the sample is split into two folds. Each fold trains a
dictionary pair that is calibrated on the other fold, and the log-odds of both pairs are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
)

from ringback.llm import tasks
from ringback.llm.sampling import sampling_hash, sample_passages, sample_texts
from ringback.sources.workspace import materialize, materialize_with_metrics

# Texts are compressed in evenly sized windows of at most this many bytes. In a longer window,
# matches against earlier parts of the text would outweigh matches against the dictionary.
WINDOW_BYTES = 2048

_LEVEL = 3
_PASSAGE_LENGTH = 512
_PASSAGES_PER_DICTIONARY = 1000
_FRAME_OVERHEAD = 9

# Added to the text length so that a one-byte difference cannot dominate a very short text's score.
_DAMPING_BYTES = 200

# Scale margin and savings to a similar range so that one small L2 penalty suits both weights.
_FEATURE_SCALES = (20, 4)
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class DictionaryPair:
    """Two dictionaries and the logistic regression weights for intercept, margin and savings."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: a constant 1, scaled margin and scaled savings."""
        data, offsets = tasks.get_bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        counts = -(-lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = (
            offsets[text_idx]
            + tasks.positions_within_runs(counts)
            * lengths[text_idx]
            // counts[text_idx]
        )
        windows = np.split(data, starts)[1:]
        good_sizes, bad_sizes = (
            np.bincount(text_idx, _compressed_sizes(dictionary, windows), len(texts))
            for dictionary in (self.good, self.bad)
        )
        gains = np.column_stack(
            [bad_sizes - good_sizes, lengths - np.minimum(good_sizes, bad_sizes)]
        )
        scaled = gains * _FEATURE_SCALES / (lengths[:, None] + _DAMPING_BYTES)
        return np.column_stack([np.ones(len(texts)), scaled])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    sample_rows: int = 1000,
    dictionary_bytes: int = 8192,
) -> list[DictionaryPair]:
    """Fit the classifier on at most ``sample_rows`` distinct texts per label (0 and 1).

    ``labels`` is joined to ``docs`` on ``doc_id``. Null or other labels and unmatched ids are
    ignored, and a text with both labels counts for both. The sample is reweighted to match the
    class distribution of all labelled documents. If either class is missing, the model predicts
    the smoothed prior of label 1 for every text.
    """
    doc_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    )
    labelled_hashes, *class_counts = materialize_with_metrics(
        docs.select(col(doc_id).alias("id"), sampling_hash(text))
        .distinct()
        .join(doc_labels.where(col("label").isin(0, 1)).distinct(), "id"),
        *(count_if(col("label") == label_value) for label_value in (0, 1)),
    )
    if not all(class_counts):
        return [
            DictionaryPair(
                b"",
                b"",
                (np.log((class_counts[1] + 1) / (class_counts[0] + 1)), 0.0, 0.0),
            )
        ]

    fold_col = pmod("lot", lit(2)).alias("half")
    sample = materialize(
        sample_texts(docs, text, labelled_hashes, sample_rows).select("*", fold_col)
    )
    cleaned = _remove_shared_lines(sample).select(
        struct("label", fold_col).alias("label"), "text"
    )
    passages = dict(
        sample_passages(cleaned, _PASSAGE_LENGTH, _PASSAGES_PER_DICTIONARY).collect()
    )

    def build_fold_dictionary(label_value: int, fold: int) -> bytes:
        fold_passages = passages.get((label_value, fold)) or passages.get(
            (label_value, 1 - fold), []
        )
        return _build_dictionary(fold_passages, dictionary_bytes)

    pairs = [
        DictionaryPair(build_fold_dictionary(1, fold), build_fold_dictionary(0, fold))
        for fold in (0, 1)
    ]
    featurized = tasks.with_computed_columns(
        sample,
        col("text"),
        "by_0 array<double>, by_1 array<double>",
        partial(_compute_features, pairs),
    )
    rows = sorted(featurized.drop("text").collect())
    calibrated = []
    for fold, pair in enumerate(pairs):
        held_out_rows = [row for row in rows if row.half != fold]
        calibration_rows = (
            held_out_rows if len({row.label for row in held_out_rows}) == 2 else rows
        )
        features, targets = zip(
            *((row[f"by_{fold}"], row.label) for row in calibration_rows)
        )
        weights = _fit_logistic(
            np.array(features), np.array(targets), np.array(class_counts)
        )
        calibrated.append(replace(pair, weights=weights))
    return calibrated


def score_quality(
    docs: DataFrame, model: Sequence[DictionaryPair], text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Texts are scored without truncation; null or empty texts score 0. All rows are preserved,
    including duplicates, and existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = tasks.with_computed_columns(
        docs, tasks.sanitize_text(text), "score double", partial(_score, model)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _remove_shared_lines(sample: DataFrame) -> DataFrame:
    """Remove lines that appear in more than one distinct text.

    Dictionary training favours repeated content, so boilerplate such as headers and licences would
    otherwise fill the dictionary and become a spurious signal for its label.
    """
    lines = sample.select(
        "label", "lot", posexplode(split("text", "\n")).alias("place", "line")
    )
    line_uniqueness = lines.groupBy("line").agg(
        (F.min("lot") == F.max("lot")).alias("own")
    )
    ordered_lines = sort_array(collect_list(struct("place", "line")))["line"]
    unshared_lines = lines.join(line_uniqueness.where("own"), "line")
    return unshared_lines.groupBy("label", "lot").agg(
        array_join(ordered_lines, "\n").alias("text")
    )


def _score(model: Sequence[DictionaryPair], texts: pa.Array) -> tasks.Columns:
    pair_log_odds = [
        (pair.features(texts) * pair.weights).sum(axis=1) for pair in model
    ]
    log_odds = np.mean(pair_log_odds, axis=0)
    return (_logistic(log_odds) * (np.diff(tasks.get_bytes_and_offsets(texts)[1]) > 0),)


def _compute_features(
    pairs: Sequence[DictionaryPair], texts: pa.Array
) -> tasks.Columns:
    return [pair.features(texts).tolist() for pair in pairs]


def _compressed_sizes(dictionary: bytes, windows: Sequence[np.ndarray]) -> list[int]:
    compressor = zstandard.ZstdCompressor(
        level=_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return [len(compressor.compress(window)) - _FRAME_OVERHEAD for window in windows]


def _build_dictionary(passages: Sequence[str], size: int) -> bytes:
    samples = [passage.encode() for passage in passages]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(samples)[:size]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> tuple[float, ...]:
    """Fit L2 logistic regression by Newton's method, weighting rows to match ``class_counts``."""
    sample_weights = (
        class_counts / class_counts.sum() * len(labels) / np.bincount(labels)
    )[labels]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return tuple(weights.tolist())


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
