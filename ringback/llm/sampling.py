"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ringback.llm.tasks import sanitize_text
from ringback.operators.skew import broadcast_or_salted_join
from ringback.sources.workspace import materialize


def sampling_hash(text: str) -> Column:
    """Hash a text column into the sampling key ``lot``. Duplicate texts get the same hash."""
    return xxhash64(text).alias("lot")


def sample_texts(
    docs: DataFrame, text: str, hashes: DataFrame, per_label: int
) -> DataFrame:
    """Sample the ``per_label`` distinct texts with the lowest hashes for each label.

    ``hashes`` holds the ``label`` and ``sampling_hash`` of every labelled text. Only these columns
    are shuffled to select the sample; the texts are then looked up in ``docs``. Returns ``label``,
    ``lot`` and ``text``.
    """
    hashes = materialize(hashes.select("label", "lot").dropna().distinct())
    # Hashes are uniform, so each label's count gives a cutoff that keeps about twice the sample.
    fraction = (2 * per_label + 100) / count("*")
    cutoffs = hashes.groupBy("label").agg(((fraction - 0.5) * 2.0**64).alias("limit"))
    candidates = broadcast_or_salted_join(hashes, cutoffs, ["label"], "inner").where(
        col("lot") < col("limit")
    )
    sampled = _take_lowest_hashes(candidates, per_label)
    # A text can have several labels; collect them so that the lookup has one row per join key.
    labels = sampled.groupBy("lot").agg(collect_list("label").alias("labels"))
    return (
        broadcast_or_salted_join(
            docs.select(sampling_hash(text), col(text).alias("text")),
            labels,
            ["lot"],
            "inner",
        )
        .dropDuplicates(["lot"])
        .select(explode("labels").alias("label"), "lot", sanitize_text("text"))
    )


def sample_passages(texts: DataFrame, max_length: int, per_label: int) -> DataFrame:
    """Sample up to ``per_label`` distinct ``passages`` per ``label`` from anywhere in its texts.

    Passages have at most ``max_length`` characters and are ordered by sampling hash.
    """
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{max_length}}}"), 0)
    passages = texts.select("label", explode(chunks).alias("text")).distinct()
    sampled = _take_lowest_hashes(
        passages.select("*", sampling_hash("text")), per_label
    )
    ordered_passages = sort_array(collect_list(struct("lot", "text")))["text"]
    return sampled.groupBy("label").agg(ordered_passages.alias("passages"))


def _take_lowest_hashes(df: DataFrame, per_label: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    return df.withColumn("place", rank).where(col("place") <= per_label)
