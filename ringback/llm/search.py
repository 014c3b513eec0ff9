"""Exact top-k inner product search using columnar branch and bound.

Queries are partitioned into blocks and candidates into shards. Each task keeps one block in memory
and streams one shard. Vectors are stored in dimension-major order, and scores are accumulated a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the
two vectors' residual norms. Pairs whose upper bound is below the query's k-th best score are pruned
and the rest are compacted. All arithmetic is on integer values, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from ringback.llm import tasks
from ringback.sources.workspace import materialize_with_metrics

# Per-task limits: total query vector components held in memory, and candidates streamed.
QUERY_VALUES_PER_TASK = 4 * 1024**2
CANDIDATES_PER_TASK = 4 * 1024**2

_QUERIES_PER_BATCH = 128
_CANDIDATES_PER_BATCH = 2048

# Switch from dense matrix products to a sparse pair list once at most this fraction remains.
_SPARSE_THRESHOLD = 1 / 16

_MAX_SQUARED_NORM = 2.0**62
_MAX_EXACT_NORM_IN_DOUBLES = 2**26


def quantize(
    embeddings: DataFrame,
    scale: int = 64,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Quantize valid embeddings to floor(``scale`` * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, vectors that are null or contain a null or non-finite value, and
    vectors whose norm is large enough for scores to overflow 64 bits. Other columns are ignored.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.where(
        col(vec_id).isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).select(
        col(vec_id).cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_dimensions: int = 8
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Ties are broken by lowest id and self-matches are
    excluded; a query with fewer than ``k`` candidates returns them all. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated by id,
    keeping the minimum vector. If either input is empty, the result is empty.
    """
    queries, num_query_values = materialize_with_metrics(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        F.sum(size("vector") + k),
    )
    candidates, num_candidates = materialize_with_metrics(
        candidates.select("vec_id", "vector"), count("*")
    )
    num_blocks = max(1, math.ceil(num_query_values / QUERY_VALUES_PER_TASK))
    cores_per_block = queries.sparkSession.sparkContext.defaultParallelism // num_blocks
    parallel_shards = min(cores_per_block, num_candidates // _CANDIDATES_PER_BATCH)
    num_shards = max(
        1, math.ceil(num_candidates / CANDIDATES_PER_TASK), parallel_shards
    )

    # Hashing the stored row position spreads even identical rows and is stable across task retries.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    block = pmod(row_hash, lit(num_blocks))
    shard = pmod(row_hash, lit(num_shards))
    query_tile_ids = sequence(block * num_shards, (block + 1) * num_shards - 1)
    candidate_tile_ids = sequence(
        shard, lit(num_blocks * num_shards - 1), lit(num_shards)
    )
    tiles = (
        queries.select(
            "*", lit(True).alias("asks"), explode(query_tile_ids).alias("tile")
        )
        .union(candidates.select("*", lit(False), explode(candidate_tile_ids)))
        .repartitionById(num_blocks * num_shards, col("tile").cast("int"))
        .sortWithinPartitions(desc("asks"))
    )
    search = partial(_search_tile, k, block_dimensions)
    matches = tasks.map_batches(tiles, "query_id long, vec_id long, score long", search)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class ColumnarVectors(NamedTuple):
    """Vectors as ``values[block, dimension, vector]``, with the residual norms after each block."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, block_dimensions: int) -> ColumnarVectors:
        lengths = batch["vector"].value_lengths().to_numpy()
        num_blocks = max(1, math.ceil(lengths.max() / block_dimensions))
        padded = np.zeros((len(batch), num_blocks * block_dimensions), np.int64)
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        values = padded.T.reshape(num_blocks, block_dimensions, -1)
        cumulative_squares = np.cumsum(np.square(values).sum(axis=1), axis=0)
        residual_squares = cumulative_squares[-1] - cumulative_squares
        # Round up with a margin that covers floating-point error in the square root.
        norms = np.floor(np.sqrt(residual_squares) + 1.001) * (residual_squares > 0)
        # Doubles multiply much faster than integers and stay exact while the values are small.
        dtype = (
            np.float64
            if cumulative_squares.max() < _MAX_EXACT_NORM_IN_DOUBLES**2
            else np.int64
        )
        return cls(batch["vec_id"].to_numpy(), values, norms).as_type(dtype)

    def as_type(self, kind: type) -> ColumnarVectors:
        values = np.ascontiguousarray(self.values, kind)
        return ColumnarVectors(self.ids, values, self.remaining.astype(kind))


def find_pairs_reaching_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs meeting the query's threshold."""
    if queries.values.dtype != candidates.values.dtype:
        queries = queries.as_type(np.int64)
        candidates = candidates.as_type(np.int64)
    thresholds = thresholds.astype(queries.values.dtype)
    blocks = zip(
        queries.values, queries.remaining, candidates.values, candidates.remaining
    )

    cand_idx = np.arange(len(candidates.ids))
    scores = np.zeros((len(thresholds), len(cand_idx)), thresholds.dtype)
    for query_block, query_residual, cand_block, cand_residual in blocks:
        scores += query_block.T @ cand_block[:, cand_idx]
        viable = (
            scores + np.outer(query_residual, cand_residual[cand_idx])
            >= thresholds[:, None]
        )
        if np.count_nonzero(viable) <= _SPARSE_THRESHOLD * viable.size:
            break
        if not (active := viable.any(axis=0)).all():
            cand_idx = cand_idx[active]
            scores = scores[:, active]
            viable = viable[:, active]

    query_idx, col_idx = np.nonzero(viable)
    cand_idx = cand_idx[col_idx]
    scores = scores[query_idx, col_idx]
    for query_block, query_residual, cand_block, cand_residual in blocks:
        scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], cand_block[:, cand_idx]
        )
        viable = (
            scores + query_residual[query_idx] * cand_residual[cand_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[viable]
        cand_idx = cand_idx[viable]
        scores = scores[viable]
    return query_idx, cand_idx, scores.astype(np.int64)


class _TopKAccumulator:
    """Track the running top ``k`` candidates for each query in a batch."""

    def __init__(self, queries: ColumnarVectors, k: int) -> None:
        self._queries, self._k = queries, k
        self._floors = np.full(len(queries.ids), np.iinfo(np.int64).min)
        self._best = np.empty((3, 0), np.int64)

    def offer(self, candidates: ColumnarVectors) -> None:
        query_idx, cand_idx, scores = find_pairs_reaching_threshold(
            self._queries, candidates, self._floors
        )
        ids = candidates.ids[cand_idx]
        matches = np.array([query_idx, ids, scores])[
            :, ids != self._queries.ids[query_idx]
        ]
        query_idx, ids, scores = entries = np.hstack([self._best, matches])
        query_idx, _, scores = entries = entries[
            :, np.lexsort((ids, -scores, query_idx))
        ]
        ranks = tasks.positions_within_runs(np.bincount(query_idx)) + 1
        self._best = entries[:, ranks <= self._k]
        self._floors[query_idx[ranks == self._k]] = scores[ranks == self._k]

    def columns(self) -> tasks.Columns:
        query_idx, ids, scores = self._best
        return self._queries.ids[query_idx], ids, scores


def _search_tile(
    k: int, block_dimensions: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    # Start with small batches, since nothing can be pruned until score thresholds are established.
    accumulators, batch_size = [], 2 * k
    for batch in batches:
        query_rows = batch.filter(batch["asks"])
        cand_rows = batch.filter(pc.invert(batch["asks"]))
        for start in range(0, len(query_rows), _QUERIES_PER_BATCH):
            queries = ColumnarVectors.of(
                query_rows.slice(start, _QUERIES_PER_BATCH), block_dimensions
            )
            accumulators.append(_TopKAccumulator(queries, k))
        while len(cand_rows):
            candidates = ColumnarVectors.of(cand_rows[:batch_size], block_dimensions)
            cand_rows = cand_rows[batch_size:]
            batch_size = min(2 * batch_size, _CANDIDATES_PER_BATCH)
            for accumulator in accumulators:
                accumulator.offer(candidates)
    return (accumulator.columns() for accumulator in accumulators)
