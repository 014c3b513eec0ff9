"""Near-duplicate embedding detection using binary codes, multi-index hashing and exact reranking.

Identical vectors are deduplicated into one weighted node. Each chunk of a node's code is a bucket
key in a separate hash table. Two nodes are candidates if they share a bucket and their full codes
are within the Hamming radius, and are linked if their original vectors meet the cosine similarity
threshold. A pair is counted only in the first table where it collides. Large buckets are split into
tiles, and each tile emits one row per node, so pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ringback.llm import tasks
from ringback.llm.binary_codes import Quantiser
from ringback.llm.components import find_local_components, with_components
from ringback.operators.skew import broadcast_or_salted_join, salted_join
from ringback.sources.workspace import materialize, materialize_with_metrics

# Approximate maximum number of vectors on each side of a tile's pairwise comparison.
TILE_ROWS = 1024

_CHUNK_BITS = range(8, 31)
_PAIRS_PER_BATCH = 500_000
_VALUES_PER_RERANK = 1_000_000
_BUCKET_KEY = ["space", "table", "chunk"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 0.001,
    sample_rows: int = 5000,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity, computed in
    double precision, is at least ``min_cosine``. There are no false positives. The index targets a
    false negative rate of ``miss_rate`` at the threshold, and a much lower rate for closer pairs.
    It is fitted on at most ``sample_rows`` distinct vectors but indexes every vector. Each
    connected component is identified by its minimum id.

    Vectors that are null, zero or contain a null or non-finite value are never linked, nor are rows
    with a null label or id. A row with a null id gets a null component and is kept. Repeated rows
    count as duplicates, and rows with the same id share a component. Empty input gives an empty
    result. Other columns are ignored.
    """
    vectors = embeddings.select(
        col(vec_id).cast("long").alias("vec_id"),
        col(label).alias("label"),
        col(embedding).alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    vectors = vectors.withColumn("label", when(is_valid, col("label")))
    grouped = vectors.dropna().groupBy("label", "vector")
    nodes, num_nodes = materialize_with_metrics(
        grouped.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        ).withColumn("node", monotonically_increasing_id()),
        count("*"),
    )
    if not num_nodes:
        return vectors.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
        )

    quantiser = _fit_quantiser(nodes, num_nodes, min_cosine, miss_rate, sample_rows)
    tiles = _into_tiles(_with_codes(nodes, quantiser))
    tile_links = materialize(
        tasks.map_batches(
            tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block"),
            "node long, partners long, source long, target long",
            partial(_link_tiles, quantiser.radius, min_cosine),
        )
    )

    degrees = tile_links.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = col("copies") - 1 + zeroifnull("partners")
    nodes_with_degree = nodes.join(degrees, "node", "left").withColumn(
        "n_links", n_links
    )
    members, num_members = materialize_with_metrics(
        salted_join(vectors, nodes_with_degree, ["label", "vector"], "left").select(
            "vec_id", "first_id", zeroifnull("n_links").alias("n_links")
        ),
        count("*"),
    )
    edges = tile_links.select("source", "target").union(
        members.select("first_id", "vec_id")
    )
    return with_components(members.drop("first_id"), "vec_id", edges, num_members)


def _fit_quantiser(
    nodes: DataFrame, size: int, min_cosine: float, miss_rate: float, sample_rows: int
) -> Quantiser:
    row_hash = xxhash64("label", "vector")
    presampled = nodes.where(
        pmod(row_hash, lit(max(1, size // (2 * sample_rows + 100)))) == 0
    )
    sample = (
        presampled.orderBy(row_hash)
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    (max_label_count,) = nodes.groupBy("label").count().agg(F.max("count")).first()
    chunk_bits = np.clip(
        math.ceil(math.log2(max_label_count / TILE_ROWS)),
        _CHUNK_BITS[0],
        _CHUNK_BITS[-1],
    )
    return Quantiser.fit(sample, min_cosine, int(chunk_bits), miss_rate)


def _with_codes(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    broadcast_quantiser = nodes.sparkSession.sparkContext.broadcast(quantiser)
    schema = f"{nodes.schema.toDDL()}, code array<int>"
    return materialize(
        tasks.map_batches(nodes, schema, partial(_add_codes, broadcast_quantiser))
    )


def _add_codes(
    quantiser: Broadcast[Quantiser], batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for start in range(0, len(batch), TILE_ROWS):
            rows = batch.slice(start, TILE_ROWS)
            chunks = quantiser.value.chunks(rows["vector"])
            yield *rows.columns, pa.FixedSizeListArray.from_arrays(
                chunks.ravel(), chunks.shape[1]
            )


def _into_tiles(encoded_nodes: DataFrame) -> DataFrame:
    """Split buckets into blocks and replicate each node to every tile (block pair) of its block."""
    entries = encoded_nodes.select(
        "*",
        xxhash64("label", F.size("vector")).alias("space"),
        posexplode("code").alias("table", "chunk"),
    ).drop("label")
    block_counts = entries.groupBy(_BUCKET_KEY).agg(
        ceil(count("*") / TILE_ROWS).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        broadcast_or_salted_join(
            entries, block_counts.where(col("blocks") > 1), _BUCKET_KEY, "left"
        )
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("blocks", "other")
    )


def _link_tiles(
    radius: int, min_cosine: float, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Per tile, yield each linked node's weighted degree and an edge to its component root."""
    for batch, tiles in tasks.rebatch_by_key(batches, _TILE_KEY):
        table, weights, ids = (
            batch[name].to_numpy() for name in ("table", "copies", "first_id")
        )
        codes = batch["code"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        degrees = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for pairs in _pairs_in_tiles(batch, tiles):
            edges = _rerank(
                _filter_candidate_pairs(pairs, codes, table, radius),
                batch["vector"],
                min_cosine,
            )
            np.add.at(degrees, edges, weights[edges[::-1]])
            _, roots = find_local_components(
                *np.hstack([edges, [np.arange(len(batch)), roots]])
            )
        linked = np.flatnonzero(degrees)
        yield batch["node"].take(linked), degrees[linked], ids[linked], ids[
            roots[linked]
        ]


def _pairs_in_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[np.ndarray]:
    """Yield row index pairs to compare, within a tile's single block or across its two blocks."""
    sizes = [tile.stop - tile.start for tile in tiles]
    tile_ends = np.repeat([tile.stop for tile in tiles], sizes)
    bounds = tasks.find_run_boundaries(tile_ends, batch["block"].to_numpy())
    row_idx = np.arange(len(batch))
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_single_block, row_idx + 1, np.repeat(bounds[1:], np.diff(bounds))
    )
    counts = tile_ends - right_starts
    for rows in np.split(
        row_idx, tasks.find_run_boundaries(np.cumsum(counts) // _PAIRS_PER_BATCH)[1:-1]
    ):
        left = np.repeat(rows, counts[rows])
        yield np.array(
            [left, right_starts[left] + tasks.positions_within_runs(counts[rows])]
        )


def _filter_candidate_pairs(
    pairs: np.ndarray, codes: np.ndarray, table: np.ndarray, radius: int
) -> np.ndarray:
    """Keep pairs whose codes are within the Hamming radius and collide in no earlier table."""
    (left, right), distances = pairs, np.zeros(pairs.shape[1], np.int16)
    for table_id, chunks in enumerate(codes):
        mismatches = np.bitwise_count(chunks[left] ^ chunks[right])
        distances += mismatches
        keep_idx = np.flatnonzero(
            (distances <= radius) & ((mismatches > 0) | (table[left] <= table_id))
        )
        left = left[keep_idx]
        right = right[keep_idx]
        distances = distances[keep_idx]
    return np.array([left, right])


def _rerank(pairs: np.ndarray, vectors: pa.Array, min_cosine: float) -> np.ndarray:
    """Keep pairs whose original vectors have a cosine similarity of at least ``min_cosine``."""
    lengths = vectors.value_lengths().to_numpy()[pairs[0]]
    bounds = tasks.find_run_boundaries(
        lengths, np.cumsum(lengths, dtype=np.int64) // _VALUES_PER_RERANK
    )
    edges = [pairs[:, :0]]
    for pair_batch in np.split(pairs, bounds, axis=1)[1:-1]:
        values = (
            vectors.take(pair_batch.ravel()).flatten().to_numpy().astype(np.float64)
        )
        left, right = values.reshape(*pair_batch.shape, -1)
        norms = np.sqrt(np.vecdot(left, left)) * np.sqrt(np.vecdot(right, right))
        edges.append(pair_batch[:, np.vecdot(left, right) / norms >= min_cosine])
    return np.hstack(edges)
