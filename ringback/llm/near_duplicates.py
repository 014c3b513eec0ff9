"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Two texts are linked if their signatures are within the index's Hamming radius and their full
shingle sets meet the Jaccard similarity threshold. Only the connected components matter, so pairs
that are already connected through other links are skipped:

1. Exact duplicates are collapsed into one *node*, identified by their minimum id.
2. Each node is compared with just two of its bucket neighbours. This connects a cluster of near
   duplicates of any size with work linear in that size.
3. A bucket that still spans several components is *unresolved*. Its members outside the largest
   component are compared with all its members, in tiles of bounded size. This completes the join:
   every pair within the radius is now either connected or checked.

Candidates are verified in *comparison groups*, keyed by ``home``. Each group has a bounded build
side (the ``resident`` rows) that other texts probe. A text is therefore shuffled once per group in
which it has a candidate, rather than once per candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ringback.llm import tasks
from ringback.llm.components import find_min_reachable_nodes, with_components
from ringback.llm.signatures import MinHash
from ringback.operators.skew import (
    HotKeys,
    find_skewed_keys,
    filter_by_keys,
    broadcast_or_salted_join,
    salted_join,
)
from ringback.sources.workspace import materialize, materialize_with_metrics

# Approximate maximum number of signatures on each side of a comparison tile.
TILE_ROWS = 2000

# Maximum number of shingles on a comparison group's build side, excluding its last text.
HOME_SHINGLES = 300_000

_INITIAL_ATTEMPTS = 2
_SHINGLES_PER_ENTRY = 100
_SIGNATURES_PER_BATCH = 16
_TEXT_KEY = ["node", "digest"]


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent; a lower threshold needs a ``minhash`` with a larger radius. Each component is
    identified by its minimum id, and that document is kept. Texts are never truncated.

    Texts that are null or have no words are never linked. Rows with a null id are never linked
    either; they get a null component and are kept. Rows that share an id are treated as one
    document with the links of all its texts, but each still produces an output row. Empty input
    returns no rows; other columns are ignored.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), tasks.sanitize_text(text)
    )
    signatures = tasks.with_computed_columns(
        texts, col("text"), "n_shingles long, signature array<short>", minhash.sign
    )
    signatures, n_docs = materialize_with_metrics(
        signatures.withColumn("digest", _digest("text")).drop("text"), F.count("*")
    )
    linkable = signatures.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    agg_exprs = (any_value(name).alias(name) for name in ("n_shingles", "signature"))
    nodes = materialize(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("node"), *agg_exprs)
    )
    exact_matches = salted_join(
        linkable.select("digest", "doc_id"),
        nodes.select(_TEXT_KEY),
        ["digest"],
        max_rows=n_docs,
    )

    hamming_join = _HammingJoin(
        texts.toDF("node", "text"), nodes, n_docs, minhash, min_percent
    )
    links = hamming_join.links().union(exact_matches.select("node", "doc_id"))
    return with_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", links, n_docs
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only one is returned: a row whose text sorts first.
    """
    groups = group_near_duplicates(docs, min_percent, minhash, doc_id, text).dropna()
    # Most ids are unaffected, so join only against those that are dropped or duplicated.
    affected = materialize(
        groups.groupBy(col("doc_id").alias("id"), "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    id_col = col("id").alias(doc_id)
    unaffected = broadcast_or_salted_join(
        docs, affected.select(id_col), [doc_id], "anti"
    ).select(docs.columns)
    duplicate_ids = affected.where("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unaffected
    tmp_col = f"_{uuid4().hex}"
    first_row = min_by(struct(*docs.columns), tasks.sanitize_text(text)).alias(tmp_col)
    return unaffected.union(
        filter_by_keys(docs, duplicate_ids)
        .groupBy(doc_id)
        .agg(first_row)
        .select(f"{tmp_col}.*")
    )


@dataclass(frozen=True)
class _HammingJoin:
    """Finds enough links to connect near-duplicate ``nodes``; ``size`` bounds the node count."""

    texts: DataFrame
    nodes: DataFrame
    size: int
    minhash: MinHash
    min_percent: int

    def links(self) -> DataFrame:
        entries = self.minhash.buckets(self.nodes.select("node", "signature"))
        hot_buckets = find_skewed_keys(entries, ["bucket"], self.size)
        collisions = materialize(_with_bucket_neighbours(entries, hot_buckets))
        components = find_min_reachable_nodes(
            self._confirm(self._first_visits(collisions))
        )
        unresolved, n_unresolved = materialize_with_metrics(
            _get_unresolved_bucket_members(collisions, components, hot_buckets),
            F.count("*"),
        )
        links = components.toDF("source", "target")
        return (
            links.union(self._confirm(self._last_visits(unresolved)))
            if n_unresolved
            else links
        )

    def _first_visits(self, collisions: DataFrame) -> DataFrame:
        """Group each node with its most frequent bucket neighbours, breaking ties by centrality."""
        # A node has a fixed number of buckets, which bounds the size of these window partitions.
        pair_counts = (
            collisions.dropna()
            .repartition("neighbour")
            .groupBy("neighbour", "node")
            .count()
        )
        centrality = F.sum("count").over(Window.partitionBy("neighbour"))
        rank_window = Window.partitionBy("node").orderBy(
            desc("count"), desc("centrality"), "neighbour"
        )
        pair_cols = ("node", "neighbour")
        signatures = self.nodes.select("node", "signature")
        return (
            pair_counts.withColumn("centrality", centrality)
            .withColumn("place", row_number().over(rank_window))
            .where(col("place") <= _INITIAL_ATTEMPTS)
            .select(least(*pair_cols).alias("home"), greatest(*pair_cols).alias("node"))
            .join(signatures, "node")
            .join(signatures.toDF("home", "home_signature"), "home")
            .where(self.minhash.within_radius("signature", "home_signature"))
            .select("home", explode(array("home", "node")).alias("node"))
            .distinct()
            .withColumn("resident", col("node") == col("home"))
        )

    def _last_visits(self, unresolved: DataFrame) -> DataFrame:
        """Return comparison group assignments covering every unconnected pair within the radius."""
        # Similar texts tend to have the same anchor, which colocates them in comparison groups.
        anchors = unresolved.groupBy("node").agg(F.min("anchor").alias("anchor"))
        hot_anchors = find_skewed_keys(anchors, ["anchor"], self.size)
        anchor_window = Window.partitionBy(*hot_anchors.join_columns).orderBy("node")
        running_shingles = F.sum(col("n_shingles") + _SHINGLES_PER_ENTRY).over(
            anchor_window
        )
        group_id = xxhash64(
            *hot_anchors.join_columns, floor(running_shingles / HOME_SHINGLES)
        )
        grouped_nodes = materialize(
            hot_anchors.spread(anchors)
            .join(self.nodes, "node")
            .select("node", "anchor", "n_shingles", "signature", group_id.alias("home"))
        )
        tile_key = ("bucket", "row", "column")
        tiles = _into_tiles(unresolved.drop("anchor").join(grouped_nodes, "node"))
        assignments = tasks.map_batches(
            tiles.repartition(*tile_key).sortWithinPartitions(*tile_key),
            "home long, node long, component long, resident boolean",
            partial(_compare_signatures, self.minhash, self.min_percent),
        )
        return assignments.distinct()

    def _confirm(self, assignments: DataFrame) -> DataFrame:
        """Shuffle texts to their comparison groups and link those with similar shingle sets."""
        if "component" not in assignments.columns:
            assignments = assignments.withColumn("component", col("node"))
        assignments, n_assignments = materialize_with_metrics(assignments, F.count("*"))
        if not n_assignments:
            return assignments.select(
                col("home").alias("source"), col("node").alias("target")
            )
        texts = (
            filter_by_keys(self.texts, assignments.select("node").distinct())
            .select("node", _digest("text"), col("text").cast("binary"))
            .dropDuplicates(_TEXT_KEY)
            .join(self.nodes.select(*_TEXT_KEY, "signature"), _TEXT_KEY)
        )
        hot_groups = find_skewed_keys(assignments, ["home"], n_assignments)
        salted = hot_groups.replicate(assignments.where("resident")).unionByName(
            hot_groups.spread(assignments.where("not resident"))
        )
        entries = (
            find_skewed_keys(assignments, ["node"], n_assignments)
            .join(salted.withColumn("home", xxhash64(*hot_groups.join_columns)), texts)
            .select(*_ComparisonEntry._fields)
            .repartition("home")
            .sortWithinPartitions("home", desc("resident"))
        )
        compare = partial(_compare_texts, self.minhash, self.min_percent)
        return tasks.map_batches(entries, "source long, target long", compare)


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _with_bucket_neighbours(entries: DataFrame, busy: HotKeys) -> DataFrame:
    """Drop singleton buckets and add a pseudorandom ``neighbour`` from each entry's bucket."""
    window = Window.partitionBy(*busy.join_columns).orderBy(xxhash64("bucket", "node"))
    neighbour = coalesce(lag("node").over(window), lead("node").over(window))
    return (
        busy.spread(entries)
        .repartition(*busy.join_columns)
        .select("bucket", "node", neighbour.alias("neighbour"))
        .where(col("neighbour").isNotNull() | busy.matches())
    )


def _get_unresolved_bucket_members(
    collisions: DataFrame, components: DataFrame, busy: HotKeys
) -> DataFrame:
    """Return members of unresolved buckets, with each bucket's size and ``largest`` component."""
    members = collisions.join(components, "node", "left").select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("component", "count").alias("largest"),
            F.min("component").alias("anchor"),
        )
    )
    return busy.join(members, materialize(bucket_stats.where(col("outsiders") > 0)))


def _into_tiles(members: DataFrame) -> DataFrame:
    """Tile each bucket: rows are members outside the largest component, columns are all members."""
    n_rows, n_cols = (ceil(col(name) / TILE_ROWS) for name in ("outsiders", "members"))
    row, column = (pmod(xxhash64("node"), count) for count in (n_rows, n_cols))
    outside_largest = col("component") != col("largest")
    col_tiles = sequence(column, n_rows * n_cols - 1, n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    tile = explode(
        when(outside_largest, array_union(col_tiles, row_tiles)).otherwise(col_tiles)
    )
    return (
        members.withColumn("tile", tile)
        .withColumns(
            {"row": floor(col("tile") / n_cols), "column": col("tile") % n_cols}
        )
        .withColumn("in_row", outside_largest & (col("row") == row))
        .withColumn("in_column", col("column") == column)
        .drop("tile", "members", "outsiders", "largest")
    )


def _compare_signatures(
    minhash: MinHash, min_percent: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Assign both nodes of each candidate pair to the comparison group of one of them."""
    for batch, tiles in tasks.rebatch_by_key(batches, ["bucket", "row", "column"]):
        node, component, anchor, group_id = _columns(
            batch, "node", "component", "anchor", "home"
        )
        # Smaller anchors are shared by more texts, so prefer their groups.
        groups, ranks = np.unique(
            np.column_stack([anchor, group_id]), axis=0, return_inverse=True
        )
        assignments = set()
        for pairs in _find_candidate_pairs(minhash, min_percent, batch, tiles):
            assignments.update(
                (ranks[pairs].min(axis=0) * len(batch) + pairs).ravel().tolist()
            )
        group_idx, row_idx = np.divmod(np.fromiter(assignments, np.int64), len(batch))
        yield groups[group_idx, 1], node[row_idx], component[
            row_idx
        ], group_idx == ranks[row_idx]


def _find_candidate_pairs(
    minhash: MinHash, min_percent: int, batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[np.ndarray]:
    """Yield unconnected row pairs that are within the radius and have similar shingle counts.

    To avoid duplicates, a pair is emitted only from the first bucket in which it collides.
    """
    signatures = minhash.matrix(batch["signature"])
    bucket, component, n_shingles, *axis_masks = _columns(
        batch, "bucket", "component", "n_shingles", "in_row", "in_column"
    )
    for tile in tiles:
        rows, columns = (tile.start + np.flatnonzero(mask[tile]) for mask in axis_masks)
        column_signatures = signatures[columns]
        for start in range(0, len(rows), _SIGNATURES_PER_BATCH):
            chunk = rows[start : start + _SIGNATURES_PER_BATCH]
            in_radius = (
                minhash.distances(signatures[chunk], column_signatures)
                <= minhash.radius
            )
            row_idx, col_idx = np.nonzero(
                in_radius & (component[chunk, None] != component[columns])
            )
            if len(row_idx):
                pairs = np.array([chunk[row_idx], columns[col_idx]])
                smaller, larger = np.sort(n_shingles[pairs], axis=0)
                is_first_collision = minhash.meet_first_in(
                    bucket[tile.start], *signatures[pairs]
                )
                yield pairs[
                    :, is_first_collision & (100 * smaller >= min_percent * larger)
                ]


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


class _ComparisonEntry(NamedTuple):
    home: int
    resident: bool
    component: int
    text: bytes
    signature: np.ndarray


def _compare_texts(
    minhash: MinHash, min_percent: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    def iter_entries() -> Iterator[_ComparisonEntry]:
        for batch in tasks.split_text_batches(batches):
            columns = (column.to_pylist() for column in batch.columns[:-1])
            yield from map(
                _ComparisonEntry, *columns, minhash.matrix(batch["signature"])
            )

    links = []
    for _, entries in groupby(iter_entries(), attrgetter("home")):
        links += _find_links_in_group(minhash, min_percent, entries)
        if len(links) >= 10_000:
            yield list(zip(*links))
            links = []
    if links:
        yield list(zip(*links))


def _find_links_in_group(
    minhash: MinHash, min_percent: int, entries: Iterable[_ComparisonEntry]
) -> Iterator[tuple[int, int]]:
    """Compare each entry with earlier build-side entries, skipping pairs already connected."""
    build_side = []
    signatures = np.empty((0, minhash.length), np.int16)
    parents = {}

    def find_root(component: int) -> int:
        while component in parents:
            parents[component] = parents.get(parents[component], parents[component])
            component = parents[component]
        return component

    for entry in entries:
        shingles = minhash.shingles(entry.text)
        (distances,) = minhash.distances(entry.signature[None], signatures)
        for idx in np.argsort(distances)[
            : np.count_nonzero(distances <= minhash.radius)
        ]:
            component, other_shingles = build_side[idx]
            root = find_root(entry.component)
            other_root = find_root(component)
            if root != other_root:
                n_common = len(shingles & other_shingles)
                if 100 * n_common >= min_percent * (
                    len(shingles) + len(other_shingles) - n_common
                ):
                    parents[root] = other_root
                    yield root, other_root
        if entry.resident:
            build_side.append((entry.component, shingles))
            signatures = np.vstack([signatures, entry.signature])
