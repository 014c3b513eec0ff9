"""Connected components of linked rows, each labelled by its minimum id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ringback.llm import tasks
from ringback.operators.graph import connected_components
from ringback.operators.skew import salted_join
from ringback.sources.workspace import materialize, materialize_with_metrics

# Maximum number of edges (16 MB) to process in one task. Larger graphs are contracted using joins.
LINKS_PER_TASK = 1_000_000


def find_min_reachable_nodes(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of ``source``-``target`` edges to its minimum reachable id, ``component``."""
    filtered_df = edges_df.where(col("source") != col("target")).select(
        "source", "target"
    )
    edges_df, edge_count = materialize_with_metrics(filtered_df, count("*"))
    if edge_count <= LINKS_PER_TASK:
        result_df = tasks.map_batches(
            edges_df.coalesce(1),
            "node long, component long",
            _merge_partition_components,
        )
        return materialize(result_df)
    components_df = connected_components(edges_df)
    min_nodes_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    joined_df = salted_join(
        components_df, min_nodes_df, ["component"], max_rows=2 * edge_count
    )
    return materialize(joined_df.select("node", col("least").alias("component")))


def with_components(
    df: DataFrame, key: str, edges_df: DataFrame, max_rows: int
) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from ``key``, and a ``kept`` flag.

    ``kept`` is true if the row's id equals its component id. Rows with a null id have no component
    and are also marked as kept.
    """
    components_df = find_min_reachable_nodes(edges_df).toDF(key, "component_id")
    joined_df = salted_join(df, components_df, [key], "left", max_rows)
    component_id = coalesce("component_id", key)
    is_representative = component_id.eqNullSafe(col(key))
    return joined_df.withColumns(
        {"component_id": component_id, "kept": is_representative}
    )


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning distinct nodes and their minimum reachable nodes."""
    nodes, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _merge_partition_components(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    if edges := [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield find_local_components(*np.hstack(edges))
