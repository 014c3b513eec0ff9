"""Graph algorithms implemented with joins and aggregations.

*Edges* are directed rows of ``source`` and ``target``. *Links* have the same columns but are
undirected and listed once, with the smaller node as the source. No step collects a hub's neighbors:
messages are pre-aggregated, and joins on a hub are salted. State is materialized to the shared
folder every few supersteps to truncate lineage and keep recovery from executor loss cheap. The
previous state is then released.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from ringback.operators.skew import find_skewed_keys, filter_by_keys, salted_join
from ringback.session import get_shuffle_partitions
from ringback.sources.workspace import materialize, materialize_with_metrics, release

# Number of supersteps run as one job before the result is materialized.
SUPERSTEPS_PER_JOB = 5

# Number of jobs without convergence after which k-core decomposition checks for cascading updates.
JOBS_PER_SHORTCUT = 8

# Spark does not coalesce the partitions of cached edges, so use fewer partitions for small graphs.
_MIN_EDGES_PER_TASK = 100_000


class _MessagePasser:
    """Sends messages keyed by ``node`` along edges over repeated supersteps.

    The edges are partitioned, sorted and cached once to avoid shuffling them in every superstep.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        edge_count = edges.count()
        target_partitions = max(
            spark.sparkContext.defaultParallelism, edge_count // _MIN_EDGES_PER_TASK
        )
        self._width = min(get_shuffle_partitions(spark), target_partitions)
        out_edges = edges.withColumnRenamed("source", "node")
        self._hubs = find_skewed_keys(out_edges, ["node"], edge_count)
        join_keys = self._hubs.join_columns
        partitioned = self._hubs.spread(out_edges).repartition(self._width, *join_keys)
        self._routes = partitioned.sortWithinPartitions(*join_keys)
        self._state: DataFrame | None = None

    def __enter__(self) -> _MessagePasser:
        self._routes.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._routes.unpersist()

    def advance_to(self, new_state: DataFrame) -> DataFrame:
        """Set a materialized DataFrame as the current state and release the previous one."""
        if self._state is not None:
            release(self._state)
        self._state = new_state
        return new_state

    def send(self, values: DataFrame) -> DataFrame:
        """Return one message per edge, with the source's values and the target as ``node``."""
        join_keys = self._hubs.join_columns
        copartitioned = self._hubs.replicate(values).repartition(
            self._width, *join_keys
        )
        joined = self._routes.join(copartitioned.hint("merge"), join_keys)
        return joined.drop(*join_keys).withColumnRenamed("target", "node")

    def tally(self, values: DataFrame) -> DataFrame:
        """Return the ``count`` of each value received by each node. Assumes bidirectional edges."""
        messages = self.send(values)
        if not self._hubs:
            # Reuse one shuffle for this count, the per-node aggregation and the next step's join.
            messages = messages.repartition(self._width, "node")
        return messages.groupBy(values.columns).count()


def degrees(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its link count as ``degree``."""
    return (
        _to_bidirectional_edges(links).groupBy("source").count().toDF("node", "degree")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by a representative node.

    Uses randomized graph contraction: each node merges into the node with the lowest hash within a
    few hops, and the process repeats on the contracted graph. Each pass shrinks a path by a
    constant factor, so the number of passes is logarithmic in the graph's diameter.
    """
    passes = []
    links, link_count = materialize_with_metrics(links, F.count("*"))
    while link_count or not passes:
        assignments = _merge_neighbourhoods(links, link_count, seed=len(passes))
        passes.append((assignments, 2 * link_count))
        labeled_links = _with_endpoint_values(
            links, assignments, "component", link_count
        )
        remaining = _to_undirected_links(
            labeled_links, "source_component", "target_component"
        ).distinct()
        contracted, link_count = materialize_with_metrics(remaining, F.count("*"))
        release(links)
        links = contracted

    components, _ = passes.pop()
    for assignments, max_nodes in reversed(passes):
        final_labels = components.toDF("component", "final")
        components = salted_join(
            assignments, final_labels, ["component"], "left", max_nodes
        ).select("node", coalesce("final", "component").alias("component"))
    return materialize(components)


def core_numbers(links: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``core`` number: the largest k for which it belongs to a k-core.

    Each node's upper bound starts at its degree and is repeatedly lowered to the largest k such
    that k neighbors have a bound of at least k. At convergence, the bounds are the core numbers.
    """
    # Windows stay small: a node's neighbors have at most about 2 * sqrt(links) distinct bounds.
    core_desc_window = Window.partitionBy("node").orderBy(desc("core"))
    candidate_bound = least("core", F.sum("count").over(core_desc_window))
    bounds = degrees(links).toDF("node", "core")
    total = None
    with _MessagePasser(_to_bidirectional_edges(links)) as passer:
        for job in count(1):
            for _ in range(SUPERSTEPS_PER_JOB):
                candidates = passer.tally(bounds).select(
                    "node", candidate_bound.alias("core")
                )
                bounds = candidates.groupBy("node").agg(F.max("core").alias("core"))
            previous_total = total
            bounds, total = materialize_with_metrics(bounds, F.sum("core"))
            passer.advance_to(bounds)
            if total == previous_total:
                break
            if job % JOBS_PER_SHORTCUT == 0:
                bounds = _cascade_core_bounds(links, bounds)
    return bounds


def propagate_labels(links: DataFrame, iterations: int) -> DataFrame:
    """Return each ``node``'s ``label`` after ``iterations`` of synchronous label propagation.

    Each node starts with its own ID as its label, then adopts the most frequent label among itself
    and its neighbors. Ties go to the smallest label, so the result is independent of partitioning.
    """
    labels = materialize(degrees(links).select("node", col("node").alias("label")))
    most_frequent = F.min(struct(-col("count"), "label"))["label"]
    with _MessagePasser(_to_bidirectional_edges(links).union(labels)) as passer:
        for step in range(1, iterations + 1):
            labels = (
                passer.tally(labels).groupBy("node").agg(most_frequent.alias("label"))
            )
            if step % SUPERSTEPS_PER_JOB == 0 or step == iterations:
                labels = passer.advance_to(materialize(labels))
    return labels


def page_rank(
    edges: DataFrame, iterations: int, damping: float, spare_name: str
) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score``. Scores sum to one.

    A *sink* (a node with no outgoing edges) distributes its score evenly across all nodes. The
    total sink score is held by a virtual node, which receives a copy of every contribution to a
    sink and has an edge to every node. Each iteration is therefore just a join and a sum.
    ``spare_name`` identifies the virtual node and must not match any real node.
    """
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    nodes, node_count, sink_count = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            count_if(col("end") == "target").alias("in_degree"),
            count_if(col("end") == "source").alias("out_degree"),
        ),
        F.count("*"),
        count_if(col("out_degree") == 0),
    )
    virtual_node = lit(spare_name)
    uniform_score = 1 / max(node_count, 1)

    # Each edge contributes ``weight`` times the source's score, plus a teleport term (``grant``).
    edge_columns = ("source", "target", "weight", "grant", "target_out_degree")
    real_edges = _with_endpoint_values(edges, nodes, "out_degree").select(
        "source",
        "target",
        damping / col("source_out_degree"),
        lit(0.0),
        "target_out_degree",
    )
    virtual_edges = nodes.select(
        virtual_node,
        "node",
        lit(damping * uniform_score),
        lit((1 - damping) * uniform_score),
        "out_degree",
    )
    targets = when(col("target_out_degree") == 0, array("target", virtual_node))
    weighted_edges = materialize(
        real_edges.union(virtual_edges)
        .toDF(*edge_columns)
        .withColumn("target", explode(targets.otherwise(array("target"))))
        .drop("target_out_degree")
    )

    virtual_score = nodes.limit(1).select(virtual_node, lit(sink_count * uniform_score))
    scores = nodes.select("node", lit(uniform_score).alias("score")).union(
        virtual_score
    )
    new_score = F.sum(col("weight") * col("score") + col("grant"))
    with _MessagePasser(weighted_edges) as passer:
        for step in range(1, iterations + 1):
            scores = passer.send(scores).groupBy("node").agg(new_score.alias("score"))
            if step % SUPERSTEPS_PER_JOB == 0 or step == iterations:
                scores = passer.advance_to(materialize(scores))
    return nodes.join(scores, "node").drop("out_degree")


def count_triangles_per_link(links: DataFrame) -> DataFrame:
    """Return each link with ``source_degree``, ``target_degree`` and its count of ``triangles``.

    Links are oriented from the lower-degree endpoint to the higher-degree one. This limits each
    node to sqrt(2 * links) successors and leaves hubs with very few. Each triangle is found once,
    by intersecting the successor lists of a link's endpoints.
    """
    links_with_degrees = materialize(
        _with_endpoint_values(links, materialize(degrees(links)), "degree")
    )
    source, target = col("source"), col("target")
    is_forward = col("source_degree") <= col("target_degree")
    successors = materialize(
        links_with_degrees.groupBy(
            when(is_forward, source).otherwise(target).alias("first")
        ).agg(collect_list(when(is_forward, target).otherwise(source)).alias("ahead"))
    )
    oriented_edges = successors.where(F.size("ahead") > 1).withColumn(
        "second", explode("ahead")
    )
    triangles = salted_join(
        oriented_edges, successors.toDF("second", "beyond"), ["second"]
    ).select(
        "first", "second", explode(array_intersect("ahead", "beyond")).alias("third")
    )
    triangle_edges = stack(
        lit(3), "first", "second", "first", "third", "second", "third"
    )
    counts = (
        _to_undirected_links(
            triangles.select(triangle_edges.alias("one", "other")), "one", "other"
        )
        .groupBy(source, target)
        .agg(F.count("*").alias("triangles"))
    )
    return links_with_degrees.join(counts, ["source", "target"], "left").fillna(
        {"triangles": 0}
    )


def _merge_neighbourhoods(links: DataFrame, size: int, seed: int) -> DataFrame:
    """Set each node's ``component`` to the lowest-hash node within ``SUPERSTEPS_PER_JOB`` hops."""
    priority = struct(xxhash64(lit(seed), "node"), "node")
    priorities = degrees(links).select("node", priority.alias("lot"))
    edges = _to_bidirectional_edges(links).union(priorities.select("node", "node"))
    with _MessagePasser(edges) as passer:
        for _ in range(SUPERSTEPS_PER_JOB):
            priorities = (
                passer.send(priorities).groupBy("node").agg(F.min("lot").alias("lot"))
            )
        return materialize(
            priorities.select("node", col("lot.node").alias("component"))
        )


def _cascade_core_bounds(links: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lower in one pass the bounds that would otherwise drop one by one, such as along a path.

    A node's supporters are its neighbors with an equal or higher bound. A node is *critical* if it
    has no more supporters than its bound requires. If any node in a connected set of critical nodes
    with the same bound has too few supporters, none of them can keep that bound.
    """
    core = col("core")
    critical_nodes = materialize(
        _with_endpoint_values(_to_bidirectional_edges(links), bounds, "core")
        .groupBy(col("source").alias("node"), col("source_core").alias("core"))
        .agg(count_if(col("target_core") >= col("source_core")).alias("supporters"))
        .where(col("supporters") <= core)
    )
    same_core_links = _with_endpoint_values(links, critical_nodes, "core").where(
        col("source_core") == col("target_core")
    )
    components = connected_components(same_core_links.select("source", "target"))
    unsupported_nodes = components.join(
        critical_nodes.where(col("supporters") < core), "node"
    )
    nodes_to_lower = filter_by_keys(
        components, unsupported_nodes.select("component").distinct()
    )
    return bounds.join(nodes_to_lower, "node", "left").select(
        "node", (core - col("component").isNotNull().cast("int")).alias("core")
    )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "source", "target", "target", "source")
    return links.select(both_directions.alias("source", "target"))


def _to_undirected_links(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.where(col(left_col) != col(right_col)).select(
        least(left_col, right_col).alias("source"),
        greatest(left_col, right_col).alias("target"),
    )


def _with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, max_edges: float = math.inf
) -> DataFrame:
    """Join each edge's endpoint values as ``source_<value_col>`` and ``target_<value_col>``."""
    joined = edges
    for endpoint in ("source", "target"):
        lookup = nodes.select(
            col("node").alias(endpoint), col(value_col).alias(f"{endpoint}_{value_col}")
        )
        joined = find_skewed_keys(edges, [endpoint], max_edges).join(joined, lookup)
    return joined
