"""Connected components, k-cores, communities, PageRank and shared contacts in the call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    try_divide,
    zeroifnull,
)

from ringback.functions.numbers import PLACEHOLDER_NUMBER
from ringback.operators import graph
from ringback.operators.calls import drop_placeholder_calls, drop_self_calls
from ringback.operators.skew import salted_join
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize


def reciprocal_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each linked number to its connected component in the reciprocal call graph.

    Each row includes the component's smallest number (``circle_id``), node count and edge count.
    """
    edges = _build_undirected_edges(spark, tables_dir)
    components = graph.connected_components(edges)
    component_stats = (
        components.join(graph.degrees(edges), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("circle_id"),
            count("*").alias("circle_size"),
            (F.sum("degree") / 2).cast("bigint").alias("circle_links"),
        )
    )
    return salted_join(components, component_stats, ["component"]).select(
        col("node").alias("phone_number"), "circle_id", "circle_size", "circle_links"
    )


def reciprocal_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the reciprocal call graph.

    ``core`` is the largest k such that the number belongs to a subgraph with minimum degree k.
    A helpline has many ``contacts`` but a low core number; a close-knit company has a high one.
    """
    edges = _build_undirected_edges(spark, tables_dir)
    return (
        graph.core_numbers(edges)
        .join(graph.degrees(edges), "node")
        .select(
            col("node").alias("phone_number"),
            col("degree").alias("contacts"),
            col("core").cast("int"),
        )
    )


def reciprocal_communities(
    spark: SparkSession, tables_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Detect small communities of linked numbers, such as families, using label propagation."""
    labels = graph.propagate_labels(
        _build_undirected_edges(spark, tables_dir), iterations
    )
    return salted_join(labels, labels.groupBy("label").count(), ["label"]).select(
        col("node").alias("phone_number"),
        col("label").alias("community"),
        col("count").alias("community_size"),
    )


def rank_called_numbers(
    spark: SparkSession, tables_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over deduplicated caller-to-callee edges, so redials have no effect."""
    edges = materialize(_read_call_edges(spark, tables_dir).distinct())
    return graph.page_rank(
        edges, iterations, damping, spare_name=PLACEHOLDER_NUMBER
    ).select(
        col("node").alias("phone_number"), col("in_degree").alias("callers"), "score"
    )


def pair_shared_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each linked pair's shared reciprocal contacts as a measure of tie strength.

    ``overlap`` is the Jaccard similarity of the two contact sets, excluding the pair itself, or 0
    if neither number has other contacts.
    """
    shared_count = col("triangles")
    union_count = col("source_degree") + col("target_degree") - 2 - shared_count
    return graph.count_triangles_per_link(
        _build_undirected_edges(spark, tables_dir)
    ).select(
        col("source").alias("low_number"),
        col("target").alias("high_number"),
        col("source_degree").alias("low_contacts"),
        col("target_degree").alias("high_contacts"),
        shared_count.alias("shared_contacts"),
        zeroifnull(try_divide(shared_count, union_count)).alias("overlap"),
    )


def _read_call_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    call_events = read_table(spark, tables_dir, "call_events")
    return drop_self_calls(drop_placeholder_calls(call_events)).select(
        col("calling_number").alias("source"), col("called_number").alias("target")
    )


def _build_undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    from_low = col("source") < col("target")
    return materialize(
        _read_call_edges(spark, tables_dir)
        .groupBy(least("source", "target"), greatest("source", "target"))
        .agg((bool_or(from_low) & bool_or(~from_low)).alias("both_ways"))
        .where("both_ways")
        .drop("both_ways")
        .toDF("source", "target")
    )
