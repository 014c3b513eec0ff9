"""Test graph algorithms on difficult topologies: long chains, cliques and a hub."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from ringback.functions.numbers import PLACEHOLDER_NUMBER
from ringback.operators import graph
from ringback.plans.network.structure import reciprocal_core_numbers
from tests.comparing import assert_same_rows, run_sql, rows_of


def create_edges_df(spark, edges):
    rows = sorted({tuple(sorted(map(str, edge))) for edge in edges})
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=["source", "target"]))


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[str(source)].add(str(target))
        neighbours[str(target)].add(str(source))
    return neighbours


def compute_core_numbers(edges):
    """Compute k-core numbers by repeatedly removing a minimum-degree node."""
    remaining = build_adjacency(edges)
    core_numbers = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return core_numbers


@pytest.fixture
def tangle():
    rng = Random(5)
    hub_edges = [("hub", node) for node in range(80)]
    clique_edges = list(combinations(range(75, 82), 2))
    return hub_edges + clique_edges + [rng.sample(range(60), 2) for _ in range(120)]


def test_connected_components_with_long_chain_and_hub(
    spark, tangle, small_keys_are_busy
):
    subgraphs = [tangle, list(pairwise(range(1000, 2500))), [("x", "y")]]
    nodes_by_component = defaultdict(set)
    edges_df = create_edges_df(
        spark, [edge for subgraph in subgraphs for edge in subgraph]
    )
    for node, component in rows_of(graph.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted(build_adjacency(subgraph)) for subgraph in subgraphs
    )


def test_core_numbers_converge_quickly_on_long_chain(spark, tangle, monkeypatch):
    monkeypatch.setattr(graph, "JOBS_PER_SHORTCUT", 2)
    cycle_edges = [*pairwise(range(100, 140)), (100, 139)]
    chain_edges = pairwise([120, *range(1000, 1600)])
    edges = [*tangle, *cycle_edges, *chain_edges]
    tally_calls = []
    original_tally = graph._MessagePasser.tally
    monkeypatch.setattr(
        graph._MessagePasser,
        "tally",
        lambda *args: tally_calls.append(1) or original_tally(*args),
    )

    assert dict(
        rows_of(graph.core_numbers(create_edges_df(spark, edges)))
    ) == compute_core_numbers(edges)
    assert len(tally_calls) <= 25


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_reciprocal_core_numbers_match_reference(
    spark, request, tables, small_keys_are_busy
):
    tables_dir = request.getfixturevalue(tables)
    directed_edges = set(
        rows_of(
            run_sql(tables_dir, "SELECT calling_number, called_number FROM call_events")
        )
    )
    reciprocal_edges = [
        (source, target)
        for source, target in directed_edges
        if (target, source) in directed_edges
        and len({source, target} - {None, PLACEHOLDER_NUMBER}) == 2
    ]
    neighbours = build_adjacency(reciprocal_edges)
    expected = [
        (node, len(neighbours[node]), core)
        for node, core in compute_core_numbers(reciprocal_edges).items()
    ]
    assert_same_rows(rows_of(reciprocal_core_numbers(spark, tables_dir)), expected)


def test_triangle_counts_per_edge_with_hub(spark, tangle, small_keys_are_busy):
    edges_df = create_edges_df(spark, tangle)
    neighbours = build_adjacency(tangle)
    triangles_df = graph.count_triangles_per_link(edges_df).select(
        "source", "target", "triangles"
    )
    expected = [
        (source, target, len(neighbours[source] & neighbours[target]))
        for source, target in rows_of(edges_df)
    ]
    assert_same_rows(rows_of(triangles_df), expected)
