"""Test graph algorithms against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from quayflow.operators import graphs
from quayflow.operators.components import connected_components
from quayflow.operators.graphs import page_rank, shortest_paths
from quayflow.queries.shipping import linked_shipments, port_importance
from quayflow.settings import EDGES_PER_TASK
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_data_dir,
    make_df,
    find_connected_components,
    settings,
    fetch_sql_rows,
)

EDGE_SCHEMA = "src string, dst string"
parametrize_partitioning = pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF], ids=["one_part", "many_parts"]
)


def solve_pagerank(edges: list[tuple], damping: float) -> dict[str, float]:
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def test_shortest_paths(spark):
    edges = [tuple(edge) for edge in "ab ab bc ca cd de ae ee xy".split()]
    hops = dict.fromkeys(edges, 1)
    for via, src, dst in itertools.product("abcdexy", repeat=3):
        if (src, via) in hops and (via, dst) in hops:
            hops[src, dst] = min(
                hops.get((src, dst), 99), hops[src, via] + hops[via, dst]
            )
    result_df = shortest_paths(make_df(spark, edges, EDGE_SCHEMA))
    assert_same_rows(
        result_df,
        [(src, dst, count) for (src, dst), count in hops.items() if src != dst],
    )


@pytest.mark.parametrize("edges_per_task", [1, 100])
def test_page_rank_with_dangling_node(spark, edges_per_task):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "a", 5)]
    with (
        settings(spark, {EDGES_PER_TASK.name: edges_per_task}),
        mock.patch.object(
            graphs, "materialize", wraps=graphs.materialize
        ) as materialize_spy,
    ):
        ranks_df = page_rank(
            make_df(spark, edges, f"{EDGE_SCHEMA}, weight long"), tolerance=1e-5
        )
    scores = dict(ranks_df.select("node", "score").collect())
    assert (
        scores == pytest.approx(solve_pagerank(edges, 0.85))
        and materialize_spy.call_count <= 12
    )
    assert_same_rows(
        ranks_df.drop("score"), [("a", 7, 4), ("b", 3, 2), ("c", 1, 0), ("d", 0, 5)]
    )


@parametrize_partitioning
def test_connected_components_of_chain_star_and_pairs(spark, limits):
    chain = [f"c{i}" for i in random.Random(1).sample(range(40), 40)]
    star = [("hub", f"s{i}") for i in range(30)]
    edges = [*itertools.pairwise(chain), *star, ("x", "y"), ("z", "z")]
    with settings(spark, limits):
        result = connected_components(make_df(spark, edges, EDGE_SCHEMA)).collect()
    labels = {row.component for row in result}
    components = [
        [row.node for row in result if row.component == label] for label in labels
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_graphs_without_edges(spark):
    empty_df = make_df(spark, [], f"{EDGE_SCHEMA}, weight long")
    for algorithm in (shortest_paths, page_rank, connected_components):
        assert algorithm(empty_df).isEmpty()


def test_port_importance(spark):
    lanes = fetch_sql_rows(
        get_data_dir("sf0.01"),
        """SELECT origin_port, destination_port, count(DISTINCT shipment_id) FROM shipments
           WHERE origin_port <> destination_port GROUP BY ALL""",
    )
    ports = port_importance(spark, get_data_dir("sf0.01")).collect()
    scores = {row.port: row.score for row in ports}
    assert scores == pytest.approx(solve_pagerank(lanes, 0.85), rel=1e-10)
    for port, _, inbound, outbound in ports:
        assert inbound == sum(weight for _, dst, weight in lanes if dst == port)
        assert outbound == sum(weight for src, _, weight in lanes if src == port)


@pytest.mark.parametrize("data", ["awkward", "provided"])
def test_linked_shipments(spark, awkward_extract, data):
    data_dir = awkward_extract if data == "awkward" else get_data_dir("sf0.001")
    shipment_links = fetch_sql_rows(
        data_dir,
        """SELECT list(shipment_id) FROM movements
           WHERE container_id <> 'XXXU0000000' AND shipment_id <> 'EMPTY-REPO' GROUP BY container_id
           UNION ALL SELECT DISTINCT [shipment_id] FROM movements""",
    )
    groups = find_connected_components([shipments for (shipments,) in shipment_links])
    assert Counter(map(len, groups))[1] < len(groups)
    expected = [
        (shipment, min(group), len(group)) for group in groups for shipment in group
    ]
    assert_same_rows(linked_shipments(spark, data_dir), expected)
