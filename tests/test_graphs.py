"""Tests for the graph algorithms and the navigation jobs built on them."""

import random
from collections import Counter

import numpy as np
import pytest

from hitboard import tuning
from hitboard.operators.graphs import (
    resolve_chains,
    connected_components,
    page_rank,
    shortest_paths,
)
from hitboard.plans.visits import click_depth_from_home, page_importance
from tests import brute_force
from tests.support import assert_rows_equal, create_df, read_table_rows

EDGES_SCHEMA = "src int, dst int"


def exact_page_rank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[nodes.index(source), nodes.index(target)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def breadth_first_search(edges, start):
    visited, depth = {start: (0, None)}, 0
    while frontier := [
        (dst, src)
        for src, dst in edges
        if dst not in visited and visited.get(src, (None,))[0] == depth
    ]:
        depth += 1
        for node, predecessor in sorted(frontier):
            visited.setdefault(node, (depth, predecessor))
    return visited


def test_page_importance_converges_to_exact_page_rank(spark, odd_tables):
    edges = [
        transition[:2]
        for transition in brute_force.transitions(
            read_table_rows(odd_tables, "log_entries")
        )
    ]

    assert dict(page_importance(spark, odd_tables).collect()) == pytest.approx(
        exact_page_rank(edges, 0.85), abs=1e-8
    )


def test_page_rank_handles_salted_hub_dangling_nodes_and_rank_sink(spark, set_limit):
    set_limit(tuning.TASK_ROWS, 50)
    edges = [(0, leaf) for leaf in range(1, 600)] + [
        (1, 0),
        (2, 0),
        (2, 0),
        (2, 700),
        (700, 701),
        (701, 700),
    ]
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in Counter(edges).items()],
        f"{EDGES_SCHEMA}, weight int",
    )

    assert dict(page_rank(edges_df, damping=0.4).collect()) == pytest.approx(
        exact_page_rank(edges, 0.4), abs=1e-8
    )


def test_page_rank_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(create_df(spark, [], f"{EDGES_SCHEMA}, weight int"), damping=1)


def test_click_depth_matches_breadth_first_search(spark, tables):
    entries = read_table_rows(tables, "log_entries")
    paths = breadth_first_search(
        [transition[:2] for transition in brute_force.transitions(entries)], "/"
    )
    view_counts = Counter(view["url"] for view in brute_force.page_views(entries))

    expected = [
        (url, *paths.get(url, (None, None)), count)
        for url, count in view_counts.items()
    ]
    assert_rows_equal(click_depth_from_home(spark, tables), expected)


def test_shortest_paths_have_no_depth_limit(spark):
    edges = [(node, node + 1) for node in range(20)] + [
        (0, 30),
        (30, 2),
        (9, 3),
        (40, 0),
        (5, 5),
        (20, 0),
    ]

    paths_df = shortest_paths(
        create_df(spark, edges, EDGES_SCHEMA), create_df(spark, [(0,)], "node int")
    )

    assert_rows_equal(
        paths_df,
        [(node, *path) for node, path in breadth_first_search(edges, 0).items()],
    )


@pytest.mark.parametrize("broadcast_bytes", [tuning.BROADCAST_BYTES.default, 0])
def test_shortest_paths_handle_duplicate_sources_and_null_endpoints(
    spark, set_limit, broadcast_bytes
):
    set_limit(tuning.BROADCAST_BYTES, broadcast_bytes)
    edges_df = create_df(
        spark,
        [(2, 3), (1, 3), (1, 3), (1, 2), (3, 4), (3, None), (None, None), (None, 5)],
        EDGES_SCHEMA,
    )

    paths_df = shortest_paths(
        edges_df, create_df(spark, [(1,), (2,), (2,), (9,)], "node int")
    )

    assert_rows_equal(
        paths_df, [(1, 0, None), (2, 0, None), (9, 0, None), (3, 1, 1), (4, 2, 3)]
    )


@pytest.mark.parametrize("small_graph", [0, 5000])
def test_connected_components_of_long_chain_star_self_loop_and_pair(
    spark, set_limit, small_graph
):
    set_limit(tuning.SMALL_GRAPH_EDGES, small_graph)
    set_limit(tuning.TASK_ROWS, 100)
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1800)),
        (2000, 2000),
        (3000, 3001),
    ]

    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, edges, EDGES_SCHEMA)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(range(1000, 1800)),
        [2000],
        [3000, 3001],
    ]


def test_chains_resolve_to_terminal_node_unless_they_reach_a_cycle(spark):
    length = 216
    chain_edges = [(node, node + 1) for node in range(length)]
    cycle_edges = [
        (500, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (610, 600),
        (611, 610),
    ]

    resolved_df = resolve_chains(
        create_df(spark, chain_edges + cycle_edges, EDGES_SCHEMA)
    )

    assert_rows_equal(
        resolved_df, [(node, length, length - node) for node in range(length)]
    )
