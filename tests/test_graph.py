"""Test chain traversal and connected components against pure Python reference implementations."""

import random

from propmart.operators.graph import connected_components, follow_chains
from tests.support import assert_same_rows, create_df, collect_sorted


def find_terminal_node_and_depth(successors, node):
    visited = {node}
    while (node := successors[node]) in successors:
        if node in visited:
            return None, None
        visited.add(node)
    return node, len(visited)


def compute_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def test_follow_chains_handles_long_chains_branches_and_cycles(strained):
    successors = {node: node + 1 for node in range(300)}
    successors |= {node: 64 for node in range(1000, 1200)}
    successors |= {2000 + node: 2000 + (node + 1) % 37 for node in range(37)}
    successors |= {3000: 3000, 3001: 3000, 3002: 2005}
    result_df = follow_chains(
        create_df(strained, "node INT, successor INT", successors.items())
    )
    assert_same_rows(
        collect_sorted(result_df),
        [
            (node, *find_terminal_node_and_depth(successors, node))
            for node in successors
        ],
    )
    # A size estimate that compounds across iterations would stall query planning on longer chains.
    assert result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**9


def test_connected_components_of_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(150), 150)
    edges = list(zip(path, path[1:]))
    edges += [(999, leaf) for leaf in range(500, 700)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(5000, 5000), *edges[:20]]
    result_df = connected_components(create_df(spark, "a INT, b INT", edges))
    assert collect_sorted(result_df) == sorted(
        compute_connected_components(edges).items()
    )
