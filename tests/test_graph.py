"""Tests for graph algorithms against exact solutions, and the co-purchase jobs that use them."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from larder.copurchase import jobs
from larder.operators import graph
from tests.support import to_multiset, frame

EDGES_SQL = "SELECT product_a, product_b, together FROM product_pair_affinity"


def make_edges_df(spark, edges):
    return frame(spark, "left string, right string, weight long", edges)


def assert_page_rank(result_df, edges):
    """Compare (node, degree, score) rows with the solution of the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for left, right, weight in edges:
        weights[index[left], index[right]] = weights[index[right], index[left]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    names, degrees, scores = zip(*sorted(result_df.collect()))
    assert list(names) == nodes and list(degrees) == list(
        np.count_nonzero(weights, axis=0)
    )
    np.testing.assert_allclose(scores, expected_scores, rtol=1e-3)


def modularity(labels, edges):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for left, right, weight in edges if labels[left] == labels[right]
    )
    volumes = Counter()
    for left, right, weight in edges:
        volumes[labels[left]] += weight
        volumes[labels[right]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_long_chain_and_star_each_form_one_component(spark):
    chain, leaves = (
        [f"{name} {number}" for number in range(400)] for name in ("chain", "leaf")
    )
    edges = [(*pair, 1) for pair in pairwise(chain)] + [
        (leaf, "star", 1) for leaf in leaves
    ]
    expected = [(node, "chain 0", 400) for node in chain]
    expected += [(node, "leaf 0", 401) for node in [*leaves, "star"]]
    assert to_multiset(
        graph.connected_components(make_edges_df(spark, edges))
    ) == to_multiset(expected)


def test_page_rank_converges_on_bipartite_graphs(spark):
    star = [("hub", f"leaf {number}", number + 1) for number in range(60)]
    path = [(f"stop {number}", f"stop {number + 1}", 10**number) for number in range(6)]
    edges = [*star, *path, ("one", "other", 1)]
    assert_page_rank(graph.page_rank(make_edges_df(spark, edges)), edges)


def test_weakly_linked_cliques_become_communities(spark):
    cliques = [[f"{name}{number}" for number in range(6)] for name in "abcde"]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[0], right[1], 1) for left, right in pairwise(cliques[:4])]
    expected = [(node, clique[0], 6) for clique in cliques for node in clique]
    assert to_multiset(graph.communities(make_edges_df(spark, edges))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("job", [jobs.copurchase_rank, jobs.copurchase_communities])
def test_empty_input_returns_empty_result(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
