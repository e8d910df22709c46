"""Tests for the data shuffled during community detection. All rows are synthetic."""

import random
from itertools import combinations

from larder.layers import star
from larder.layers.tables import Tables
from larder.operators import graph
from tests.support import to_multiset, frame, make_line, order, write_sources

EDGES_SCHEMA = "left string, right string, weight int"


def test_sweep_receives_only_current_and_best_community_per_node(spark, monkeypatch):
    candidate_counts = []
    original_sweep = graph._sweep

    def sweep_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_sweep(candidates, *args)

    monkeypatch.setattr(graph, "_sweep", sweep_spy)
    rng = random.Random(1)
    edges = [
        (*pair, rng.randrange(1, 10**6)) for pair in combinations("abcdefghijkl", 2)
    ]
    assert (
        graph.communities(frame(spark, EDGES_SCHEMA, edges), min_gain=1).count() == 12
    )
    assert candidate_counts[0] == 24


def test_splitting_hubs_across_tasks_preserves_communities(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_ABOVE", 2)
    monkeypatch.setattr(graph, "ROUTES_PER_TASK", 8)
    cliques = [[f"{name}{number}" for number in range(5)] for name in "abc"]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("a0", "b1", 1), ("b0", "c1", 1)]
    expected = [(node, clique[0], 5) for clique in cliques for node in clique]
    assert to_multiset(
        graph.communities(frame(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(expected)


def test_fact_keys_joins_only_small_subset_of_lines(spark, tmp_path, monkeypatch):
    orders = [order(n) for n in [*range(500), 7, 7, None]] + [
        order(500, eval_set="train")
    ]
    lines = [
        make_line(n, product_id)
        for n in [*range(2, 503), None]
        for product_id in ("tea", "tea", "jam", None)
    ]
    data_dir = write_sources(
        tmp_path, raw_orders=orders, raw_order_products_prior=lines
    )
    tables = Tables(spark, data_dir)
    join_inputs = []
    original_join = star.fact_order_lines
    expected = to_multiset(tables.fact.select("order_id", "product_id"))
    monkeypatch.setattr(
        star,
        "fact_order_lines",
        lambda *dfs: join_inputs.extend(dfs) or original_join(*dfs),
    )
    assert to_multiset(tables.fact_keys()) == expected
    assert join_inputs[0].count() < 150
