"""Test the block-partitioned random walk used by PageRank. All graphs are synthetic."""

from itertools import combinations

from larder.operators import graph, walks
from larder.storage.scratch import Scratch
from tests.test_graph import make_edges_df, assert_page_rank


def test_step_emits_one_value_per_node_and_band_instead_of_per_edge(spark):
    edges = [
        (str(src), str(dst), src + dst) for src, dst in combinations(range(200), 2)
    ]
    with Scratch(spark, "walk") as scratch:
        walk = walks.Walk.over(make_edges_df(spark, edges), 0.85, scratch)
        messages = walk.step(walk.start(), 1.0).collect()
    assert sum(len(message.inflow or b"") for message in messages) == 8 * 200 * len(
        walk.tasks
    )


def test_band_with_high_degree_node_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(walks, "ARCS_PER_BAND", 40)
    edges = [("hub", f"leaf {i}", i + 1) for i in range(150)]
    edges += [("leaf 0", "leaf 1", 3), ("one", "other", 1)]
    with Scratch(spark, "walk") as scratch:
        assert (
            max(
                walks.Walk.over(
                    make_edges_df(spark, edges), 0.85, scratch
                ).tasks.values()
            )
            >= 4
        )
    assert_page_rank(graph.page_rank(make_edges_df(spark, edges)), edges)
