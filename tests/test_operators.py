"""Test operators against brute-force results, using inputs that exercise their skew handling."""

import random
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql import functions as F

from larder.operators import ordered, similarity
from tests.support import to_multiset, frame

BLOCK_SIZE = 2**ordered.BLOCK_BITS
POSITIONS = {
    "short": [1, 2, 3, 7],
    "alone": [BLOCK_SIZE],
    "across blocks": [
        *range(-3, 2),
        *range(BLOCK_SIZE - 2, 3 * BLOCK_SIZE + 2),
        5 * BLOCK_SIZE,
    ],
    "extremes": [-(2**31), 0, 2**31 - 2, 2**31 - 1],
}


@pytest.fixture
def positions(spark):
    rows = [(key, position) for key, values in POSITIONS.items() for position in values]
    return frame(spark, "key string, position int", rows).repartition(5)


def make_random_groups(seed, count, items, sizes):
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(items)]
    names = [f"item {rank}" for rank in range(items)]
    return {
        group: rng.choices(names, weights, k=rng.choice(sizes))
        for group in range(count)
    }


def make_members_df(spark, groups):
    rows = [(group, item) for group, items in groups.items() for item in items]
    return frame(spark, "group int, item string", rows)


def test_scan_carries_values_across_blocks(positions):
    position = F.col("position")
    result_df = ordered.scan(
        positions,
        ["key"],
        position,
        ordered.get_block_id(position),
        so_far=ordered.total(position),
        start=ordered.first(position),
        even_before=ordered.lag(F.when(position % 2 == 0, position)),
    )
    expected = [
        (key, value, running_total, values[0], previous if previous % 2 == 0 else None)
        for key, values in POSITIONS.items()
        for value, running_total, previous in zip(
            values, accumulate(values), [1, *values]
        )
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_scan_table_ranks_globally_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sort_cols = [F.col("id") % 7, F.col("id")]
    ranked_df = ordered.scan_table(
        session.range(500), sort_cols, rank=ordered.total(F.lit(1))
    )
    sorted_ids = sorted(range(500), key=lambda value: value % 7)
    assert dict(ranked_df.collect()) == {
        value: rank for rank, value in enumerate(sorted_ids, 1)
    }


def test_streaks_span_multiple_blocks(positions):
    def get_longest_streak(values):
        runs = groupby(enumerate(values), lambda pair: pair[1] - pair[0])
        return max(len(list(run)) for _, run in runs)

    expected = [
        (key, min(values), max(values), len(values), get_longest_streak(values))
        for key, values in POSITIONS.items()
    ]
    assert to_multiset(
        ordered.compute_streaks(positions.union(positions), ["key"], "position")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "crowded_above", [300, 4], ids=["small buckets", "crowded buckets"]
)
def test_similar_sets_reports_exact_overlaps_with_high_recall(spark, crowded_above):
    groups = make_random_groups(5, count=150, items=400, sizes=[4, 25, 40])
    for group in range(60):
        groups[200 + group] = groups[group][5:] + [f"own {group} {n}" for n in range(4)]
    common_items = [f"copied {n}" for n in range(10)]
    groups |= dict.fromkeys(range(300, 340), common_items)
    groups |= {group: [*common_items, f"own {group}"] for group in range(400, 420)}
    sets = {group: {*items} for group, items in groups.items() if len({*items}) >= 10}

    def compute_overlap(a, b):
        return len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    matches = similarity.similar_sets(
        make_members_df(spark, groups), 10, crowded_above
    ).collect()
    expected_groups = {
        a for a, b in product(sets, sets) if a != b and compute_overlap(a, b)[1] >= 0.5
    }
    assert (
        len({row.group for row in matches})
        == len(matches)
        >= 0.95 * len(expected_groups)
        > 80
    )
    for group, partner, shared_count, jaccard in matches:
        assert (
            group != partner
            and jaccard >= 0.5
            and (shared_count, jaccard) == compute_overlap(group, partner)
        )


def test_similar_sets_finds_pairs_at_threshold_when_buckets_are_fully_split(
    spark, monkeypatch
):
    # Worst case: every bucket is treated as oversized, and no set matches an anchor.
    monkeypatch.setattr(
        similarity, "_mates_or_anchors", lambda bucketed_df, *_: bucketed_df.limit(0)
    )
    groups = {
        group: [f"pair {group // 2} {n}" for n in range(10)]
        + [f"{group} {n}" for n in range(5)]
        for group in range(2000)
    }
    matches = similarity.similar_sets(
        make_members_df(spark, groups), 10, crowded_above=0
    ).collect()
    assert all((row.partner, row.similarity) == (row.group ^ 1, 0.5) for row in matches)
    assert len({row.group for row in matches}) >= 0.9 * len(groups)
