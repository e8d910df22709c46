"""Connected components for graphs with many small, dense clusters, such as duplicate documents.

Each task runs union-find in memory on a bounded partition of the edges, which resolves most such
clusters in one pass. The partial components are contracted, and the process repeats on the
remaining edges.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import batches
from larder.operators.joins import skew_join
from larder.storage.scratch import Scratch

EDGES_PER_TASK = 500_000


def components(
    links: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (key, label) per vertex of `links` (left, right); label is its component's min key."""
    levels = []
    for level in count():
        links, metrics = scratch.write_measured(links, links=F.count("*"))
        task_count = max(-(-metrics["links"] // edges_per_task), 1)
        if task_count == 1:
            levels.append(scratch.write(_compute_local_labels(links, F.lit(0), F.col)))
            break
        levels.append(scratch.write(_find_partial_components(links, task_count, level)))
        links = _contract_edges(links, levels[-1])

    labels_df = levels[0].select("key", "label")
    if len(levels) == 1:
        return labels_df
    for level in levels[1:]:
        next_labels_df = level.select(
            F.col("key").alias("label"), F.col("label").alias("onward")
        )
        labels_df = labels_df.join(next_labels_df, "label", "left")
        labels_df = labels_df.select(
            "key", F.coalesce("onward", "label").alias("label")
        )
    min_keys_df = labels_df.groupBy("label").agg(F.min("key").alias("name"))
    return scratch.write(
        skew_join(labels_df, min_keys_df, "label").select(
            "key", F.col("name").alias("label")
        )
    )


def _find_partial_components(links: DataFrame, task_count: int, seed: int) -> DataFrame:
    """Label each key with the lowest-ranked vertex that any task connected it to.

    Partitioning by edge spreads high-degree vertices across tasks. Ranks are random, so even a
    long chain shrinks by a constant factor.
    """
    task_id = F.pmod(F.xxhash64("left", "right"), F.lit(task_count))
    local_labels_df = _compute_local_labels(
        links, task_id, lambda side: F.xxhash64(side, F.lit(seed))
    )
    return local_labels_df.groupBy("key").agg(
        F.min_by("label", "ticket").alias("label")
    )


def _compute_local_labels(
    links: DataFrame, task_id: Column, rank_func: Callable[[str], Column]
) -> DataFrame:
    rank_columns = {f"{side}_ticket": rank_func(side) for side in ("left", "right")}
    assigned_df = links.withColumns({"task": task_id, **rank_columns})
    return batches.map_groups(
        assigned_df, "task", _join_up, "key long, label long, ticket long"
    )


def _contract_edges(links: DataFrame, labels_df: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        side_labels_df = labels_df.select(
            F.col("key").alias(side), F.col("label").alias(f"{side}_label")
        )
        links = links.join(side_labels_df, side)
    label_columns = ("left_label", "right_label")
    canonical_df = links.select(
        F.least(*label_columns).alias("left"), F.greatest(*label_columns).alias("right")
    )
    return canonical_df.where(F.col("left") != F.col("right")).distinct()


def _join_up(links: pa.RecordBatch) -> tuple:
    """Attach roots to their lowest-ranked adjacent root until no edge connects two trees."""
    ranks = np.concatenate([links["left_ticket"], links["right_ticket"]])
    ranks, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    keys = np.concatenate([links["left"], links["right"]])[first_indices]
    root = np.arange(len(keys))
    left, right = endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return keys, keys[root], ranks[root]
