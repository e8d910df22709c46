"""Algorithms on undirected graphs, given as (left, right, weight) with one row per edge.

Each iteration sends messages along edges and aggregates them, splitting high-degree nodes across
tasks. Intermediate results are checkpointed to shared storage so that they survive executor loss.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import sum_columns
from larder.operators import parcels
from larder.operators.joins import skew_join
from larder.operators.reshape import symmetrize_pairs
from larder.operators.walks import Walk
from larder.storage.scratch import Scratch, materialize

HOPS_PER_CONTRACTION = 4
PAGERANK_CHECKPOINT_INTERVAL = 6
MAX_PAGERANK_ITERATIONS = 600

# Moving all neighbors simultaneously can oscillate forever, so each sweep skips some nodes.
MOVING_PERCENT = 85
MIN_MODULARITY_GAIN = 0.01

ROUTES_PER_TASK = 2**19
# Nodes above this degree are hubs, and get one salt bucket for every HUB_ABOVE neighbors.
HUB_ABOVE = 2**17


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label, size), with each component's smallest node as label and its node count.

    Each node takes the label of the node with the lowest seeded hash within a few hops, then the
    graph is contracted, until no edges remain. Even a long chain shrinks by a constant factor per round.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        arcs = scratch.write(_to_directed_edges(edges).drop("weight"))
        levels = []
        for level in count():
            levels.append(scratch.write(_propagate_min_hash(arcs, level)))
            contracted = (
                _contract_graph(arcs, levels[-1])
                .where(F.col("src") != F.col("dst"))
                .distinct()
            )
            arcs, metrics = scratch.write_measured(contracted, arcs=F.count("*"))
            if not metrics["arcs"]:
                return materialize(_resolve_labels(levels))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return weighted PageRank as (node, degree, score), each score within a relative `tolerance`.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev acceleration applies
    and needs a third of power iteration's worst-case steps. The convergence check guarantees the
    error bound: a residual of at most e(1 - damping)(1/n + weight share) at every node implies an
    error of at most e(score + weight share).
    """
    with Scratch(edges.sparkSession, "page-rank") as scratch:
        walk = Walk.over(edges, damping, scratch)
        weight_share = F.col("share")
        delta = F.abs(F.col("walked") - F.col("earlier"))
        residual = delta / (walk.teleport + (1 - damping) * weight_share)

        # The first step only propagates the initial scores.
        messages, coefficients = walk.start(), chain([1.0], _chebyshev_weights(damping))
        for _ in range(0, MAX_PAGERANK_ITERATIONS, PAGERANK_CHECKPOINT_INTERVAL):
            for coefficient in islice(coefficients, PAGERANK_CHECKPOINT_INTERVAL):
                messages = walk.step(messages, coefficient)
            messages = scratch.write(messages)
            state, maxima = scratch.write_measured(
                walk.scores(messages),
                residual=F.coalesce(F.max(residual), F.lit(0.0)),
                share=F.coalesce(
                    F.max(F.try_divide(weight_share, F.abs("walked"))), F.lit(0.0)
                ),
            )
            if (
                maxima["residual"] * (1 + maxima["share"] * (1 + tolerance))
                <= tolerance
            ):
                return materialize(
                    state.select("node", "degree", F.col("walked").alias("score"))
                )
    raise ArithmeticError(
        f"PageRank did not reach {tolerance} in {MAX_PAGERANK_ITERATIONS} steps"
    )


def communities(edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN) -> DataFrame:
    """Detect communities with the Louvain method and return (node, label, size).

    Nodes move to the neighboring community with the highest modularity gain, then communities are
    contracted into the nodes of a smaller graph. Each loop stops when its gain is below `min_gain`.
    """
    with Scratch(edges.sparkSession, "communities") as scratch:
        arcs = scratch.write(_to_directed_edges(edges))
        levels = []
        while True:
            labels, gain = _optimize_modularity(arcs, scratch, min_gain)
            levels.append(labels)
            if gain < min_gain:
                return materialize(_resolve_labels(levels))
            contracted = (
                _contract_graph(arcs, labels)
                .groupBy("src", "dst")
                .agg(*sum_columns("weight"))
            )
            arcs = scratch.write(contracted)


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.col("left").alias("end_a"), F.col("right").alias("end_b"), "weight"
    )
    return symmetrize_pairs(endpoints).toDF("src", "dst", "weight")


def _build_self_loops(nodes: DataFrame) -> DataFrame:
    """Build a zero-weight self-loop for each node so that it receives its own state."""
    return nodes.select("src", F.col("src").alias("dst"), F.lit(0).alias("weight"))


def _contract_graph(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ("src", "dst"):
        arcs = (
            arcs.join(labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return arcs


def _resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve (node, label) through all levels and relabel each group with its smallest node."""
    labels = levels[0].toDF("node", "label")
    for level in levels[1:]:
        joined = labels.join(level.toDF("label", "next"), "label", "left")
        labels = joined.select("node", F.coalesce("next", "label").alias("label"))
    groups = labels.groupBy("label").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return skew_join(labels, groups, "label").select(
        "node", F.col("name").alias("label"), "size"
    )


def _propagate_min_hash(arcs: DataFrame, seed: int) -> DataFrame:
    messages = arcs.withColumn("label", F.col("src"))
    for _ in range(HOPS_PER_CONTRACTION):
        candidates = messages.select(
            F.explode(F.array("src", "dst")).alias("src"), "label"
        )
        sort_key = F.struct(F.xxhash64("label", F.lit(seed)), "label")
        labels = candidates.groupBy("src").agg(
            F.min_by("label", sort_key).alias("label")
        )
        messages = skew_join(arcs, labels, "src")
    return labels


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    coefficient = 2.0
    while True:
        coefficient = 1 / (1 - spectral_radius**2 * coefficient / 4)
        yield coefficient


def _optimize_modularity(
    arcs: DataFrame, scratch: Scratch, min_gain: float
) -> tuple[DataFrame, float]:
    """Sweep until modularity converges; return the best (node, label) and its gain over singletons."""
    self_loop_weight = F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(
        0
    )
    nodes = arcs.groupBy("src").agg(
        F.sum("weight").alias("strength"),
        F.sum(self_loop_weight).alias("inner"),
        F.ceil(F.count("*") / HUB_ABOVE).cast("int").alias("parts"),
    )
    state, graph_metrics = scratch.write_measured(
        nodes.withColumn("label", F.col("src")),
        weight=F.coalesce(F.sum("strength"), F.lit(1)),
    )
    num_cores = arcs.sparkSession.sparkContext.defaultParallelism
    tasks = max(arcs.count() // ROUTES_PER_TASK + 1, num_cores)
    history = []
    with _cache_partitioned_edges(arcs, state, tasks) as edges:
        for sweep in count():
            candidates = _get_candidate_communities(
                edges, state, graph_metrics["weight"], tasks
            )
            next_state, pre_move_metrics = scratch.write_measured(
                _sweep(candidates, state, graph_metrics["weight"], sweep),
                modularity=F.coalesce(F.sum("modularity"), F.lit(0.0)),
            )
            history.append((pre_move_metrics["modularity"], state))
            if sweep and history[-1][0] - history[-2][0] < min_gain:
                modularity, best_state = max(history, key=lambda entry: entry[0])
                return best_state.select("src", "label"), modularity - history[0][0]
            state = next_state.drop("modularity")


@contextmanager
def _cache_partitioned_edges(
    arcs: DataFrame, nodes: DataFrame, tasks: int
) -> Iterator[DataFrame]:
    """Cache edges and self-loops partitioned by (dst, part) to avoid shuffling them every sweep."""
    edges = arcs.unionByName(_build_self_loops(nodes))
    hubs = materialize(nodes.where("parts > 1"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            hubs.select("src", "parts").toDF(endpoint, f"{endpoint}_parts"),
            endpoint,
            "left",
        )
    edges = (
        edges.fillna(1, ["src_parts", "dst_parts"])
        .withColumn("part", F.pmod(F.hash("src"), F.col("dst_parts")))
        .drop("dst_parts")
        .repartition(tasks, "dst", "part")
        .persist()
    )
    try:
        # Spark's planner only uses a cache's partitioning once the cache is materialized.
        edges.count()
        yield edges
    finally:
        edges.unpersist()


def _get_candidate_communities(
    edges: DataFrame, state: DataFrame, total: float, tasks: int
) -> DataFrame:
    """Return (src, target, volume, nodes, weight) for each node's community and best alternatives.

    A task that sees only part of a salted hub cannot rank its candidates, so it emits all of them.
    """
    community_stats = state.groupBy("label").agg(
        F.sum("strength").cast("double").alias("volume"), F.count("*").alias("nodes")
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    targets = skew_join(state, community_stats, "label").select(
        F.col("src").alias("dst"),
        salt,
        F.col("label").alias("target"),
        "volume",
        "nodes",
    )
    candidate_cols = ["src", "target", "volume", "nodes"]
    messages = edges.join(targets, ["dst", "part"]).select(
        *candidate_cols,
        F.col("weight").cast("double"),
        "src_parts",
        (F.col("src") == F.col("dst")).alias("own"),
    )

    def aggregate_messages(buffer: list[pa.RecordBatch]) -> pa.Table:
        groups = pa.Table.from_batches(buffer).group_by(
            [*candidate_cols, "src_parts"], use_threads=False
        )
        sums = groups.aggregate([("weight", "sum"), ("own", "any")])
        return sums.rename_columns({"weight_sum": "weight", "own_any": "own"}).select(
            columns
        )

    def prune_candidates(batches: parcels.Batches) -> parcels.Batches:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(pa.record_batch(batch.columns, names=columns))
            pending_rows += batch.num_rows
            if pending_rows > 2 * ROUTES_PER_TASK:
                buffer = aggregate_messages(buffer).to_batches()
                pending_rows = 0
        if not buffer:
            return
        candidates = aggregate_messages(buffer)
        node_indices = (
            candidates["src"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        weight, volume, is_current = (
            candidates[name].to_numpy() for name in ("weight", "volume", "own")
        )
        weight_share = np.bincount(node_indices, weight) / total
        gain = np.where(
            is_current, -np.inf, weight - weight_share[node_indices] * volume
        )
        best_gain = np.full(len(weight_share), -np.inf)
        np.maximum.at(best_gain, node_indices, gain)
        keep_mask = (
            is_current
            | (gain == best_gain[node_indices])
            | (candidates["src_parts"].to_numpy() > 1)
        )
        yield from candidates.filter(keep_mask).select(
            [*candidate_cols, "weight"]
        ).to_batches(2**16)

    columns = messages.columns
    schema = messages.select(*candidate_cols, "weight").schema.toNullable().toDDL()
    salted_key = F.struct("src", F.pmod(F.hash("target"), F.col("src_parts")))
    # Sorted by target community, the messages compress to little more than their src column.
    return parcels.map_by_key(
        messages.sortWithinPartitions("target"),
        tasks,
        salted_key,
        prune_candidates,
        schema,
    )


def _sweep(options: DataFrame, state: DataFrame, total: float, seed: int) -> DataFrame:
    """Run one local-moving pass; return each node's new state and pre-move modularity contribution."""
    options = options.join(state, "src")
    is_current = F.col("target") == F.col("label")
    weight_share = F.col("strength") / total
    excess_weight = F.col("weight") - weight_share * F.col("volume")
    gain = excess_weight - F.when(
        is_current, F.col("inner") - weight_share * F.col("strength")
    ).otherwise(0)
    best_moves = options.groupBy(*state.columns).agg(
        F.max(
            F.struct(gain, is_current, F.xxhash64("target"), "target", "nodes")
        ).alias("best"),
        F.max(F.when(is_current, F.col("nodes"))).alias("nodes"),
        F.max(F.when(is_current, excess_weight / total)).alias("modularity"),
    )
    # If two singletons choose each other, only one may move; otherwise they would just swap labels.
    singleton_can_move = (F.col("best.nodes") > 1) | (
        F.xxhash64("best.target") > F.xxhash64("label")
    )
    is_sampled = F.pmod(F.xxhash64("src", F.lit(seed)), F.lit(100)) < MOVING_PERCENT
    should_move = F.when(F.col("nodes") == 1, singleton_can_move).otherwise(is_sampled)
    new_label = F.when(should_move, F.col("best.target")).otherwise(F.col("label"))
    return best_moves.withColumn("label", new_label).select(
        *state.columns, "modularity"
    )
