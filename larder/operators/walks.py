"""Random walk on a weighted graph, implemented as tiled sparse matrix-vector multiplication.

Nodes are hash-partitioned into bands, and the arcs (directed edges) from one band to another form
a tile. Each step shuffles one value per tile and target node, which is at most one per arc.
A skewed band, such as one containing a hub node, spreads its tiles across several tasks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators import parcels
from larder.operators.reshape import symmetrize_pairs
from larder.storage.scratch import Scratch

ARCS_PER_BAND = 2**22
EDGES_PER_TILING_TASK = 2**20

TILE_SCHEMA = "band int, to_band int, arcs binary, reached binary"
# A message holds either a tile's `inflow` to its target nodes (`reached`) or a task's score state.
MESSAGE_SCHEMA = (
    "band int, task int, reached binary, inflow binary, score binary, earlier binary"
)


@dataclass(frozen=True)
class Walk:
    """A walk where each step scores a node as `teleport` + `damping` * neighbour contributions."""

    nodes: DataFrame
    tiles: DataFrame
    tasks: dict[int, int]
    """The number of tasks per band."""
    teleport: float
    damping: float

    @classmethod
    def over(cls, edges_df: DataFrame, damping: float, scratch: Scratch) -> "Walk":
        """Partition undirected (left, right, weight) edges into bands and tiles to build a walk."""
        edges_df, graph_metrics = scratch.write_measured(
            edges_df.select("left", "right", "weight").toDF(
                "node_a", "node_b", "weight"
            ),
            arcs=2 * F.count("*"),
            weight=F.coalesce(2 * F.sum("weight"), F.lit(1)),
        )
        parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
        num_bands = (
            max(graph_metrics["arcs"] // ARCS_PER_BAND, math.isqrt(parallelism)) + 1
        )
        band_window = Window.partitionBy("band").orderBy("node")
        nodes_df = scratch.write(
            symmetrize_pairs(edges_df)
            .groupBy(F.col("node_a").alias("node"))
            .agg(
                F.count("*").alias("degree"),
                F.sum("weight").cast("double").alias("strength"),
            )
            .withColumn(
                "band", F.pmod(F.xxhash64("node"), F.lit(num_bands)).cast("int")
            )
            .withColumn("place", F.row_number().over(band_window) - 1)
        )
        band_sizes = (
            nodes_df.groupBy("band").agg(F.count("*"), F.sum("degree")).collect()
        )
        tasks_per_band = {
            band: max(round(num_arcs / ARCS_PER_BAND), 1)
            for band, _, num_arcs in band_sizes
        }
        tiles_df = _build_tiles(
            edges_df,
            nodes_df,
            max(graph_metrics["arcs"] // EDGES_PER_TILING_TASK + 1, parallelism),
        )
        num_tasks = F.get(
            F.lit([tasks_per_band.get(band, 1) for band in range(num_bands)]), "band"
        )
        return cls(
            nodes_df.withColumns(
                {
                    "share": F.col("strength") / graph_metrics["weight"],
                    "tasks": num_tasks,
                }
            ),
            scratch.write(tiles_df.withColumn("task", F.col("to_band") % num_tasks)),
            tasks_per_band,
            (1 - damping) / max(sum(num_nodes for _, num_nodes, _ in band_sizes), 1),
            damping,
        )

    def start(self) -> DataFrame:
        """Return initial messages that set each node's inflow to its share of the total weight."""

        def build_initial_message(key: tuple, nodes: pa.Table) -> pa.Table:
            inflow = nodes.sort_by("place")["share"].to_numpy().tobytes()
            nulls = pa.nulls(1, pa.binary())
            message = {
                "reached": nulls,
                "inflow": [inflow],
                "score": nulls,
                "earlier": nulls,
            }
            return pa.table({"band": [key[0]], "task": [key[1]], **message})

        task = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
        replicated_df = self.nodes.select("band", task, "place", "share")
        return replicated_df.groupBy("band", "task").applyInArrow(
            build_initial_message, MESSAGE_SCHEMA
        )

    def step(self, messages: DataFrame, extrapolation_factor: float) -> DataFrame:
        """Aggregate messages, extrapolate from the scores two steps back, and emit new messages."""
        tasks_per_band, aggregate_messages, (_, deserialize) = (
            self.tasks,
            self._receiver(),
            _make_array_serde(),
        )
        schema = pa.schema(
            [(name, pa.int32()) for name in ("band", "task")]
            + [
                (name, pa.binary())
                for name in ("reached", "inflow", "score", "earlier")
            ]
        )

        def propagate_scores(
            key: tuple, tiles: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            updated, current, previous = aggregate_messages(incoming)
            scores = previous + extrapolation_factor * (updated - previous)
            state = {"score": scores.tobytes(), "earlier": current.tobytes()}
            outgoing = [{"band": key[0].as_py(), "task": key[1].as_py(), **state}]
            for tile in tiles.to_pylist():
                arcs, target_band = deserialize(tile["arcs"]), tile["to_band"]
                normalized_scores = (
                    scores[np.cumsum(arcs["sources"])] / arcs["strength"]
                ).repeat(arcs["fan"])
                inflow = np.bincount(
                    arcs["target"], normalized_scores * arcs["weight"]
                ).tobytes()
                message = {
                    "band": target_band,
                    "reached": tile["reached"],
                    "inflow": inflow,
                }
                outgoing += [
                    {**message, "task": task}
                    for task in range(tasks_per_band[target_band])
                ]
            return pa.Table.from_pylist(outgoing, schema)

        by_task = self.tiles.groupBy("band", "task").cogroup(
            messages.groupBy("band", "task")
        )
        return by_task.applyInArrow(propagate_scores, MESSAGE_SCHEMA)

    def scores(self, messages: DataFrame) -> DataFrame:
        """Return (node, degree, share, earlier, walked): scores before and after the last step."""
        aggregate_messages = self._receiver()

        def attach_scores(nodes: pa.Table, incoming: pa.Table) -> pa.Table:
            updated, current, _ = aggregate_messages(incoming)
            sorted_nodes = nodes.sort_by("place").select(["node", "degree", "share"])
            return sorted_nodes.append_column("earlier", [current]).append_column(
                "walked", [updated]
            )

        nodes_df = self.nodes.select("node", "degree", "share", "band", "place")
        schema = f"{nodes_df.schema[:3].toDDL()}, earlier double, walked double"
        messages_by_band = messages.where(F.col("task") == 0).groupBy("band")
        return (
            nodes_df.groupBy("band")
            .cogroup(messages_by_band)
            .applyInArrow(attach_scores, schema)
        )

    def _receiver(self) -> Callable:
        teleport, damping, (_, deserialize) = (
            self.teleport,
            self.damping,
            _make_array_serde(),
        )

        def aggregate_messages(
            incoming: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return a band's updated (not extrapolated), current and previous scores."""
            messages = incoming.to_pylist()
            state = next((message for message in messages if message["score"]), None)
            if state is None:
                return (teleport + damping * np.frombuffer(messages[0]["inflow"]),) * 3
            current = np.frombuffer(state["score"])
            previous = np.frombuffer(state["earlier"])
            inflow = np.zeros_like(current)
            for message in messages:
                if message["inflow"]:
                    node_indices = np.cumsum(deserialize(message["reached"])["gaps"])
                    inflow[node_indices] += np.frombuffer(message["inflow"])
            return teleport + damping * inflow, current, previous

        return aggregate_messages


def _make_array_serde() -> tuple[Callable, Callable]:
    """Return (serialize, deserialize) for named arrays; nested so executors don't need larder."""

    def serialize(**arrays: np.ndarray) -> bytes:
        table = pa.table({name: pa.array([values]) for name, values in arrays.items()})
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, use_byte_stream_split=True, **options)
        return sink.getvalue().to_pybytes()

    def deserialize(payload: bytes) -> dict[str, np.ndarray]:
        table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
        return {name: table[name][0].values.to_numpy() for name in table.column_names}

    options = parcels.PARQUET_OPTIONS
    return serialize, deserialize


def _build_tiles(
    edges_df: DataFrame, nodes_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Build `TILE_SCHEMA` rows with delta-encoded node indices and tile-local target indices."""
    serialize, _ = _make_array_serde()

    def encode_tiles(batches: parcels.Batches) -> parcels.Batches:
        if not (buffer := list(batches)):
            return
        sort_keys = [
            (name, "ascending") for name in ("band_a", "band_b", "place_a", "place_b")
        ]
        arcs_pdf = (
            pa.Table.from_batches(buffer)
            .combine_chunks()
            .sort_by(sort_keys)
            .to_pandas()
        )
        for (source_band, target_band), tile_pdf in arcs_pdf.groupby(
            ["band_a", "band_b"]
        ):
            sources, offsets, out_degrees = np.unique(
                tile_pdf["place_a"], return_index=True, return_counts=True
            )
            targets, local_targets = np.unique(tile_pdf["place_b"], return_inverse=True)
            arcs_payload = serialize(
                sources=np.diff(sources, prepend=0),
                strength=tile_pdf["strength_a"].to_numpy()[offsets],
                fan=out_degrees,
                target=local_targets,
                weight=tile_pdf["weight"].to_numpy(),
            )
            band_cols = [
                pa.array([band], pa.int32()) for band in (source_band, target_band)
            ]
            payload_cols = [
                [arcs_payload],
                [serialize(gaps=np.diff(targets, prepend=0))],
            ]
            yield pa.record_batch(
                band_cols + payload_cols, names=["band", "to_band", "arcs", "reached"]
            )

    node_lookup_df = nodes_df.select("node", "band", "place", "strength")
    for suffix in "ab":
        endpoint_df = node_lookup_df.toDF(
            *(f"{name}_{suffix}" for name in node_lookup_df.columns)
        )
        edges_df = edges_df.join(endpoint_df, f"node_{suffix}").drop(f"node_{suffix}")
    arcs_df = symmetrize_pairs(
        edges_df.withColumn("weight", F.col("weight").cast("double"))
    ).drop("strength_b")
    return parcels.map_by_key(
        arcs_df, num_partitions, F.struct("band_a", "band_b"), encode_tiles, TILE_SCHEMA
    )
