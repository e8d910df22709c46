"""Helpers for writing micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.session import default_settings
from larder.sources.parquet import stream_source
from larder.storage.scratch import Scratch
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """The landing directory for streaming sources, with batch size and trigger settings."""

    folder: str
    files_per_batch: int = 1000
    every: str | None = None
    """The trigger interval, e.g. '1 minute'. If unset, the job processes available data and stops."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return stream_source(spark, self.folder, name, self.files_per_batch)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop redelivered line events. Uses no watermark, which would also drop late originals."""
    return events.dropDuplicates(["event_id", "received_at"])


def start(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Warehouse], object],
    warehouse: Warehouse,
    landing: LandingZone,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch and checkpoints in the warehouse.

    Spark replays an interrupted batch on restart. The warehouse passed to `write_batch` records the
    batch ID with each commit, so `Table.already_written` can detect writes that already succeeded.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, warehouse.with_notes({f"stream {name}": batch_id}))

    trigger = (
        {"processingTime": landing.every} if landing.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
    )
    with default_settings(warehouse.spark, STATE_SETTINGS):
        return writer.start()


@contextmanager
def staged(batch: DataFrame, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Materialize a micro-batch as a DataFrame of known size, for repeated reads or joins.

    A stateful stream's own session has adaptive query execution off, so it cannot split skewed keys.
    """
    with Scratch(warehouse.spark, "batch") as scratch:
        yield scratch.write(batch)


def append_idempotent(table: Table, df: DataFrame) -> None:
    """Append a batch, unless a previous attempt already committed it."""
    if not table.already_written():
        table.append(df)


def merge_counts_idempotent(
    table: Table, counts: DataFrame, key_columns: Sequence[str]
) -> None:
    """Add a batch's counts to the stored totals, unless a previous attempt already committed them."""
    if table.already_written():
        return
    if table.exists():
        sum_exprs = [
            (F.col(f"batch.{name}") + F.coalesce(f"stored.{name}", F.lit(0))).alias(
                name
            )
            for name in counts.columns
            if name not in key_columns
        ]
        joined_df = counts.alias("batch").join(
            table.read().alias("stored"), list(key_columns), "left"
        )
        counts = joined_df.select(*key_columns, *sum_exprs)
    table.upsert(counts, key_columns)
