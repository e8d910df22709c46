"""Repartition narrow rows in compressed batches to reduce shuffle size.

Spark shuffles row by row, so rows of just a few IDs take several times their Parquet size. Here
each task serializes its rows for a target partition into a single Parquet payload instead.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# A task flushes its buffer whenever it reaches this size.
MAX_BUFFER_BYTES = 64 * 2**20
# With more partitions, a payload has too few rows to amortize its Parquet footer.
MAX_PARTITIONS = 8192

PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def repartition(df: DataFrame, num_partitions: int, key: Column | str) -> DataFrame:
    """Hash-partition `df` by `key` into `num_partitions`, matching Spark's bucket assignment."""
    return map_by_key(
        df, num_partitions, key, lambda batches: batches, df.schema.toDDL()
    )


def map_by_key(
    df: DataFrame,
    num_partitions: int,
    key: Column | str,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Like `df.repartition(num_partitions, key).mapInArrow(func, schema)`, but shuffles less."""
    if num_partitions > MAX_PARTITIONS:
        return df.repartition(num_partitions, key).mapInArrow(func, schema)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def serialize_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks().sort_by("_partition")
        partition_ids, row_counts = np.unique(
            table["_partition"].to_numpy(), return_counts=True
        )
        data = table.drop_columns("_partition")
        payloads = []
        for offset, row_count in zip(np.cumsum(row_counts) - row_counts, row_counts):
            sink = pa.BufferOutputStream()
            pq.write_table(data.slice(offset, row_count), sink, **PARQUET_OPTIONS)
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            [partition_ids, pa.array(payloads)], names=["partition", "parcel"]
        )

    def serialize_batches(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= MAX_BUFFER_BYTES:
                yield serialize_buffer(buffer)
                buffer, buffer_bytes = [], 0
        if buffer_bytes:
            yield serialize_buffer(buffer)

    def deserialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for payload in batch["parcel"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield from parquet_file.read(use_threads=False).to_batches()

    return (
        df.withColumn("_partition", F.pmod(F.hash(key), F.lit(num_partitions)))
        .mapInArrow(serialize_batches, "partition int, parcel binary")
        .repartitionById(num_partitions, "partition")
        .mapInArrow(lambda batches: func(deserialize_batches(batches)), schema)
    )
