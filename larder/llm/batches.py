"""Run vectorized functions in Spark tasks, on batches limited by byte size rather than row count.

The functions take Arrow arrays and return a sequence of columns in output schema order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm import arrays

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
BATCH_BYTES = 2**20
ROW_BYTES = 256


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to `schema`."""
    typed_columns = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(typed_columns, schema)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow list array of (start, end) structs."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def flatten_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return (values, offsets), the inverse of `to_list_array`. Null lists count as empty."""
    return column.flatten(), arrays.sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `max_bytes` of text, or a single oversized row."""
    for batch in batches:
        sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in arrays.iter_slices(sizes, max_bytes)
        )


def make_struct_udf(
    func: Callable, ddl: str, **kwargs: object
) -> Callable[..., Column]:
    """Wrap `func(*columns, **kwargs)` in an Arrow UDF that returns one struct per row."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        results = [
            to_record_batch(func(*chunk.columns, **kwargs), schema)
            for chunk in split_batches([batch])
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, StructType.fromDDL(ddl))


def map_batches(
    rows: DataFrame, func: Callable, ddl: str, **kwargs: object
) -> DataFrame:
    """Flat-map the generator `func(*columns, **kwargs)` over the batches of `rows`."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from (
                to_record_batch(result, schema)
                for result in func(*batch.columns, **kwargs)
            )

    apply.__name__ = func.__name__
    return rows.mapInArrow(apply, ddl)


def map_groups(
    rows: DataFrame, key: str, func: Callable, ddl: str, **kwargs: object
) -> DataFrame:
    """Apply `func(batch, **kwargs)` to each `key` group. The caller must bound the group size."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([to_record_batch(func(batch, **kwargs), schema)])

    apply.__name__ = func.__name__
    return rows.groupBy(key).applyInArrow(apply, ddl)


def map_small_groups(
    rows: DataFrame, key: str, func: Callable, ddl: str, **kwargs: object
) -> DataFrame:
    """Apply `func(batch, offsets, **kwargs)` to batches of complete groups of an integer key.

    Use this when most groups are too small to justify the overhead of one call per group.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_groups(batches, key):
            yield to_record_batch(func(batch, offsets, **kwargs), schema)

    apply.__name__ = func.__name__
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(apply, ddl)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class. The caller must bound its size."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Buffer the last group of each sorted batch, since it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        starts = np.flatnonzero(arrays.run_start_mask(batch[key].to_numpy()))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        buffered = [batch[starts[-1] :]]
    for batch in buffered:
        yield batch, np.array([0, batch.num_rows])


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
