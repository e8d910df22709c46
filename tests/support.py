"""Helpers for comparing results and for building small source tables."""

import datetime
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.definitions import prepend_dependencies
from larder.sources import schemas
from larder.sources.parquet import source_path
from larder.storage.files import Journal

FEED_START = datetime.datetime(2025, 6, 1, tzinfo=datetime.UTC)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with the source tables in `data_dir` as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in schemas.SCHEMAS_BY_TABLE:
            path = Path(source_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query over the source tables and SQL definitions, and return its rows as tuples."""
    columns = run_sql(data_dir, prepend_dependencies(query)).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that schema and rows match the query result, ignoring row order and float rounding."""
    actual = _normalize_for_comparison(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_for_comparison(run_sql(data_dir, query))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual.to_pylist() == expected.to_pylist(), name


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or a source table name."""
    spark_schema = schemas.SCHEMAS_BY_TABLE.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named source table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.SCHEMAS_BY_TABLE[name], rows), path)


def write_sources(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `data_dir`; omitted tables are written empty."""
    assert tables.keys() <= schemas.SCHEMAS_BY_TABLE.keys()
    for name in schemas.SCHEMAS_BY_TABLE:
        write_table(Path(source_path(str(data_dir), name)), name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def stopped_after(commits: int) -> Iterator[None]:
    """Simulate a crash right after the given number of commits and assert that the block raises."""
    original_add, committed = Journal.add, []

    def add_then_crash(commit_log: Journal, record: dict) -> None:
        if len(committed) < commits:
            committed.append(record)
            original_add(commit_log, record)
        if len(committed) >= commits:
            raise OSError("power cut")

    with mock.patch.object(Journal, "add", add_then_crash):
        with pytest.raises(Exception, match="power cut"):
            yield


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp the given number of seconds after `FEED_START`."""
    return FEED_START + datetime.timedelta(seconds=seconds)


def order(
    order_id, user_id="u", number=1, days=None, dow=0, hour=9, eval_set="prior"
) -> tuple:
    """Build a source order row, with non-null values cast to strings."""
    return _to_strings(order_id, user_id, eval_set, number, dow, hour, days)


def make_line(order_id, product_id, position=1, reordered=0) -> tuple:
    """Build a source order line."""
    return (*_to_strings(order_id, product_id), position, reordered)


def product(product_id, name=None, aisle_id=None, department_id=None) -> tuple:
    """Build a source product row."""
    return _to_strings(product_id, name, aisle_id, department_id)


def make_change(change_id: int, operation: str, row: tuple, seconds: float) -> tuple:
    """Build a CDC record for the order feed or the product feed."""
    return (change_id, operation, *row, at(seconds), at(seconds + 1))


def make_event(
    event_id: int, row: tuple, seconds: float = 0, delay: float = 1
) -> tuple:
    """Build an event for the line feed."""
    return (event_id, *row, at(seconds), at(seconds + delay))


def _to_strings(*values: object) -> tuple:
    return tuple(None if value is None else str(value) for value in values)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Drop time zones, convert lists to strings and sort rows, by non-float columns first."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
        if pa.types.is_list(column.type):
            return pa.array(map(repr, column.to_pylist()), pa.large_string())
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )

    table = pa.table(
        [normalize_column(column) for column in table.columns], table.column_names
    )
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])
