"""Bucketed Parquet datasets that can be joined and grouped on the bucket key without a shuffle.

Spark keeps bucketing metadata only in the catalog, so a dataset is temporarily registered as an
external table while it is written or opened. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Number of rows that a task can sort, join or aggregate without spilling.
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 100_000
SAMPLES_PER_BUCKET = 200


class BucketSpec(NamedTuple):
    """The column to hash-bucket by and the number of buckets."""

    key: str
    number: int


def estimate_bucket_spec(rows: DataFrame, key: str) -> BucketSpec:
    """Choose a bucket count from the row count: at least one per core, up to MAX_BUCKETS."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return BucketSpec(
        key, min(max(rows.count() // ROWS_PER_BUCKET + 1, cores), MAX_BUCKETS)
    )


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Estimate from a sample whether a single key would fill a bucket.

    Spark can split a skewed shuffle partition, but not a skewed bucket.
    """
    sampled_keys = rows.select(key).sample(
        min(SAMPLES_PER_BUCKET / ROWS_PER_BUCKET, 1.0), seed=0
    )
    return (
        not sampled_keys.groupBy(key)
        .count()
        .where(F.col("count") > SAMPLES_PER_BUCKET)
        .isEmpty()
    )


def write(
    rows: DataFrame, path: str, buckets: BucketSpec, database: str, **options: str
) -> None:
    """Write bucketed Parquet to a new folder, with one file per task and non-empty bucket."""
    # Sorted keys compress much better without dictionary encoding.
    options = {f"parquet.enable.dictionary#{buckets.key}": "false", **options}
    with _temp_table_name(rows.sparkSession, database) as table_name:
        writer = rows.write.bucketBy(buckets.number, buckets.key).sortBy(buckets.key)
        writer.saveAsTable(table_name, format="parquet", path=path, **options)


def read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    buckets: BucketSpec,
    database: str,
) -> DataFrame:
    """Read the bucketed dataset that `write` saved to `path`."""
    with _temp_table_name(spark, database) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{buckets.key}`) INTO {buckets.number} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession, database: str) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"`{database}`.buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
