"""Batch and streaming readers for Parquet source tables and feeds."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources import schemas

# Spark silently ignores files that are this much older than the newest file it has seen.
# The one-week default would skip backfilled files that keep their original timestamps.
MAX_FILE_AGE = "365000d"


def source_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(
        source_path(data_dir, table_name)
    )


def stream_source(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table's landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_path(landing_dir, table_name))
    )
