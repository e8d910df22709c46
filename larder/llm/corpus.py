"""Read corpus tables, assign surrogate keys, and manage scratch space for intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from larder.session import JOB_SETTINGS, default_settings, set_if_unset
from larder.sources.parquet import source_path
from larder.storage.scratch import Scratch, materialize

# Spark limits Arrow batches by row count, which is a poor proxy for the size of text data.
TEXT_SETTINGS = {**JOB_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Once a step's output is written, its shuffle files are no longer needed, even after a failure.
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus Parquet table."""
    set_if_unset(spark, TEXT_SETTINGS)
    return spark.read.parquet(source_path(data_dir, name))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Provide scratch space in the shared directory for one operator, and clean it up on exit."""
    with default_settings(spark, TEXT_SETTINGS | STEP_SETTINGS), Scratch(
        spark, purpose
    ) as scratch:
        yield scratch


def add_surrogate_key(docs_df: DataFrame) -> DataFrame:
    """Return (key, document): a unique integer key in doc_id order, and the row as a struct.

    If doc_id is a unique, non-null integer, it is used as the key. Otherwise the table is sorted
    and numbered so that each row remains a separate document: rows with the same id are ordered by
    the MD5 of their text, and null ids sort last.
    """
    document = F.struct("*").alias("document")
    id_counts_df = docs_df.groupBy("doc_id").agg(F.count("*").alias("rows"))
    invalid_ids_df = id_counts_df.where(F.col("doc_id").isNull() | (F.col("rows") > 1))
    if (
        isinstance(docs_df.schema["doc_id"].dataType, IntegralType)
        and not invalid_ids_df.count()
    ):
        return docs_df.select(F.col("doc_id").cast("long").alias("key"), document)
    # Generated ids depend on row arrival order, so materialize them before use.
    numbered_df = materialize(
        docs_df.select(F.monotonically_increasing_id().alias("key"), document)
    )
    sorted_df = numbered_df.orderBy(
        F.asc_nulls_last("document.doc_id"), F.md5("document.text"), "key"
    )
    return materialize(sorted_df.withColumn("key", F.monotonically_increasing_id()))
