"""Intermediate tables, written to the folder that the cluster names in spark.checkpoint.dir.

A written table cuts the lineage, outlives any executor, and tells the planner its true size, so
that Spark broadcasts it only while it is small.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from larder.session import run_concurrently, is_local
from larder.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# IDs are strings with few distinct characters, which Snappy compresses poorly.
WRITER_OPTIONS = {"compression": "zstd"}

# Unique subfolder for everything this process writes to the shared folder. Nothing outside it
# is ever deleted.
_RUN_FOLDER = f"larder-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="larder-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return _get_run_path(spark, _make_unique_name(prefix))


def cleanup(spark: SparkSession) -> None:
    """Delete this process's data from the shared folder. Call only after results are saved."""
    _delete_run_path(spark, "")


def write_and_read_back(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    """Write rows as Parquet to a path that does not exist yet, and read them back."""
    rows.write.options(**WRITER_OPTIONS | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse."""
    return write_and_read_back(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "table")
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


class Scratch:
    """Temporary folder for an iterative job's intermediate results, deleted on context exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._name = _make_unique_name(prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        _delete_run_path(self._spark, self._name)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write an intermediate result and read it back."""
        path = _get_run_path(self._spark, f"{self._name}/{_make_unique_name('step')}")
        return write_and_read_back(self._spark, rows, path)

    def write_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Write an intermediate result and collect aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.write(rows.observe(observation, *metric_columns)), observation.get


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_run_path(spark: SparkSession, name: str) -> str:
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{name}"


def _delete_run_path(spark: SparkSession, name: str) -> None:
    fs, path = files.get_fs_and_path(spark, _get_run_path(spark, name))
    fs.delete(path, True)
