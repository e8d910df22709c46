"""SparkSession creation and the configuration that jobs rely on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from larder.storage import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression costs several extra JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

JOB_SETTINGS = {
    # Without this, Spark skips skew join optimization whenever it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An order line compresses to a few bytes, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # The 128 MB default would hold 30 million order lines and make partial aggregates spill.
    MAX_PARTITION_BYTES_SETTING: "16m",
    # About 500,000 shuffled order lines, which a task can sort or aggregate without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Spark estimates table size from Parquet bytes, but IDs are 50x larger in a hash table.
    "spark.sql.autoBroadcastJoinThreshold": "512k",
}

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Parquet data expands about 4x when shuffled, so this gives partitions of roughly 128 MB.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
# Orders and order lines compress much better: this much Parquet holds over 500,000 lines.
LINE_BYTES_PER_PARTITION = 4 * 2**20
MIN_CLUSTER_PARTITIONS = 200
# Above this, tracking shuffle blocks costs more than spilling larger partitions.
MAX_PARTITIONS = 200_000

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and shared folders are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, JOB_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any `settings` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `set_if_unset`, treating the JOB_SETTINGS split size as overridable."""
    job_defaults = {
        MAX_PARTITION_BYTES_SETTING: JOB_SETTINGS[MAX_PARTITION_BYTES_SETTING]
    }
    should_override = (
        MAX_PARTITION_BYTES_SETTING in settings
        and spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)
        == job_defaults[MAX_PARTITION_BYTES_SETTING]
    )
    if should_override:
        spark.conf.unset(MAX_PARTITION_BYTES_SETTING)
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
        if should_override:
            set_if_unset(spark, job_defaults)


def compute_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Compute shuffle partition counts from cores and input size, unless already configured.

    Adaptive execution coalesces small partitions but never splits those of an aggregation, so
    the initial count must scale with the input. Clusters get a minimum count because streaming
    state cannot be repartitioned and not all cores may be available at startup.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return {}
    cores = spark.sparkContext.defaultParallelism
    partitions_by_cores = (
        cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
    )
    partitions_by_size = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(partitions_by_cores),
        INITIAL_PARTITIONS_SETTING: str(max(partitions_by_size, partitions_by_cores)),
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def increase_shuffle_partitions(spark: SparkSession, paths: Iterable[str]) -> None:
    """Increase the initial shuffle partition count to fit any orders and order lines in `paths`.

    The count is never decreased, since adaptive execution coalesces small partitions.
    """
    total_bytes = sum(
        files.size_in_bytes(spark, path) for path in paths if files.exists(spark, path)
    )
    required_partitions = min(total_bytes // LINE_BYTES_PER_PARTITION, MAX_PARTITIONS)
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, str(required_partitions))


def configure_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Apply `compute_shuffle_settings` for the input at `path` to the session's later jobs."""
    set_if_unset(
        spark, compute_shuffle_settings(spark, files.size_in_bytes(spark, path))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
