"""Full refresh pipeline: bronze, silver, data quality checks, star schema, KPIs and the sample.

A refresh may span several runs. Each table commits its refresh and run numbers together with its
data, so a resumed run skips completed tables and never reuses a partially written one.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.layers import bronze
from larder.layers import jobs as layers
from larder.layers.tables import SUMMARIZERS, Tables
from larder.operators.reshape import union_with_source
from larder.quality import jobs as quality
from larder.quality import silver_checks
from larder.session import run_concurrently
from larder.sources.parquet import source_path
from larder.storage import files
from larder.storage.warehouse import Warehouse
from larder.validation import jobs as validation

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, Warehouse], object]
Stage = dict[str, Job]
"""Jobs that can run concurrently, keyed by output table name."""


def _build_stage(*jobs: Job) -> Stage:
    return {job.__name__: job for job in jobs}


def _load_csv(
    source: str, _spark: SparkSession, folder: str, warehouse: Warehouse
) -> None:
    bronze.load_csv(warehouse, folder, source)


def _link_parquet(
    source: str, _spark: SparkSession, folder: str, warehouse: Warehouse
) -> None:
    bronze.link_parquet(warehouse, source_path(folder, f"raw_{source}"), source)


def _link_lines(
    path: str, _spark: SparkSession, _folder: str, warehouse: Warehouse
) -> None:
    bronze.link_parquet(warehouse, path, bronze.LINE_SOURCE)


def _store_check(
    check: Job, spark: SparkSession, folder: str, warehouse: Warehouse
) -> None:
    warehouse.table(check.__name__).replace(check(spark, folder, warehouse))


def _report_findings(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    tables = Tables(spark, folder, warehouse)
    check_dfs = map(
        warehouse.read,
        ("dq_duplicate_keys", "dq_row_counts", "dq_products_orphan_rows"),
    )
    silver_checks.report_findings(tables, silver_checks.findings(tables, *check_dfs))


def _summarize(
    name: str, spark: SparkSession, folder: str, warehouse: Warehouse
) -> None:
    Tables(spark, folder, warehouse).summarize(name)


BRONZE_CSV_STAGE = {
    f"bronze_{name}": partial(_load_csv, name) for name in bronze.CSV_SOURCES
}
BRONZE_PARQUET_STAGE = {
    f"bronze_{name}": partial(_link_parquet, name) for name in bronze.SOURCES
}
SILVER_STAGE = _build_stage(
    layers.silver_order_products_prior,
    layers.silver_orders,
    layers.silver_products,
    layers.silver_aisles,
    layers.silver_departments,
)
CHECKS_STAGE = {
    check.__name__: partial(_store_check, check)
    for check in (
        quality.dq_duplicate_keys,
        quality.dq_null_checks,
        quality.dq_reordered_values,
        quality.dq_row_counts,
        quality.dq_products_orphan_rows,
        quality.dq_products_invalid_aisles,
    )
}
FINDINGS_STAGE = {silver_checks.FINDINGS_TABLE: _report_findings}
STAR_STAGE = _build_stage(
    layers.gold_fact_order_lines, layers.gold_dim_products, layers.gold_dim_customers
)
SUMMARIES_STAGE = {name: partial(_summarize, name) for name in SUMMARIZERS}
KPI_STAGE = _build_stage(
    layers.gold_total_orders,
    layers.gold_total_customers,
    layers.gold_orders_by_day_of_week,
    layers.gold_orders_by_hour_of_day,
    layers.gold_customers_by_order_segment,
    layers.gold_orders_by_reorder_cycle,
    layers.gold_top_products_by_orders,
    layers.gold_top_departments_by_orders,
    layers.gold_reorder_rate,
    layers.gold_avg_days_reorder_cycle,
    layers.gold_avg_days_between_orders,
    layers.gold_avg_orders_per_customer,
    layers.gold_pct_repeat_customers,
)
SAMPLE_STAGE = {validation.SAMPLE_TABLE: validation.sample_customer_lines}

FULL_REFRESH = {
    "bronze": BRONZE_CSV_STAGE,
    "silver": SILVER_STAGE,
    "checks": CHECKS_STAGE,
    "findings": FINDINGS_STAGE,
    "star": STAR_STAGE,
    "summaries": SUMMARIES_STAGE,
    "reports": SAMPLE_STAGE | KPI_STAGE,
}


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    database: str,
    *,
    location: str | None = None,
    lines_path: str | None = None,
    strict: bool = False,
    stop_after: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild a database from the CSV files in `source_dir`; return (table_name, row_count).

    The directory must contain aisles.csv, departments.csv, products.csv and orders.csv. Order lines
    come from the Parquet files in `lines_path`, falling back to order_products_prior.csv in the
    directory, then to an existing bronze_order_products_prior table. Only these sources are used:
    rebuilding a table discards any rows and state from incremental loads.

    Data quality findings are logged and stored as dq_ tables. They don't fail the refresh, but with
    `strict`, non-numeric text in an order does. See `run_stages` for stopping and resuming.
    """
    warehouse = Warehouse.open(spark, database, location).with_buckets()
    line_table = f"bronze_{bronze.LINE_SOURCE}"
    bronze_stage = dict(BRONZE_CSV_STAGE)
    if lines_path:
        bronze_stage[line_table] = partial(_link_lines, lines_path)
    elif files.exists(spark, bronze.csv_path(source_dir, bronze.LINE_SOURCE)):
        bronze_stage[line_table] = partial(_load_csv, bronze.LINE_SOURCE)
    elif warehouse.find(line_table) is None:
        raise InputError(
            f"load {line_table} into {database}, or deliver it as CSV or Parquet"
        )

    silver_stage = SILVER_STAGE | {
        "silver_orders": partial(layers.silver_orders, strict=strict)
    }
    stages = FULL_REFRESH | {"bronze": bronze_stage, "silver": silver_stage}
    completed_tables = run_stages(
        warehouse,
        source_dir,
        stages,
        lines_path=lines_path,
        stop_after=stop_after,
        resume=resume,
    )
    excluded_tables = {line_table, *CHECKS_STAGE, *FINDINGS_STAGE, *SUMMARIES_STAGE}
    table_names = [
        line_table,
        *(name for name in completed_tables if name not in excluded_tables),
    ]
    return count_table_rows(warehouse, table_names).drop("built_in_run")


def run_stages(
    warehouse: Warehouse,
    source_dir: str,
    stages: Mapping[str, Stage],
    *,
    lines_path: str | None = None,
    stop_after: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Run the stages in order, through `stop_after`, and return the completed table names.

    With `resume`, continue the last refresh instead of starting a new one, provided that it read
    the same `source_dir` and `lines_path`. Once a resumed run builds any table, all downstream
    stages are rebuilt.
    """
    if stop_after not in (None, *stages):
        raise InputError(f"{stop_after!r} is none of the stages {list(stages)}")
    spark = warehouse.spark
    source_paths = [
        files.qualify_path(spark, path) for path in (source_dir, lines_path) if path
    ]
    run_metadata = _start_run(warehouse, source_paths, resume)
    run_warehouse = warehouse.with_notes(run_metadata)
    completed_tables, force_rebuild = [], not resume
    for stage_name, stage in stages.items():
        reused_tables = (
            []
            if force_rebuild
            else _get_completed_tables(run_metadata["refresh"], warehouse, stage)
        )
        pending_jobs = {
            name: job for name, job in stage.items() if name not in reused_tables
        }
        logger.info(
            "%s: building %s", stage_name, ", ".join(pending_jobs) or "nothing new"
        )
        run_concurrently(
            spark, lambda name: warehouse.table(name).publish(), reused_tables
        )
        run_concurrently(
            spark,
            lambda job: job(spark, source_dir, run_warehouse),
            pending_jobs.values(),
        )
        completed_tables += stage
        force_rebuild = force_rebuild or bool(pending_jobs)
        if stage_name == stop_after:
            break
    return completed_tables


def count_table_rows(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Read back each stored table and return (table_name, row_count, built_in_run)."""

    def count_rows(name: str) -> DataFrame:
        run_number = F.lit(warehouse.table(name).notes().get("run")).cast("int")
        return warehouse.read(name).agg(
            F.count("*").alias("row_count"), run_number.alias("built_in_run")
        )

    table_names = list(table_names)
    return union_with_source(
        "table_name",
        dict(
            zip(table_names, run_concurrently(warehouse.spark, count_rows, table_names))
        ),
    )


def _get_completed_tables(
    refresh_number: int, warehouse: Warehouse, table_names: Iterable[str]
) -> list[str]:
    return [
        name
        for name in table_names
        if warehouse.table(name).notes().get("refresh") == refresh_number
    ]


def _start_run(
    warehouse: Warehouse, source_paths: list[str], resume: bool
) -> dict[str, int]:
    """Record the start of a run and return its refresh number and run number in that refresh."""
    run_log = files.Journal(warehouse.spark, f"{warehouse.location}/_runs")
    last_run = run_log.latest() or {"number": 0, "refresh": 0}
    if not (resume and last_run.get("sources")):
        run_metadata = {"refresh": last_run["refresh"] + 1, "run": 1}
    elif last_run["sources"] == source_paths:
        run_metadata = {"refresh": last_run["refresh"], "run": last_run["run"] + 1}
    else:
        raise InputError(
            f"the last refresh read {last_run['sources']}; resume it from there"
        )
    run_log.add(
        {"number": last_run["number"] + 1, "sources": source_paths, **run_metadata}
    )
    return run_metadata
