"""Data quality reporting jobs. Findings never fail a job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers import silver
from larder.layers.bronze import SOURCES
from larder.layers.tables import Tables
from larder.operators import checks
from larder.quality import audits, repairs, silver_checks
from larder.session import run_concurrently
from larder.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def dq_null_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the non-null values in the key columns of the five silver tables."""
    return silver_checks.check_nulls(Tables(spark, data_dir, warehouse))


def dq_duplicate_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the duplicate keys in each silver table."""
    return silver_checks.find_duplicate_keys(Tables(spark, data_dir, warehouse))


def dq_row_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare bronze and silver row counts to show how many rows cleaning dropped."""
    return silver_checks.row_counts(Tables(spark, data_dir, warehouse))


def dq_reordered_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the distinct values of the reordered flag, which should only be 0 or 1."""
    return checks.distinct_values(Tables(spark, data_dir, warehouse).lines, "reordered")


def dq_products_orphan_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the products with no matching silver aisle and log their count."""
    count = (
        dq_products_invalid_aisles(spark, data_dir, warehouse).first().invalid_aisles
    )
    logger.log(logging.WARNING if count else logging.INFO, "invalid_aisles: %d", count)
    return silver_checks.find_products_without_aisle(Tables(spark, data_dir, warehouse))


def dq_products_invalid_aisles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the products with no matching silver aisle."""
    orphans = silver_checks.find_products_without_aisle(
        Tables(spark, data_dir, warehouse)
    )
    return orphans.agg(F.count("*").alias("invalid_aisles"))


def dq_refresh_findings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the stored silver tables and write one result per table and check."""
    tables = Tables(spark, data_dir, warehouse)
    run_concurrently(
        spark,
        lambda name: tables.store_if_absent(f"silver_{name}", tables.silver(name)),
        SOURCES,
    )
    check_results = silver_checks.findings(
        tables,
        silver_checks.find_duplicate_keys(tables),
        silver_checks.row_counts(tables),
        silver_checks.find_products_without_aisle(tables),
    )
    return silver_checks.report_findings(tables, check_results)


def dq_order_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find numeric values in retained orders that would fail a strict load or be mislabelled."""
    return audits.find_invalid_order_values(
        Tables(spark, data_dir, warehouse).bronze("orders")
    )


def dq_fact_integrity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the orders and order lines silently dropped from the fact table or product KPIs."""
    tables = Tables(spark, data_dir, warehouse)
    return audits.find_ids_dropped_from_fact(
        tables.bronze("orders"), tables.orders, tables.lines, tables.products
    )


def dq_reordered_flag_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find order lines whose reordered flag contradicts the customer's purchase history."""
    return audits.find_invalid_reordered_flags(Tables(spark, data_dir, warehouse).fact)


def dq_order_sequences(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find customers with missing or duplicate order numbers, or mislabelled first orders."""
    return audits.find_invalid_order_sequences(
        Tables(spark, data_dir, warehouse).orders
    )


def dq_product_departments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find products whose department is unknown or inconsistent with their aisle."""
    tables = Tables(spark, data_dir, warehouse)
    return audits.find_department_mismatches(
        tables.products, tables.aisles, tables.departments
    )


def silver_orders_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the order rows dropped by cleaning, with reasons, and reconcile row counts.

    Reconciliation uses the stored silver orders, unless loads have changed them since the refresh.
    """
    tables = Tables(spark, data_dir, warehouse)
    bronze_orders = tables.bronze("orders")
    dropped = tables.store(
        "silver_orders_quarantine", repairs.find_dropped_orders(bronze_orders)
    )
    silver_table = tables.warehouse.table("silver_orders")
    valid_orders = (
        tables.orders
        if silver_table.version() == silver_table.edition()
        else silver.clean_orders(bronze_orders)
    )
    repairs.validate_row_counts(bronze_orders, valid_orders, dropped)
    return dropped


def silver_lines_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate order lines by order and product, and store the result."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "silver_lines_dedup", repairs.deduplicate_order_lines(tables.lines)
    )
