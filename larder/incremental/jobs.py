"""Jobs that apply the feeds in `data_dir` to warehouse tables, creating the tables if needed."""

from pyspark.sql import DataFrame, SparkSession

from larder.incremental import order_files, orders, products
from larder.layers import silver, star
from larder.layers.tables import Tables
from larder.storage.warehouse import Warehouse


def orders_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest new order files into bronze, quarantine malformed lines, and report on every line."""
    tables = Tables(spark, data_dir, warehouse)
    return order_files.ingest(tables.warehouse, tables.source("order_csv_lines"))


def silver_orders_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new, updated and cancelled orders into the silver orders table and return it."""
    tables = Tables(spark, data_dir, warehouse)
    orders.apply_load(tables, tables.source("order_feed"))
    return tables.orders


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace fact rows for orders affected by the order and line feeds, and return the table."""
    tables = Tables(spark, data_dir, warehouse)
    tables.store_if_absent("silver_orders", tables.orders)
    tables.store_if_absent("gold_fact_order_lines", tables.fact)
    orders.apply_load(tables, tables.source("order_feed"), tables.source("line_feed"))
    return tables.fact


def customer_segment_moves(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the customer dimension from the order feed and list customers whose segment changed.

    Changes are relative to the last refresh, so they do not depend on which job applied the feed.
    """
    tables = Tables(spark, data_dir, warehouse)
    tables.store_if_absent("gold_dim_customers", tables.dim_customers)
    baseline_customers = star.dim_customers(
        silver.clean_orders(tables.bronze("orders"))
    )
    orders.apply_load(tables, tables.source("order_feed"))
    return orders.segment_moves(baseline_customers, after=tables.dim_customers)


def product_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the product feed into the SCD Type 2 product history table and return it."""
    tables = Tables(spark, data_dir, warehouse)
    products.merge_into_history(tables, tables.source("product_feed"))
    return tables.warehouse.read(products.HISTORY_TABLE)


def lines_with_product_version(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich each feed line with its product's name, aisle and department as of `added_at`."""
    events = Tables(spark, data_dir, warehouse).source("line_feed")
    lines = (
        events.select("event_id", "order_id", "product_id", "added_at")
        .dropna()
        .distinct()
    )
    return products.as_of(lines, product_history(spark, data_dir, warehouse))
