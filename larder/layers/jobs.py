"""Jobs that each overwrite one warehouse table and return the stored result.

Stored tables are unordered, so the ranked KPI tables are sorted on read.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.layers import bronze, kpis, silver, star
from larder.layers.tables import Tables
from larder.operators.reshape import union_with_source
from larder.sources.parquet import source_path
from larder.storage.warehouse import Warehouse


def bronze_order_products_prior(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the existing order line Parquet data as a bronze table without rewriting it."""
    tables = Tables(spark, data_dir, warehouse)
    path = source_path(data_dir, "raw_order_products_prior")
    bronze.link_parquet(tables.warehouse, path, bronze.LINE_SOURCE)
    return tables.bronze(bronze.LINE_SOURCE)


def silver_aisles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store aisles with a non-null ID and name."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store("silver_aisles", silver.clean_aisles(tables.bronze("aisles")))


def silver_departments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store departments with a non-null ID and name."""
    tables = Tables(spark, data_dir, warehouse)
    departments = silver.clean_departments(tables.bronze("departments"))
    return tables.store("silver_departments", departments)


def silver_aisles_departments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store both cleaned lookup tables and return their union as (table_name, id, label)."""
    lookups = {
        "silver_aisles": silver_aisles(spark, data_dir, warehouse).toDF("id", "label"),
        "silver_departments": silver_departments(spark, data_dir, warehouse).toDF(
            "id", "label"
        ),
    }
    return union_with_source("table_name", lookups)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store products with a non-null ID and name."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "silver_products", silver.clean_products(tables.bronze("products"))
    )


def silver_order_products_prior(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store order lines with a non-null order_id and product_id."""
    tables = Tables(spark, data_dir, warehouse)
    lines = silver.clean_lines(tables.bronze(bronze.LINE_SOURCE))
    return tables.store("silver_order_products_prior", lines)


def silver_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store the parsed and labelled order history; with `strict`, fail on non-numeric text."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "silver_orders", silver.clean_orders(tables.bronze("orders"), strict)
    )


def preview_silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return five rows of silver_orders, creating the table first if it does not exist."""
    tables = Tables(spark, data_dir, warehouse)
    tables.store_if_absent("silver_orders", tables.orders)
    return tables.warehouse.preview("silver_orders")


def gold_fact_order_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store order lines enriched with their order's customer, time and label columns."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "gold_fact_order_lines", star.fact_order_lines(tables.lines, tables.orders)
    )


def gold_dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the product dimension with aisle and department names."""
    tables = Tables(spark, data_dir, warehouse)
    products = star.dim_products(tables.products, tables.aisles, tables.departments)
    return tables.store("gold_dim_products", products)


def gold_dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the customer dimension with order counts and loyalty segments."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store("gold_dim_customers", star.dim_customers(tables.orders))


def gold_total_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of orders with at least one order line."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store("gold_total_orders", tables.sales.agg(kpis.total_orders()))


def gold_total_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of customers with at least one order line."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "gold_total_customers", tables.sales.agg(kpis.total_customers())
    )


def gold_avg_orders_per_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the mean number of orders per customer."""
    tables = Tables(spark, data_dir, warehouse)
    metric = tables.dim_customers.agg(kpis.avg_orders_per_customer())
    return tables.store("gold_avg_orders_per_customer", metric)


def gold_pct_repeat_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the percentage of customers with more than one order."""
    tables = Tables(spark, data_dir, warehouse)
    metric = tables.dim_customers.agg(kpis.pct_repeat_customers())
    return tables.store("gold_pct_repeat_customers", metric)


def gold_reorder_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the percentage of order lines that are reorders."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store("gold_reorder_rate", tables.sales.agg(kpis.reorder_rate()))


def gold_avg_days_between_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the mean number of days between orders."""
    tables = Tables(spark, data_dir, warehouse)
    metric = tables.orders.agg(kpis.avg_days_between_orders())
    return tables.store("gold_avg_days_between_orders", metric)


def gold_avg_days_reorder_cycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the mean days since the prior order across reordered lines."""
    tables = Tables(spark, data_dir, warehouse)
    return tables.store(
        "gold_avg_days_reorder_cycle", tables.sales.agg(kpis.avg_reorder_cycle())
    )


def gold_orders_by_day_of_week(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of orders per weekday."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.orders_by_day_of_week(tables.sales)
    return kpis.sort_by_count_desc(tables.store("gold_orders_by_day_of_week", counts))


def gold_orders_by_hour_of_day(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of orders per hour of the day."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.orders_by_hour_of_day(tables.sales)
    return kpis.sort_by_count_desc(tables.store("gold_orders_by_hour_of_day", counts))


def gold_customers_by_order_segment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of customers with at least one order line, per loyalty segment."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.customers_by_segment(tables.sales, tables.dim_customers)
    return kpis.sort_by_count_desc(
        tables.store("gold_customers_by_order_segment", counts)
    )


def gold_orders_by_reorder_cycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the number of order lines per reorder cycle."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.orders_by_reorder_cycle(tables.sales)
    return kpis.sort_by_count_desc(tables.store("gold_orders_by_reorder_cycle", counts))


def gold_top_products_by_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the top 20 product names by order line count."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.get_top_n(
        kpis.count_lines_by("product_name", tables.product_lines, tables.dim_products)
    )
    return kpis.sort_by_count_desc(tables.store("gold_top_products_by_orders", counts))


def gold_top_departments_by_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the top 20 departments by order line count."""
    tables = Tables(spark, data_dir, warehouse)
    counts = kpis.get_top_n(
        kpis.count_lines_by(
            "department_name", tables.product_lines, tables.dim_products
        )
    )
    return kpis.sort_by_count_desc(
        tables.store("gold_top_departments_by_orders", counts)
    )
