"""Reporting jobs for orders, products, customers and buying habits."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import customers, dashboard, estimates, habits, orders, products
from larder.layers.tables import Tables
from larder.storage.warehouse import Warehouse


def dashboard_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the dashboard metrics cube over department, segment and weekday."""
    tables = Tables(spark, data_dir, warehouse)
    cube = dashboard.build_dashboard_cube(
        tables.lines, tables.orders, tables.dim_products, tables.dim_customers
    )
    return tables.store("gold_dashboard_cube", cube)


def orders_day_hour_grid(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank each weekday and hour combination by order count."""
    return orders.count_orders_by_day_hour(Tables(spark, data_dir, warehouse).sales)


def basket_size_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count orders by basket size, including empty orders."""
    tables = Tables(spark, data_dir, warehouse)
    return orders.compute_basket_size_distribution(tables.orders, tables.lines)


def reorder_rate_by_cart_position(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the reorder rate by cart position, to show whether reorders are added first."""
    return orders.compute_reorder_rate_by_cart_position(
        Tables(spark, data_dir, warehouse).fact
    )


def category_reorder_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute demand and reorder rate by department and aisle, with subtotals."""
    tables = Tables(spark, data_dir, warehouse)
    return products.build_category_rollup(tables.fact, tables.dim_products)


def top_products_per_department(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the ten best-selling product names in each department."""
    tables = Tables(spark, data_dir, warehouse)
    return products.get_top_products_per_department(tables.fact, tables.dim_products)


def product_reorder_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute demand, buyer and repeat buyer counts for every catalogue product."""
    tables = Tables(spark, data_dir, warehouse)
    return products.compute_reorder_stats(tables.fact, tables.products)


def product_abc_classes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank sold products by demand and assign ABC inventory classes."""
    return products.assign_abc_classes(Tables(spark, data_dir, warehouse).fact)


def customer_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize each customer's order history and purchase volume in one row."""
    tables = Tables(spark, data_dir, warehouse)
    return customers.profile(tables.orders, tables.fact)


def segment_gap_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute exact percentiles of days between orders for each loyalty segment."""
    tables = Tables(spark, data_dir, warehouse)
    return customers.gap_percentiles(tables.orders, tables.dim_customers)


def customer_usual_cycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count customers by their most frequent reorder cycle."""
    return customers.usual_cycles(Tables(spark, data_dir, warehouse).orders)


def customer_order_timeline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconstruct customer timelines from order intervals, with rolling 30-day order counts."""
    return customers.timeline(Tables(spark, data_dir, warehouse).orders)


def retention_by_order_number(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute customer retention and reorder rate by order number."""
    tables = Tables(spark, data_dir, warehouse)
    return customers.retention(tables.orders, tables.sales)


def product_repurchase_interval(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the days until a customer repurchases a product, spanning any intervening orders."""
    tables = Tables(spark, data_dir, warehouse)
    return habits.repurchase_intervals(tables.orders, tables.fact)


def customer_product_loyalty(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each customer's regularly purchased products, for buy-again recommendations."""
    return habits.product_loyalty(Tables(spark, data_dir, warehouse).fact)


def consecutive_basket_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Measure the product overlap between each customer's consecutive orders."""
    return habits.basket_overlap(Tables(spark, data_dir, warehouse).fact)


def product_switching(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find products that customers replace with another from the same aisle."""
    tables = Tables(spark, data_dir, warehouse)
    return habits.switches(tables.fact, tables.products)


def approx_department_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct order and customer counts per department to within 5%."""
    tables = Tables(spark, data_dir, warehouse)
    return estimates.estimate_department_reach(tables.fact, tables.dim_products)


def approx_customer_volume_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate quantiles of customer purchase volume for each segment."""
    tables = Tables(spark, data_dir, warehouse)
    return estimates.estimate_volume_quantiles(tables.fact, tables.dim_customers)


def approx_heavy_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the best sellers from the cleaned order lines, before the fact table is built."""
    return estimates.find_heavy_hitters(Tables(spark, data_dir, warehouse).lines)
