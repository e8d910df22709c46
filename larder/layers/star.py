"""Gold layer: a star schema with an order line fact table and product and customer dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import labels
from larder.functions.measures import LINE_TOTAL_COLUMNS, sum_columns
from larder.operators.joins import skew_join

FACT_COLUMNS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_day",
    "order_hour_of_day",
    "order_hour_am_pm",
    "days_since_prior_order",
    "reorder_cycle",
    "reorder_tooltip",
    "product_id",
    "add_to_cart_order",
    "reordered",
)


def fact_order_lines(
    lines: DataFrame, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich order lines with their order's customer, time and label columns.

    The inner join drops unmatched lines and orders, and duplicate keys fan out. Both sides grow
    with the data, so neither is broadcast unless Spark measures it to be small.
    """
    return lines.join(orders, "order_id").select(*extra_columns, *FACT_COLUMNS)


def add_line_totals(lines: DataFrame) -> DataFrame:
    """Add the additive per-line measures summed by `aggregate_order_sales`."""
    reordered = F.col("reordered")
    return lines.withColumns(
        {
            "line_count": F.lit(1),
            "flag_sum": reordered,
            "flag_count": reordered.isNotNull().cast("int"),
            "reorder_count": reordered.eqNullSafe(1).cast("int"),
        }
    )


def aggregate_order_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join orders to their aggregated line totals, dropping orders without lines.

    Sums of the totals and distinct counts of order columns match those over the fact table.
    Lines are pre-aggregated before the shuffle, so very large orders do not cause skew.
    """
    totals = sum_columns(*LINE_TOTAL_COLUMNS, "reorder_count")
    return skew_join(
        orders, add_line_totals(lines).groupBy("order_id").agg(*totals), "order_id"
    )


def sales_per_order(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table like `aggregate_order_sales`, keeping only columns the KPIs use."""
    time_columns = ("order_day", "order_hour_of_day", "order_hour_am_pm")
    group_columns = (
        "order_id",
        "user_id",
        *time_columns,
        "days_since_prior_order",
        "reorder_cycle",
    )
    return (
        add_line_totals(fact)
        .groupBy(*group_columns)
        .agg(*sum_columns(*LINE_TOTAL_COLUMNS, "reorder_count"))
    )


def lines_per_product(fact: DataFrame) -> DataFrame:
    """Return (product_id, line_count). Pre-aggregating avoids join skew from best sellers."""
    return fact.groupBy("product_id").agg(F.count("*").alias("line_count"))


def dim_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the product dimension, defaulting missing aisle and department names to 'Unknown'."""
    return (
        products.join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("aisle", F.lit(labels.UNKNOWN)).alias("aisle_name"),
            F.coalesce("department", F.lit(labels.UNKNOWN)).alias("department_name"),
        )
    )


def get_product_departments(products: DataFrame) -> DataFrame:
    """Aggregate the product dimension to (product_id, department_name, copies).

    A line counts once per dimension row. Weighting it by copies gives the same metrics as a
    direct join, without the fan-out caused by duplicate rows for a best seller.
    """
    return products.groupBy("product_id", "department_name").agg(
        F.count("*").alias("copies")
    )


def dim_customers(orders: DataFrame) -> DataFrame:
    """Build the customer dimension with order row counts and the resulting loyalty segments.

    first_order_id and last_order_id are the lexicographic min and max, so '10' sorts before '9'.
    Use the customer profile for the chronologically first and last orders.
    """
    order_count = F.count("order_id")
    return orders.groupBy("user_id").agg(
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        order_count.alias("total_orders"),
        labels.segment_label(order_count).alias("Customer_Segment"),
        labels.segment_sort(order_count).alias("segment_sort"),
        labels.segment_description(order_count).alias("segment_description"),
    )


def get_customer_segments(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each customer's segment, aliased to the lowercase column name used in reports."""
    segment = F.col("Customer_Segment").alias("customer_segment")
    return customers.select("user_id", segment, *extra_columns)
