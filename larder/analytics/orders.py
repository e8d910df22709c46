"""Order timing, basket size and cart position metrics.

Window functions here run on aggregated histograms (one row per time slot or basket size), never
on individual orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.measures import reorder_rate
from larder.layers import kpis


def count_orders_by_day_hour(sales: DataFrame) -> DataFrame:
    """Count orders by weekday and hour, with each hour's share of the day and rank in the week."""
    order_count = F.col("total_orders")
    hourly_counts = sales.groupBy("order_day", "order_hour_of_day").agg(
        kpis.total_orders()
    )
    return hourly_counts.select(
        "*",
        (order_count / F.sum(order_count).over(Window.partitionBy("order_day"))).alias(
            "share_of_day"
        ),
        F.rank().over(Window.orderBy(order_count.desc())).alias("week_rank"),
    )


def compute_basket_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders by number of distinct products (including 0), with the cumulative share."""
    basket_sizes = lines.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("size")
    )
    histogram = (
        orders.select("order_id")
        .distinct()
        .join(basket_sizes, "order_id", "left")
        .groupBy(F.coalesce("size", F.lit(0)).alias("basket_size"))
        .agg(F.count("*").alias("total_orders"))
    )
    running_total = F.sum("total_orders").over(Window.orderBy("basket_size"))
    grand_total = F.sum("total_orders").over(Window.partitionBy())
    return histogram.withColumn("cumulative_share", running_total / grand_total)


def compute_reorder_rate_by_cart_position(fact: DataFrame) -> DataFrame:
    """Compute line count and reorder rate per cart position, including anomalous positions."""
    return fact.groupBy("add_to_cart_order").agg(
        F.count("*").alias("line_count"), reorder_rate()
    )
