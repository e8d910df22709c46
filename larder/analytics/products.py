"""Demand per product and category, for inventory planning.

The fact table is aggregated by product before the catalogue join to avoid skew from best sellers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.measures import (
    LINE_TOTAL_COLUMNS,
    line_totals,
    reorder_rate_from_totals,
    sum_columns,
)
from larder.operators import ordered
from larder.operators.joins import skew_join
from larder.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative percentage of lines
# from higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def build_category_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up demand, reorder rate and share of parent by aisle, department and grand total."""
    level = F.get(F.lit(["aisle", "department", "total"]), F.bit_count(F.grouping_id()))
    category_totals = (
        _aggregate_product_sales(fact, products)
        .rollup("department_name", "aisle_name")
        .agg(
            level.alias("level"),
            *sum_columns("line_count"),
            F.count_distinct("product_id").alias("products_sold"),
            reorder_rate_from_totals(),
        )
    )
    parent_key = F.when(F.col("level") == "aisle", F.col("department_name"))
    parent_total = F.sum("line_count").over(Window.partitionBy("level", parent_key))
    return category_totals.where(F.col("line_count") > 0).select(
        "level",
        "department_name",
        "aisle_name",
        "line_count",
        "products_sold",
        "reorder_rate",
        (F.col("line_count") / parent_total).alias("share_of_parent"),
    )


def get_top_products_per_department(
    fact: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each department's best-selling product names, with their share of its total.

    Totals are computed separately from the ranking so that Spark can apply the top-N limit to each
    partition before the shuffle, instead of sorting a whole department in one task.
    """
    grouped_sales = _aggregate_product_sales(fact, products).groupBy(
        "department_name", "product_name"
    )
    sales_by_name = materialize(grouped_sales.agg(*sum_columns("line_count")))
    totals = sales_by_name.groupBy("department_name").agg(
        F.sum("line_count").alias("total")
    )
    rank_window = Window.partitionBy("department_name").orderBy(
        F.desc("line_count"), "product_name"
    )
    return (
        sales_by_name.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(totals, "department_name")
        .select(
            "department_name",
            "place",
            "product_name",
            "line_count",
            (F.col("line_count") / F.col("total")).alias("department_share"),
        )
    )


def compute_reorder_stats(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines, orders, buyers and repeat buyers per catalogue product, including unsold ones.

    While lines are still partitioned by order, the first row per (order, product) and per (order,
    product, buyer) is flagged. Counting those flags gives distinct order counts without any task
    holding a hash table of order IDs.
    """
    previous_buyer = F.lag("user_id").over(
        Window.partitionBy("order_id", "product_id").orderBy("user_id")
    )
    # Null on the first row per (order, product), so a single column encodes both flags.
    same_buyer = F.col("same_buyer")
    buyer_stats = (
        fact.withColumn("same_buyer", previous_buyer == F.col("user_id"))
        .repartition("product_id", "user_id")
        .groupBy("product_id", "user_id")
        .agg(
            *line_totals(),
            F.sum("add_to_cart_order").alias("position_sum"),
            F.count("add_to_cart_order").alias("position_count"),
            F.count_if(same_buyer.isNull()).alias("total_orders"),
            (F.count("*") - F.count_if(same_buyer) > 1).alias("repeats"),
        )
    )
    product_stats = buyer_stats.groupBy("product_id").agg(
        *sum_columns("line_count", "total_orders"),
        F.count("*").alias("buyers"),
        F.count_if("repeats").alias("repeat_buyers"),
        reorder_rate_from_totals(),
        F.try_divide(F.sum("position_sum"), F.sum("position_count")).alias(
            "avg_cart_position"
        ),
    )
    catalogue = products.select("product_id").distinct()
    count_cols = ["line_count", "total_orders", "buyers", "repeat_buyers"]
    return catalogue.join(product_stats, "product_id", "left").fillna(0, count_cols)


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank sold products by line count, with their cumulative share and ABC inventory class."""
    line_count = F.col("line_count")
    demand = materialize(
        fact.groupBy("product_id").agg(F.count("*").alias("line_count"))
    )
    total_lines = demand.agg(F.sum(line_count)).scalar()
    ranked = ordered.scan_table(
        demand,
        [-line_count, F.col("product_id")],
        demand_rank=ordered.total(F.lit(1)),
        lines_so_far=ordered.total(line_count),
    )
    preceding_lines = F.col("lines_so_far") - line_count
    class_exprs = [
        F.when(preceding_lines * 100 < total_lines * percent, name)
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        line_count,
        "demand_rank",
        (F.col("lines_so_far") / total_lines).alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )


def _aggregate_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    return skew_join(
        products, fact.groupBy("product_id").agg(*line_totals()), "product_id"
    )
