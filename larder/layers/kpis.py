"""Gold layer: KPI tables.

The populations differ on purpose. Metrics over sales (see `star.aggregate_order_sales`) include
only orders with lines, while metrics over orders or the customer dimension include every order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import rounded_mean, rounded_ratio, sum_columns
from larder.operators.joins import skew_join
from larder.operators.reshape import unpivot_metrics, union_all

TOP_N = 20


def total_orders() -> Column:
    """Return the exact distinct order count, aggregated over sales."""
    return F.count_distinct("order_id").alias("total_orders")


def total_customers() -> Column:
    """Return the exact distinct customer count, aggregated over sales."""
    return F.count_distinct("user_id").alias("total_customers")


def reorder_rate() -> Column:
    """Return the percentage of lines in sales that are reorders, ignoring null flags."""
    return rounded_ratio(F.sum("flag_sum"), F.sum("flag_count"), times=100).alias(
        "reorder_rate"
    )


def avg_reorder_cycle() -> Column:
    """Return the mean days since the prior order over sales, weighted by reordered line count."""
    interval_days = F.col("days_since_prior_order")
    reorder_count = F.col("reorder_count")
    weight = F.when(interval_days.isNotNull(), reorder_count)
    return rounded_ratio(F.sum(interval_days * reorder_count), F.sum(weight)).alias(
        "avg_reorder_cycle"
    )


def avg_days_between_orders() -> Column:
    """Return the mean days since the prior order, averaged over orders rather than customers."""
    return rounded_mean(F.col("days_since_prior_order")).alias(
        "avg_days_between_orders"
    )


def avg_orders_per_customer() -> Column:
    """Return the mean order count, aggregated over the customer dimension."""
    return rounded_mean(F.col("total_orders")).alias("avg_orders_per_customer")


def pct_repeat_customers() -> Column:
    """Return the percentage of customer dimension rows with more than one order."""
    is_repeat_customer = (F.col("total_orders") > 1).cast("int")
    return rounded_mean(is_repeat_customer, times=100).alias("pct_repeat_customers")


def compute_headline_kpis(
    sales: DataFrame, orders: DataFrame, customers: DataFrame, with_totals: bool = True
) -> DataFrame:
    """Compute the headline KPIs as (metric, value) rows in one pass over each input.

    With `with_totals=False`, return only the five metrics that can be estimated from a sample.
    """
    totals = [total_orders(), total_customers()] if with_totals else []
    return union_all(
        unpivot_metrics(metrics)
        for metrics in (
            sales.agg(*totals, reorder_rate(), avg_reorder_cycle()),
            customers.agg(avg_orders_per_customer(), pct_repeat_customers()),
            orders.agg(avg_days_between_orders()),
        )
    )


def orders_by_day_of_week(sales: DataFrame) -> DataFrame:
    """Count orders per weekday."""
    return sales.groupBy("order_day").agg(total_orders())


def orders_by_hour_of_day(sales: DataFrame) -> DataFrame:
    """Count orders per hour. Each invalid hour gets its own row, labelled 'Unknown'."""
    return sales.groupBy(
        F.col("order_hour_of_day").alias("24hr_clock"),
        F.col("order_hour_am_pm").alias("am_pm"),
    ).agg(total_orders())


def customers_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers with at least one order line, per loyalty segment."""
    buyer_ids = sales.select("user_id").distinct()
    by_segment = customers.join(buyer_ids, "user_id").groupBy("Customer_Segment")
    return by_segment.agg(F.count("*").alias("total_customers"))


def orders_by_reorder_cycle(sales: DataFrame) -> DataFrame:
    """Count order lines per reorder cycle. The dashboard calls this line count total_orders."""
    by_cycle = sales.groupBy(F.col("reorder_cycle").alias("reorder_cycle_label"))
    return by_cycle.agg(F.sum("line_count").alias("total_orders"))


def count_lines_by(
    group_column: str, product_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum `star.lines_per_product` by a product dimension column, aliased as total_orders.

    IDs that share a name are grouped together. Products missing from the dimension are dropped.
    """
    joined = skew_join(products, product_lines, "product_id")
    return joined.groupBy(group_column).agg(F.sum("line_count").alias("total_orders"))


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort a KPI table by its last column (the count) descending, breaking ties by the first."""
    return counts.orderBy(F.desc(counts.columns[-1]), counts.columns[0])


def get_top_n(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` rows of a KPI table by count."""
    return sort_by_count_desc(counts).limit(n)
