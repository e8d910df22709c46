"""Silver layer: drop bronze rows with null keys, parse numeric columns and add labels.

IDs are kept verbatim as strings, and duplicates are retained for the quality checks to report.
No transformation here shuffles, and all of them support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import labels
from larder.functions.parsing import parse_decimal, parse_integer


def clean_aisles(aisles: DataFrame) -> DataFrame:
    """Return aisles with a non-null ID and name."""
    return aisles.where(both_not_null("aisle_id", "aisle")).select(
        _cast_id("aisle_id"), "aisle"
    )


def clean_departments(departments: DataFrame) -> DataFrame:
    """Return departments with a non-null ID and name."""
    valid_departments = departments.where(both_not_null("department_id", "department"))
    return valid_departments.select(_cast_id("department_id"), "department")


def clean_products(products: DataFrame) -> DataFrame:
    """Return products with a non-null ID and name, even if their aisle is unknown."""
    return products.where(both_not_null("product_id", "product_name")).select(
        _cast_id("product_id"),
        "product_name",
        _cast_id("aisle_id"),
        _cast_id("department_id"),
    )


def clean_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return lines with a non-null order_id and product_id; foreign keys are not validated."""
    return lines.where(both_not_null("order_id", "product_id")).select(
        *extra_columns,
        _cast_id("order_id"),
        _cast_id("product_id"),
        "add_to_cart_order",
        "reordered",
    )


def clean_orders(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid prior orders with parsed numbers and reorder cycle, weekday and hour labels.

    Unparseable numbers become null, so a malformed days_since_prior_order is treated as a first
    order. With `strict`, non-numeric text in a retained order fails the job instead.
    """
    parsed = orders.where(is_valid_order()).select(
        _cast_id("order_id"),
        _cast_id("user_id"),
        "order_dow",
        parse_integer("order_dow", strict).alias("day_number"),
        *(
            parse_decimal(column, strict).alias(column)
            for column in (
                "order_number",
                "days_since_prior_order",
                "order_hour_of_day",
            )
        ),
    )
    interval_days = F.col("days_since_prior_order")
    return parsed.select(
        "order_id",
        "user_id",
        "order_number",
        interval_days,
        labels.reorder_cycle(interval_days).alias("reorder_cycle"),
        labels.reorder_tooltip(interval_days).alias("reorder_tooltip"),
        "order_dow",
        labels.weekday(F.col("day_number")).alias("order_day"),
        "order_hour_of_day",
        labels.clock_hour(F.col("order_hour_of_day")).alias("order_hour_am_pm"),
    )


def is_prior() -> Column:
    """Check whether an order is in the 'prior' history set rather than held out as a label."""
    return F.col("eval_set") == "prior"


def is_valid_order() -> Column:
    """Check whether a bronze row qualifies for silver: a prior order with non-null keys."""
    return is_prior() & both_not_null("order_id", "user_id")


def both_not_null(first_column: str, second_column: str) -> Column:
    """Check that both columns are non-null, in a form that allows Parquet predicate pushdown."""
    return F.col(first_column).isNotNull() & F.col(second_column).isNotNull()


def _cast_id(column: str) -> Column:
    return F.col(column).cast("string").alias(column)
