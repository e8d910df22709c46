"""Audits for invalid values and dropped rows that the standard silver checks do not detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import labels
from larder.functions.parsing import parse_decimal, parse_integer
from larder.layers import silver
from larder.operators import checks
from larder.operators.joins import skew_join
from larder.operators.reshape import union_with_source

# Valid range of each numeric order column (inclusive).
VALID_RANGES = {
    "order_number": (1, 2**31 - 1),
    "order_dow": (0, 6),
    "order_hour_of_day": (0, 23),
    "days_since_prior_order": (0, labels.LONGEST_GAP),
}


def find_invalid_order_values(bronze_orders: DataFrame) -> DataFrame:
    """Count missing, unparseable and out-of-range numeric values in the orders silver retains.

    Rows are grouped by raw string first, so each distinct value is parsed once, not once per row.
    """
    value_counts = (
        bronze_orders.where(silver.is_valid_order())
        .unpivot([], list(VALID_RANGES), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    column = F.col("column_name")
    raw_value = F.col("raw_value")
    parsed = F.when(column == "order_dow", parse_integer("raw_value")).otherwise(
        parse_decimal("raw_value")
    )
    problem = F.when(raw_value.isNull(), "missing").when(parsed.isNull(), "unreadable")
    for name, (low, high) in VALID_RANGES.items():
        problem = problem.when(
            (column == name) & ~parsed.between(low, high), "out_of_range"
        )
    is_first_order = (column == "days_since_prior_order") & raw_value.isNull()
    # Filter with explode: a plain predicate would be pushed below the count and parse every row.
    non_null_problem = F.explode(F.array_compact(F.array(problem))).alias("problem")
    return value_counts.where(~is_first_order).select(
        column, raw_value, non_null_problem, "row_count"
    )


def find_ids_dropped_from_fact(
    bronze_orders: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the IDs whose rows are excluded from the fact table or product KPIs, by issue.

    A single aggregation finds which tables contain each order ID, avoiding an anti-join per issue.
    """
    sources = {"bronze": bronze_orders, "orders": orders, "lines": lines}
    ids_by_source = {
        name: df.select(F.col("order_id").alias("id")) for name, df in sources.items()
    }
    all_ids = union_with_source("place", ids_by_source)
    order_counts = all_ids.groupBy("id").agg(
        *(F.count_if(F.col("place") == name).alias(name) for name in sources)
    )
    has_lines = F.col("lines") > 0
    in_silver = F.col("orders") > 0
    issue = (
        F.when(in_silver, "order_without_lines")
        .when(F.col("bronze") > 0, "dropped_order")
        .otherwise("unknown_order")
    )
    order_issues = order_counts.where(has_lines != in_silver).select(
        issue.alias("issue"), "id", F.greatest("lines", "orders").alias("row_count")
    )
    product_counts = lines.groupBy("product_id").agg(F.count("*").alias("row_count"))
    product_issues = checks.orphans(product_counts, products, "product_id").select(
        F.lit("unknown_product").alias("issue"),
        F.col("product_id").alias("id"),
        "row_count",
    )
    return order_issues.unionByName(product_issues)


def find_invalid_reordered_flags(fact: DataFrame) -> DataFrame:
    """Return distinct order lines whose reordered flag is null or contradicts earlier orders.

    Finding each first purchase takes a single shuffle, by customer and product.
    """
    order_number = F.col("order_number")
    reordered = F.col("reordered")
    first_order_number = F.min(order_number).over(
        Window.partitionBy("user_id", "product_id")
    )
    return (
        fact.where(order_number.isNotNull())
        .withColumn("expected", (order_number > first_order_number).cast("int"))
        .where(~reordered.eqNullSafe(F.col("expected")))
        .select(
            "user_id", "order_id", order_number, "product_id", reordered, "expected"
        )
        .distinct()
    )


def find_department_mismatches(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return product rows whose department is unknown or not the most common in their aisle.

    No table maps aisles to departments, so the mapping is inferred from the most common known
    department among each aisle's product rows (lowest ID on ties). This is also the likely fix.
    """
    known_departments = departments.select(
        "department_id", F.lit(True).alias("is_known")
    ).distinct()
    joined = skew_join(products, known_departments, "department_id", "left")
    most_common_department = F.min_by(
        "department_id", F.struct(-F.col("count"), "department_id")
    )
    aisle_departments = (
        joined.where("is_known")
        .groupBy("aisle_id", "department_id")
        .count()
        .join(aisles, "aisle_id", "left_semi")
        .groupBy("aisle_id")
        .agg(most_common_department.alias("usual_department_id"))
    )
    problem = F.when(F.col("is_known").isNull(), "unknown_department").when(
        F.col("department_id") != F.col("usual_department_id"), "other_department"
    )
    return (
        skew_join(joined, aisle_departments, "aisle_id", "left")
        .select(*products.columns, "usual_department_id", problem.alias("problem"))
        .dropna(subset="problem")
    )


def find_invalid_order_sequences(orders: DataFrame) -> DataFrame:
    """Return customers with an invalid order sequence.

    Orders should be numbered 1, 2, ... with days_since_prior_order null only on the first.
    missing_numbers counts unused numbers below the customer's highest; these truncate retention
    and streaks. surplus_orders counts extra orders that duplicate an order number.
    mislabelled_orders counts orders that the KPIs wrongly treat as first orders, or vice versa.
    Order numbers below 1 are reported by `find_invalid_order_values` instead.
    """
    order_number = F.col("order_number")
    is_mislabelled = F.col("days_since_prior_order").isNull() != (order_number == 1)
    distinct_count = F.count_distinct(order_number)
    issue_counts = {
        "missing_numbers": F.max(order_number) - distinct_count,
        "surplus_orders": F.count("*") - distinct_count,
        "mislabelled_orders": F.count_if("mislabelled"),
    }
    return (
        orders.where(order_number >= 1)
        .groupBy("user_id", order_number, "order_id")
        .agg(F.bool_or(is_mislabelled).alias("mislabelled"))
        .groupBy("user_id")
        .agg(*(count.alias(name) for name, count in issue_counts.items()))
        .where(F.greatest(*issue_counts) > 0)
    )
