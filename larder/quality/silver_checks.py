"""Standard data quality checks for the five silver tables, reported before gold is built."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import sum_columns
from larder.layers import bronze, silver
from larder.layers.tables import Tables
from larder.operators import checks
from larder.operators.reshape import union_with_source

logger = logging.getLogger(__name__)

FINDINGS_TABLE = "dq_refresh_findings"

# Expected primary key and non-null columns for each source.
PRIMARY_KEYS = {
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    bronze.LINE_SOURCE: ["order_id", "product_id"],
}
NOT_NULL_COLUMNS = {
    "aisles": ["aisle_id", "aisle"],
    "departments": ["department_id", "department"],
    "products": ["product_id", "product_name", "aisle_id", "department_id"],
    "orders": ["order_id", "user_id"],
    bronze.LINE_SOURCE: ["order_id", "product_id"],
}


def check_nulls(tables: Tables) -> DataFrame:
    """Count the non-null values in each required column."""
    profiles = {
        f"silver_{source}": checks.null_profile(tables.silver(source), columns)
        for source, columns in NOT_NULL_COLUMNS.items()
    }
    return union_with_source("table_name", profiles)


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return all duplicate primary keys. key_2 is null for tables with a single-column key."""
    duplicates = {}
    for source, key_columns in PRIMARY_KEYS.items():
        second_key = (
            F.col(key_columns[1])
            if len(key_columns) > 1
            else F.lit(None).cast("string")
        )
        duplicates[f"silver_{source}"] = checks.duplicates(
            tables.silver(source), key_columns
        ).select(F.col(key_columns[0]).alias("key_1"), second_key.alias("key_2"), "cnt")
    return union_with_source("table_name", duplicates)


def row_counts(tables: Tables) -> DataFrame:
    """Compare bronze and silver row counts, ignoring non-prior orders (dropped by design)."""
    counts = {}
    for source in bronze.SOURCES:
        bronze_df = tables.bronze(source)
        if source == "orders":
            bronze_df = bronze_df.where(silver.is_prior())
        counts[source] = checks.row_counts(
            bronze_count=bronze_df, silver_count=tables.silver(source)
        )
    return union_with_source("source", counts)


def find_products_without_aisle(tables: Tables) -> DataFrame:
    """Return product rows whose aisle_id is null or has no match in the silver aisles."""
    orphans = checks.orphans(tables.products, tables.aisles, "aisle_id")
    return orphans.select("product_id", "product_name", "aisle_id")


def findings(
    tables: Tables, duplicates: DataFrame, counts: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Return one result per table and check, with its checked and flagged row counts.

    Takes the outputs of `find_duplicate_keys`, `row_counts` and `find_products_without_aisle`.
    """
    table = F.col("table_name")
    metrics_by_table = {}
    for source, columns in NOT_NULL_COLUMNS.items():
        has_null = F.array_contains(F.array(*map(F.isnull, columns)), True)
        is_valid_flag = (
            F.col("reordered").isin(0, 1)
            if source == bronze.LINE_SOURCE
            else F.lit(True)
        )
        metrics_by_table[f"silver_{source}"] = tables.silver(source).agg(
            F.count_if(has_null).alias("nulls"),
            (F.count("*") - F.count_if(is_valid_flag)).alias("values"),
        )
    metrics = union_with_source("table_name", metrics_by_table)
    for check_df in (
        duplicates.select(table, F.col("cnt").alias("duplicates")),
        counts.withColumn("table_name", F.concat(F.lit("silver_"), "source")).drop(
            "source"
        ),
        orphans.select(
            F.lit("silver_products").alias("table_name"), F.lit(1).alias("orphans")
        ),
    ):
        metrics = metrics.unionByName(check_df, allowMissingColumns=True)

    check = F.col("check_name")
    flagged = F.col("flagged_rows")
    checked = F.when(check == "row_count", F.col("bronze_count")).otherwise(
        F.col("silver_count")
    )
    return (
        metrics.groupBy(table)
        .agg(*sum_columns(*metrics.columns[1:]))
        .fillna(0)
        .withColumn("row_count", F.col("bronze_count") - F.col("silver_count"))
        .unpivot(
            ["table_name", "bronze_count", "silver_count"],
            None,
            "check_name",
            "flagged_rows",
        )
        .where((check != "values") | (table == f"silver_{bronze.LINE_SOURCE}"))
        .where((check != "orphans") | (table == "silver_products"))
        .select(table, check, checked.alias("checked_rows"), flagged)
        .withColumn("status", F.when(flagged == 0, "ok").otherwise("finding"))
    )


def report_findings(tables: Tables, check_results: DataFrame) -> DataFrame:
    """Store and log the output of `findings`, at WARNING level if any check flagged a row."""
    stored = tables.store(FINDINGS_TABLE, check_results)
    rows = sorted(stored.collect())
    report = "\n".join(
        "{:28} {:10} {:>15,} checked {:>15,} flagged  {}".format(*x) for x in rows
    )
    level = logging.WARNING if any(row.flagged_rows for row in rows) else logging.INFO
    logger.log(level, "the checks of the silver tables found:\n%s", report)
    return stored
