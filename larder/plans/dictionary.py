"""Statistics and a data dictionary for a warehouse's catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import checks
from larder.operators.reshape import union_with_source
from larder.session import run_concurrently
from larder.storage.warehouse import Warehouse


def record_statistics(warehouse: Warehouse, table_names: Sequence[str]) -> None:
    """Record each table's row count and size in the catalog for the SQL query optimizer."""
    statements = [
        f"ANALYZE TABLE {warehouse.sql_name(name)} COMPUTE STATISTICS"
        for name in table_names
    ]
    run_concurrently(warehouse.spark, warehouse.spark.sql, statements)


def build_data_dictionary(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per column with its data type and null count, as seen through the catalog."""
    spark = warehouse.spark

    def profile_columns(name: str) -> DataFrame:
        df = spark.table(warehouse.sql_name(name))
        is_view = spark.catalog.getTable(warehouse.sql_name(name)).tableType == "VIEW"
        position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
        return checks.null_profile(df, df.columns).select(
            F.lower("column_name").alias("column_name"),
            position.alias("column_position"),
            F.element_at(F.lit([dtype for _, dtype in df.dtypes]), position).alias(
                "data_type"
            ),
            F.lit("view" if is_view else "table").alias("object_type"),
            F.col("total_rows").alias("row_count"),
            (F.col("total_rows") - F.col("non_null_rows")).alias("null_count"),
        )

    return union_with_source(
        "table_name",
        dict(zip(table_names, run_concurrently(spark, profile_columns, table_names))),
    )
