"""Register tables and views in the catalog, replacing existing entries without deleting files.

Names are quoted and qualified, as in `shop`.`orders`.
"""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as Entry
from pyspark.sql.types import StructType

TABLE_DESCRIPTION = "Stored by Larder"


def is_managed(spark: SparkSession, name: str) -> bool:
    """Return whether `name` is a managed table, whose files are deleted when it is dropped."""
    entry = _get_catalog_entry(spark, name)
    return entry is not None and entry.tableType == "MANAGED"


def archive_managed_table(spark: SparkSession, name: str) -> None:
    """Rename a managed table to <name>_replaced_<id> and create a view of it under the old name."""
    archive_name = f"{name.removesuffix('`')}_replaced_{uuid.uuid4().hex[:8]}`"
    spark.sql(f"ALTER TABLE {name} RENAME TO {archive_name}")
    spark.sql(f"CREATE VIEW {name} AS SELECT * FROM {archive_name}")


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or replace an external Parquet table, atomically if only its location changes."""
    entry = _get_catalog_entry(spark, name)
    if entry and entry.description == TABLE_DESCRIPTION:
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", args={"path": path})
            return
    if entry:
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")
    spark.catalog.createTable(name, path, "parquet", schema, TABLE_DESCRIPTION)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view, first dropping any table with the same name."""
    entry = _get_catalog_entry(spark, name)
    if entry and entry.tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _get_catalog_entry(spark: SparkSession, name: str) -> Entry | None:
    return spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
