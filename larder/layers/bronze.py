"""Bronze layer: source files loaded as tables, preserving all rows and raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from larder.sources import schemas
from larder.sources.csv import read_csv
from larder.storage.warehouse import Warehouse

CSV_SOURCES = ("aisles", "departments", "products", "orders")
LINE_SOURCE = "order_products_prior"
SOURCES = (*CSV_SOURCES, LINE_SOURCE)


def load_csv(warehouse: Warehouse, source_dir: str, source: str) -> DataFrame:
    """Overwrite bronze_<source> with the contents of the <source>.csv file or directory.

    All columns are strings except the two integer columns of order lines, where a non-integer
    value fails the load.
    """
    schema = schemas.SCHEMAS_BY_TABLE[f"raw_{source}"]
    raw_df = read_csv(
        warehouse.spark, csv_path(source_dir, source), required=schema.names
    )
    int_casts = {
        field.name: _cast_int_strict(field.name)
        for field in schema
        if field.dataType == IntegerType()
    }
    return warehouse.table(f"bronze_{source}").replace(raw_df.withColumns(int_casts))


def csv_path(source_dir: str, source: str) -> str:
    """Return the path to a source's CSV file or directory of CSV files."""
    return f"{source_dir}/{source}.csv"


def link_parquet(warehouse: Warehouse, path: str, source: str) -> None:
    """Register existing Parquet files as bronze_<source> without copying them."""
    warehouse.table(f"bronze_{source}").link(
        path, warehouse.spark.read.parquet(path).schema
    )


def _cast_int_strict(col_name: str) -> Column:
    text = F.col(col_name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"{col_name} is not a readable number: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(text.try_cast("int"), parse_error))
