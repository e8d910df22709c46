"""Schemas of the source tables and feeds. IDs and CSV values are always strings."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _make_string_fields(*names: str) -> list[StructField]:
    return _make_fields(StringType(), *names)


def _make_change_feed_schema(*columns: str) -> StructType:
    return StructType(
        _make_fields(LongType(), "change_id")
        + _make_string_fields("change_type", *columns)
        + _make_fields(TimestampType(), "changed_at", "received_at")
    )


AISLES = StructType(_make_string_fields("aisle_id", "aisle"))
DEPARTMENTS = StructType(_make_string_fields("department_id", "department"))
PRODUCTS = StructType(_make_string_fields(*PRODUCT_COLUMNS))
ORDERS = StructType(_make_string_fields(*ORDER_COLUMNS))
LINES = StructType(
    _make_string_fields("order_id", "product_id")
    + _make_fields(IntegerType(), "add_to_cart_order", "reordered")
)
CSV_LINES = StructType(
    _make_string_fields("file_name")
    + _make_fields(LongType(), "line_no")
    + _make_string_fields("line_text")
)
KPI_SHEET = StructType(
    _make_string_fields("metric") + _make_fields(DoubleType(), "sheet_value")
)

ORDER_FEED = _make_change_feed_schema(*ORDER_COLUMNS)
PRODUCT_FEED = _make_change_feed_schema(*PRODUCT_COLUMNS)
LINE_FEED = StructType(
    _make_fields(LongType(), "event_id")
    + LINES.fields
    + _make_fields(TimestampType(), "added_at", "received_at")
)

SCHEMAS_BY_TABLE = {
    "raw_aisles": AISLES,
    "raw_departments": DEPARTMENTS,
    "raw_products": PRODUCTS,
    "raw_orders": ORDERS,
    "raw_order_products_prior": LINES,
    "raw_order_products_train": LINES,
    "order_csv_lines": CSV_LINES,
    "kpi_sheet": KPI_SHEET,
    "order_feed": ORDER_FEED,
    "product_feed": PRODUCT_FEED,
    "line_feed": LINE_FEED,
}
