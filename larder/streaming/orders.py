"""Streaming jobs for incoming order files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.layers import silver, star
from larder.layers.tables import Tables
from larder.storage.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.batches import LandingZone

ORDERS_TABLE = "live_silver_orders"
SEGMENTS_TABLE = "live_customer_segments"


def stream_silver_orders(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Clean and label orders as they arrive. Malformed numbers do not fail the stream."""

    def write_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        batches.append_idempotent(warehouse.table(ORDERS_TABLE), batch)

    orders = silver.clean_orders(landing.read(tables.spark, "raw_orders"))
    return batches.start(ORDERS_TABLE, orders, write_batch, tables.warehouse, landing)


def stream_customer_segments(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Maintain each customer's order count and loyalty segment.

    The state is one small row per customer, and each batch upserts only the customers that changed.
    """

    def write_batch(updates: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(SEGMENTS_TABLE).upsert(updates, ["user_id"])

    customers = (
        star.dim_customers(
            silver.clean_orders(landing.read(tables.spark, "raw_orders"))
        )
        .withColumnRenamed("Customer_Segment", "customer_segment")
        .drop("segment_sort", "segment_description")
    )
    return batches.start(
        SEGMENTS_TABLE, customers, write_batch, tables.warehouse, landing, "update"
    )
