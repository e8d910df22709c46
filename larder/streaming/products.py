"""Streaming job for product catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.incremental.products import merge_into_dimension
from larder.layers.tables import Tables
from larder.storage.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.batches import LandingZone

DIMENSION_TABLE = "gold_dim_products"


def stream_dim_products_upsert(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Merge product catalog changes into the product dimension. The merge itself is idempotent."""

    def write_batch(changes: DataFrame, _warehouse: Warehouse) -> None:
        merge_into_dimension(tables, changes)

    tables.store_if_absent(DIMENSION_TABLE, tables.dim_products)
    changes = landing.read(tables.spark, "product_feed")
    return batches.start(
        DIMENSION_TABLE, changes, write_batch, tables.warehouse, landing
    )
