"""Streaming jobs for order lines. Batches join to orders and products as of processing time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import time
from larder.functions.measures import sum_columns
from larder.incremental.orders import apply_load
from larder.layers import kpis, silver, star
from larder.layers.tables import Tables
from larder.operators.pruning import build_range_filter, build_bloom_filter
from larder.sources.parquet import source_path
from larder.storage import files
from larder.storage.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.batches import LandingZone

FACT_TABLE = "live_fact_order_lines"
QUARANTINE_TABLE = "live_lines_set_aside"
PRODUCT_COUNTS_TABLE = "live_product_counts"
TOP_PRODUCTS_TABLE = "live_top_products"
DEMAND_TABLE = "live_hourly_department_demand"
QUALITY_TABLE = "live_line_quality"


def stream_fact_order_lines(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Deduplicate line events and append them to the fact table.

    Events with a null ID or no matching order are quarantined with a reason. On startup, the job
    merges the source directory's order feed, if present, and retries the unmatched events.
    """
    reason = F.when(
        silver.both_not_null("order_id", "product_id"), "no_order"
    ).otherwise("null_id")

    def write_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        fact_table = warehouse.table(FACT_TABLE)
        with batches.staged(batch, warehouse) as events:
            lines = silver.clean_lines(events, "event_id")
            fact_df = _build_fact_rows(
                tables.orders.where(build_bloom_filter(lines, "order_id")),
                lines,
                "event_id",
            )
            loaded_df = (
                fact_table.read()
                if fact_table.already_written()
                else fact_table.append(fact_df)
            )
            rejected_df = events.join(loaded_df, "event_id", "left_anti").withColumn(
                "reason", reason
            )
            batches.append_idempotent(warehouse.table(QUARANTINE_TABLE), rejected_df)

    _merge_order_feed(tables)
    _reprocess_pending_lines(tables)
    events = batches.deduplicate_events(landing.read(tables.spark, "line_feed"))
    return batches.start(FACT_TABLE, events, write_batch, tables.warehouse, landing)


def stream_top_products(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Maintain running line counts per product name, and publish the top 20 after each batch."""

    def write_batch(lines: DataFrame, warehouse: Warehouse) -> None:
        counts_table = warehouse.table(PRODUCT_COUNTS_TABLE)
        product_counts = star.lines_per_product(_build_fact_rows(tables.orders, lines))
        counts_by_name = kpis.count_lines_by(
            "product_name", product_counts, tables.dim_products
        )
        batches.merge_counts_idempotent(counts_table, counts_by_name, ["product_name"])
        warehouse.table(TOP_PRODUCTS_TABLE).replace(kpis.get_top_n(counts_table.read()))

    lines = silver.clean_lines(landing.read(tables.spark, "raw_order_products_prior"))
    return batches.start(
        TOP_PRODUCTS_TABLE, lines, write_batch, tables.warehouse, landing
    )


def stream_hourly_department_demand(
    tables: Tables, landing: LandingZone
) -> StreamingQuery:
    """Count lines per department and UTC hour. Windows never close, so late events update them."""
    key_columns = ["hour_start", "department_name"]
    aggregations = {
        "line_count": F.count("*"),
        "reordered_lines": F.count_if(F.col("reordered") == 1),
        "late_lines": F.count_if(
            time.micros_between("added_at", "received_at") > time.MICROS_PER_HOUR
        ),
    }

    def write_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        hour = time.utc_hour("added_at").alias("hour_start")
        product_counts = batch.groupBy(hour, "product_id").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        with batches.staged(product_counts, warehouse) as staged_counts:
            enriched_df = staged_counts.join(tables.dim_products, "product_id")
            demand = enriched_df.groupBy(*key_columns).agg(*sum_columns(*aggregations))
            batches.merge_counts_idempotent(
                warehouse.table(DEMAND_TABLE), demand, key_columns
            )

    feed = landing.read(tables.spark, "line_feed")
    events = batches.deduplicate_events(
        feed.where(silver.both_not_null("order_id", "product_id"))
    )
    return batches.start(DEMAND_TABLE, events, write_batch, tables.warehouse, landing)


def stream_line_quality_monitor(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Count total rows, distinct events, null IDs and invalid flags per UTC arrival date."""

    def write_batch(updates: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(QUALITY_TABLE).upsert(updates, ["received_date"])

    feed = landing.read(tables.spark, "line_feed")
    is_event = F.col("is_event")
    is_valid_flag = F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))
    report = (
        feed.withColumn("is_event", F.lit(False))
        .unionByName(
            batches.deduplicate_events(feed).withColumn("is_event", F.lit(True))
        )
        .groupBy(time.utc_date("received_at").alias("received_date"))
        .agg(
            F.count_if(~is_event).alias("total_rows"),
            F.count_if(is_event).alias("distinct_events"),
            F.count_if(is_event & F.col("order_id").isNull()).alias("null_order_id"),
            F.count_if(is_event & F.col("product_id").isNull()).alias(
                "null_product_id"
            ),
            F.count_if(is_event & ~is_valid_flag).alias("bad_reordered"),
        )
    )
    return batches.start(
        QUALITY_TABLE, report, write_batch, tables.warehouse, landing, "update"
    )


def _build_fact_rows(
    orders: DataFrame, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    return star.fact_order_lines(
        lines, orders.where(build_range_filter(lines, "order_id")), *extra_columns
    )


def _merge_order_feed(tables: Tables) -> None:
    if files.exists(tables.spark, source_path(tables.data_dir, "order_feed")):
        changes = tables.source("order_feed")
        if not changes.isEmpty():
            apply_load(tables, changes)


def _reprocess_pending_lines(tables: Tables) -> None:
    """Move quarantined lines whose order has since arrived to the fact table. Idempotent."""
    fact_table, quarantine_table = map(
        tables.warehouse.table, (FACT_TABLE, QUARANTINE_TABLE)
    )
    if quarantine_table.exists():
        pending_lines = silver.clean_lines(quarantine_table.read(), "event_id")
        fact_df = _build_fact_rows(tables.orders, pending_lines, "event_id")
        if not fact_df.isEmpty():
            loaded_df = fact_table.upsert(fact_df, ["event_id"])
            quarantine_table.replace_keys(
                loaded_df.select("event_id").distinct(),
                quarantine_table.read().limit(0),
            )
