"""Tests for bucketed storage of orders and order lines. All rows are synthetic."""

import pyarrow.parquet as pq

from larder.layers import jobs
from larder.layers.tables import Tables
from larder.storage import buckets
from tests.support import make_line, order, write_sources


def setup_silver_tables(spark, source_dir, warehouse, lines):
    orders = [order(order_id) for order_id in [*range(400), 7]]
    data_dir = write_sources(
        source_dir, raw_orders=orders, raw_order_products_prior=lines
    )
    for job in (jobs.silver_orders, jobs.silver_order_products_prior):
        job(spark, data_dir, warehouse.with_buckets())
    return Tables(spark, data_dir, warehouse.with_buckets())


def test_skewed_order_disables_bucketing_of_lines(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 300)
    lines = [make_line(1, product_id) for product_id in range(900)]
    tables = setup_silver_tables(spark, tmp_path / "sources", warehouse, lines)
    assert tables.warehouse.table("silver_order_products_prior").layout() is None
    assert (
        jobs.gold_fact_order_lines(spark, tables.data_dir, tables.warehouse).count()
        == 900
    )
