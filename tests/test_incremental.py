"""Tests that incremental loads tolerate any batching or order, reruns and crashes between tables."""

import pytest
from pyspark.sql import functions as F
from larder.incremental import jobs
from larder.layers import jobs as layers
from larder.layers.tables import Tables
from larder.validation.jobs import report_highlights
from tests.support import (
    at,
    to_multiset,
    make_change,
    make_line,
    order,
    product,
    write_sources,
)

CURRENT_CUSTOMERS_SQL = (
    "WITH silver_orders AS (FROM silver_orders_upsert) FROM ({gold_dim_customers})"
)


def setup_star_schema(spark, data_dir, warehouse):
    for job in (
        layers.silver_orders,
        layers.gold_dim_customers,
        layers.gold_fact_order_lines,
    ):
        job(spark, data_dir, warehouse)
    return Tables(spark, data_dir, warehouse)


def split_feed(feed, batch_index):
    """Return one of two feed batches, each containing both old and new records."""
    return feed.where(F.col(feed.columns[0]) % 2 == batch_index)


@pytest.fixture
def shop(tmp_path):
    return write_sources(
        tmp_path / "sources",
        raw_orders=[order(1, "ann"), order(2, "ann")],
        raw_order_products_prior=[make_line(1, "tea"), make_line(5, "tea")],
        raw_products=[product("tea", "Tea"), product("jam", "Jam")],
        order_feed=[make_change(1, "insert", order(3, "ann"), 5)],
    )


def test_reports_segment_changes_when_feed_was_already_applied(spark, shop, warehouse):
    jobs.silver_orders_upsert(spark, shop, warehouse)
    for _ in range(2):
        segment_changes = jobs.customer_segment_moves(spark, shop, warehouse)
        assert to_multiset(segment_changes) == to_multiset(
            [("ann", 2, 3, "First-time (1–2)", "New (3–5)")]
        )
