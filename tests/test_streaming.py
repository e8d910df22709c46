"""Test that each stream recovers from a mid-batch interruption without data loss or duplicates."""

import datetime
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from larder.layers.tables import Tables
from larder.sources.parquet import source_path
from larder.streaming import checkouts, lines, orders, products
from larder.streaming.batches import LandingZone
from tests.support import (
    at,
    to_multiset,
    make_change,
    make_event,
    make_line,
    order,
    product,
    stopped_after,
    write_sources,
    write_table,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def tables(spark, tmp_path, warehouse):
    data_dir = write_sources(
        tmp_path / "sources",
        raw_orders=[order(1, "ann"), order(2, "bob"), order(2, "bob")],
        raw_products=[product("tea", "Tea", 1, 1), product("jam", "Jam", 1, 2)],
        raw_aisles=[("1", "shelf")],
        raw_departments=[("1", "drinks")],
    )
    return Tables(spark, data_dir, warehouse)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes one file per feed batch, with mtimes in batch order."""

    def write_feeds(**feeds):
        landing = LandingZone(str(tmp_path / "landing"), 1)
        for name, batches in feeds.items():
            for batch_number, rows in enumerate(batches, 1):
                path = Path(
                    source_path(landing.folder, name), f"{batch_number}.parquet"
                )
                write_table(path, name, rows)
                os.utime(path, (batch_number, batch_number))
        return landing

    return write_feeds


def run_with_restart(job, tables, landing, commits):
    with stopped_after(commits):
        job(tables, landing).awaitTermination()
    job(tables, landing).awaitTermination()


def test_source_duplicates_are_preserved_and_restart_adds_none(tables, land):
    batches = [[order(1), order(1)], [order(1), order(2, dow="x")], [order(3, None)]]
    run_with_restart(
        orders.stream_silver_orders, tables, land(raw_orders=batches), commits=2
    )
    stored_df = tables.warehouse.read(orders.ORDERS_TABLE).select(
        "order_id", "order_day"
    )
    assert to_multiset(stored_df) == {("1", "Sun"): 3, ("2", "Unknown"): 1}


def test_customer_segment_updates_as_orders_arrive(tables, land):
    batches = [
        [order(9, "ann"), order(5, "bob")],
        [order(10, "ann")],
        [order(10, "ann")],
    ]
    run_with_restart(
        orders.stream_customer_segments, tables, land(raw_orders=batches), commits=2
    )
    assert to_multiset(tables.warehouse.read(orders.SEGMENTS_TABLE)) == to_multiset(
        [("ann", "10", "9", 3, "New (3–5)"), ("bob", "5", "5", 1, "First-time (1–2)")]
    )


def test_each_event_is_loaded_or_quarantined_exactly_once(tables, land):
    valid_event = make_event(1, make_line(1, "tea"))
    orphan_event = make_event(4, make_line(9, "tea"))
    batches = [
        [valid_event, valid_event],
        [
            make_event(2, make_line(1, "tea")),
            make_event(3, make_line(2, "jam")),
            orphan_event,
            make_event(5, make_line(1, None)),
        ],
        [valid_event, orphan_event],
    ]
    run_with_restart(
        lines.stream_fact_order_lines, tables, land(line_feed=batches), commits=3
    )
    fact_df = tables.warehouse.read(lines.FACT_TABLE).select("event_id", "user_id")
    quarantine_df = tables.warehouse.read(lines.QUARANTINE_TABLE).select(
        "event_id", "reason"
    )
    assert to_multiset(fact_df) == to_multiset(
        [(1, "ann"), (2, "ann"), (3, "bob"), (3, "bob")]
    )
    assert to_multiset(quarantine_df) == to_multiset([(4, "no_order"), (5, "null_id")])


def test_line_stream_applies_order_change_feed(spark, tmp_path, warehouse, land):
    data_dir = write_sources(
        tmp_path / "sources",
        raw_orders=[order(1, "ann"), order(2, "bob")],
        order_feed=[
            make_change(1, "insert", order(9, "cy"), 0),
            make_change(2, "delete", order(2), 0),
        ],
    )
    landing = land(
        line_feed=[
            [make_event(order_id, make_line(order_id, "tea")) for order_id in (1, 2, 9)]
        ]
    )
    for _ in range(2):
        query = lines.stream_fact_order_lines(
            Tables(spark, data_dir, warehouse), landing
        )
        query.awaitTermination()
        fact_df = warehouse.read(lines.FACT_TABLE).select("event_id", "user_id")
        assert to_multiset(fact_df) == to_multiset([(1, "ann"), (9, "cy")])


def test_top_products_aggregates_across_batches(tables, land):
    batches = [
        [make_line(1, "tea")],
        [make_line(2, "jam"), make_line(1, "tea")],
        [make_line(1, "jam"), make_line(9, "tea")],
    ]
    landing = land(raw_order_products_prior=batches)
    run_with_restart(lines.stream_top_products, tables, landing, commits=3)
    assert dict(tables.warehouse.read(lines.TOP_PRODUCTS_TABLE).collect()) == {
        "Jam": 3,
        "Tea": 2,
    }


def test_late_event_updates_its_hourly_window(tables, land):
    first_event = make_event(
        1, make_line(1, "tea", reordered=1), seconds=3599, delay=3600
    )
    batches = [
        [first_event],
        [
            make_event(2, make_line(9, "jam"), seconds=9 * SECONDS_PER_DAY),
            make_event(3, make_line(None, "tea")),
        ],
        [
            make_event(4, make_line(1, "tea"), seconds=0, delay=10 * SECONDS_PER_DAY),
            first_event,
        ],
    ]
    landing = land(line_feed=batches)
    run_with_restart(lines.stream_hourly_department_demand, tables, landing, commits=2)
    offset_seconds = F.unix_seconds("hour_start") - at(0).timestamp()
    demand_df = tables.warehouse.read(lines.DEMAND_TABLE).withColumn(
        "hour_start", offset_seconds
    )
    assert to_multiset(demand_df) == to_multiset(
        [(0, "drinks", 2, 1, 1), (9 * SECONDS_PER_DAY, "Unknown", 1, 0, 0)]
    )


def test_redelivery_increments_row_count_but_not_event_count(tables, land):
    invalid_event = make_event(1, make_line(None, None, reordered=None))
    batches = [
        [invalid_event],
        [
            invalid_event,
            make_event(2, make_line(1, "tea"), seconds=9 * SECONDS_PER_DAY),
        ],
        [invalid_event],
    ]
    run_with_restart(
        lines.stream_line_quality_monitor, tables, land(line_feed=batches), commits=2
    )
    assert to_multiset(tables.warehouse.read(lines.QUALITY_TABLE)) == to_multiset(
        [
            (datetime.date(2025, 6, 1), 3, 1, 1, 1, 1),
            (datetime.date(2025, 6, 10), 1, 1, 0, 0, 0),
        ]
    )


def test_cart_additions_match_checkouts_regardless_of_arrival_order(tables, land):
    addition = make_event(1, make_line(1, "tea"))
    checkout = make_change(11, "insert", order(2, "bob"), 60)
    landing = land(
        line_feed=[
            [addition, make_event(2, make_line(1, "jam"), seconds=-0.5)],
            [
                make_event(3, make_line(2, "tea"), seconds=59.75),
                make_event(4, make_line(2, "jam"), seconds=61),
            ],
            [addition, make_event(5, make_line(3, "tea"), seconds=9 * SECONDS_PER_DAY)],
        ],
        order_feed=[
            [checkout],
            [
                make_change(12, "insert", order(1, "ann"), 3600),
                make_change(13, "update", order(2), 70),
            ],
            [make_change(14, "insert", order(1, "cy"), 3600), checkout],
        ],
    )
    run_with_restart(checkouts.stream_cart_checkout_match, tables, landing, commits=3)
    matches_df = tables.warehouse.read(checkouts.MATCHES_TABLE)
    assert to_multiset(
        matches_df.select("event_id", "change_id", "user_id", "wait_seconds")
    ) == to_multiset(
        [(1, 12, "ann", 3600), (1, 14, "cy", 3600), (3, 11, "bob", 0.25)]
        + [(event_id, None, None, None) for event_id in (2, 4, 5)]
    )


def test_stale_change_does_not_overwrite_or_restore_product(tables, land):
    batches = [
        [
            make_change(3, "delete", product("jam"), 30),
            make_change(4, "update", product("tea", "Chai"), 30),
        ],
        [
            make_change(1, "update", product("jam", "Old"), 10),
            make_change(2, "delete", product("tea"), 30),
        ],
        [make_change(5, "insert", product("oats", "Oats", 1, 1), 5)],
    ]
    landing = land(product_feed=batches)
    run_with_restart(products.stream_dim_products_upsert, tables, landing, commits=2)
    assert to_multiset(tables.dim_products) == to_multiset(
        [("tea", "Chai", "Unknown", "Unknown"), ("oats", "Oats", "shelf", "drinks")]
    )
