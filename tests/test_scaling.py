"""Test limits on broadcasts, shuffles and per-task data volume. All data is synthetic."""

import random
import threading

import pytest

from larder.analytics import dashboard, products
from larder.layers import star
from larder.layers.tables import Tables
from larder.operators import ordered, pruning, similarity
from larder.quality import audits
from larder.session import get_shuffle_partitions
from larder.streaming import checkouts
from larder.streaming.batches import LandingZone
from larder.streaming.lines import FACT_TABLE, stream_fact_order_lines
from larder.validation import jobs as validation
from tests.support import at, to_multiset, frame, write_sources

FACT_SCHEMA = """
    order_id string, user_id string, order_number int, product_id string,
    add_to_cart_order int, reordered int
"""


@pytest.fixture
def fact(spark):
    """Return fact rows for one customer's three orders, spanning an order-number block boundary."""
    baskets = {4095: ["tea", "jam"], 4096: ["tea", "honey", "soap"], 4097: ["tea"]}
    rows = [
        (str(n), "ann", n, item, 1, 0) for n, items in baskets.items() for item in items
    ]
    return frame(spark, FACT_SCHEMA, rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_checkouts_are_never_broadcast(spark):
    additions_df = frame(spark, "order_id string, added_at timestamp", [("1", at(0))])
    checkouts_df = frame(
        spark, "order_id string, changed_at timestamp", [("1", at(60))]
    )
    matched_df = checkouts._join_additions_to_checkouts(additions_df, checkouts_df)
    assert "Broadcast" not in get_physical_plan(matched_df)
    assert matched_df.dropna().count() == 1


def test_report_highlights_runs_kpi_jobs_sequentially(spark, empty_tables, monkeypatch):
    thread_ids = set()

    def stub_job(*_):
        thread_ids.add(threading.get_ident())
        return frame(spark, "label string, total long", [("tea", 1)])

    monkeypatch.setattr(
        validation, "KPI_JOBS_BY_TOPIC", {"product": stub_job, "department": stub_job}
    )
    assert validation.report_highlights(spark, empty_tables).count() == 2
    assert thread_ids == {threading.get_ident()}


def test_large_upsert_keys_are_not_broadcast(spark, empty_tables):
    session = spark.newSession()
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    table = Tables(session, empty_tables).warehouse.table("orders")
    orders_df = session.range(1_000_000).selectExpr("string(id) AS order_id")
    table.replace(orders_df)
    table.upsert(orders_df, ["order_id"])
    assert "Broadcast" not in get_physical_plan(table.read())


def test_shuffle_partitions_grow_with_line_volume_and_never_shrink(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("larder.session.LINE_BYTES_PER_PARTITION", 1000)
    session, partition_counts = spark.newSession(), []
    for count in (5000, 50_000, 10):
        lines = [(str(order_id), "tea", 1, 0) for order_id in range(count)]
        Tables(
            session,
            write_sources(tmp_path / str(count), raw_order_products_prior=lines),
        )
        partition_counts.append(get_shuffle_partitions(session))
    assert 5 * partition_counts[0] < partition_counts[1] == partition_counts[2]


def test_order_lines_scan_limits_partition_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines_df = session.range(700_000).selectExpr("sha2(string(id), 256) AS order_id")
    lines_df.write.parquet(str(tmp_path / "raw_order_products_prior.parquet"))
    assert Tables(session, str(tmp_path)).lines.rdd.getNumPartitions() > 2


def test_compute_streaks_uses_one_shuffle(fact):
    streaks_df = ordered.compute_streaks(
        fact, ["user_id", "product_id"], "order_number"
    )
    assert count_shuffles(streaks_df) == 1
    assert streaks_df.where("size > 1").collect() == [("ann", "tea", 4095, 4097, 3, 3)]


def test_reordered_flag_audit_uses_one_shuffle_and_no_join(fact):
    invalid_df = audits.find_invalid_reordered_flags(fact)
    assert count_shuffles(invalid_df) == 1 and "Join" not in get_physical_plan(
        invalid_df
    )
    assert to_multiset(invalid_df) == to_multiset(
        ("ann", str(n), n, "tea", 0, 1) for n in (4096, 4097)
    )


def test_reorder_stats_count_shared_orders_without_expand(spark):
    purchases = [("1", "ann"), ("1", "ann"), ("1", "bo"), ("1", "bo"), ("2", "bo")]
    fact_df = frame(
        spark,
        FACT_SCHEMA,
        [(order_id, user_id, 1, "tea", 2, 1) for order_id, user_id in purchases],
    )
    stats_df = products.compute_reorder_stats(fact_df, fact_df)
    assert "Expand" not in get_physical_plan(stats_df)
    assert stats_df.collect() == [("tea", 5, 2, 2, 1, 100.0, 2.0)]


def test_cube_counts_duplicate_order_id_once_per_cell(spark):
    order_rows = [("1", "ann", "Mon"), ("1", "bo", "Fri")]
    cube_df = dashboard.build_dashboard_cube(
        frame(
            spark, "raw_order_products_prior", [("1", "tea", 1, 1), ("1", "jam", 2, 0)]
        ),
        frame(spark, "order_id string, user_id string, order_day string", order_rows),
        frame(
            spark,
            "product_id string, department_name string",
            [("tea", "a"), ("jam", "b")],
        ),
        frame(spark, "user_id string, segment_sort int", [("ann", 1), ("bo", 1)]),
    )
    cells = {row[:3]: row[3:] for row in cube_df.collect()}
    assert cells[None, None, None] == (4, 1, 2, 50.0)
    assert cells["a", None, None] == (2, 1, 2, 100.0)
    assert cells[None, None, "Fri"] == cells[None, None, "Mon"] == (2, 1, 1, 50.0)


def test_replace_and_append_use_zstd_compression(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}
    assert to_multiset(table.read()) == to_multiset(spark.range(5))


@pytest.fixture
def scattered(spark, tmp_path, warehouse):
    """Return tables with 900 orders and line events for only the first and last order."""
    orders = [
        (str(n), "ann", "prior", str(n), "1", "09", "3.0") for n in range(100, 1000)
    ]
    events = [(n, str(n), "tea", 1, 0, at(0), at(1)) for n in (100, 999)]
    data_dir = write_sources(tmp_path / "sources", raw_orders=orders, line_feed=events)
    return Tables(spark, data_dir, warehouse)


@pytest.mark.parametrize(("words", "most"), [(2, 5001), (2**20, 400)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(pruning, "MAX_SIEVE_WORDS", words)
    ids = [(None,), *((str(number),) for number in range(5000))]
    keys_df = frame(spark, "id string", ids[::50])
    table_df = frame(spark, "id string", ids)
    matched_keys = {
        tuple(row)
        for row in table_df.where(pruning.build_bloom_filter(keys_df, "id")).collect()
    }
    assert matched_keys >= set(ids[::50]) and len(matched_keys) <= most


def test_candidate_generation_skips_singleton_buckets(spark, monkeypatch):
    compared_groups = set()
    original_candidates = similarity._candidates

    def spy_candidates(bucketed_df, partners_df):
        compared_groups.update(row.group for row in bucketed_df.collect())
        return original_candidates(bucketed_df, partners_df)

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    monkeypatch.setattr(similarity, "MEMBERS_PER_TILE", 4)
    sets = {"a": range(10), "b": range(1, 11), "lone": range(50, 60)}
    rows = [(name, item) for name, items in sets.items() for item in items] * 2
    matches_df = similarity.similar_sets(
        frame(spark, "group string, item int", rows), 10
    )
    assert to_multiset(matches_df) == to_multiset(
        [("a", "b", 9, 9 / 11), ("b", "a", 9, 9 / 11)]
    )
    assert compared_groups == {"a", "b"}


def test_line_micro_batch_prunes_stored_orders_before_join(
    scattered, tmp_path, monkeypatch
):
    order_counts = []
    original_join = star.fact_order_lines

    def spy_join(lines_df, orders_df, *args):
        order_counts.append(orders_df.count())
        return original_join(lines_df, orders_df, *args)

    monkeypatch.setattr(pruning, "MAX_RANGES", 1)
    monkeypatch.setattr(star, "fact_order_lines", spy_join)
    scattered.source("line_feed").write.parquet(str(tmp_path / "line_feed.parquet"))
    stream_fact_order_lines(scattered, LandingZone(str(tmp_path))).awaitTermination()
    assert len(order_counts) == 1 and order_counts[0] < 90
    assert to_multiset(
        scattered.warehouse.read(FACT_TABLE).select("event_id")
    ) == to_multiset([(100,), (999,)])
