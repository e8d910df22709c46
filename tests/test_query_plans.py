"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from larder.layers import kpis, star
from larder.layers.tables import Tables
from larder.operators.joins import skew_join
from larder.operators.pruning import build_range_filter
from larder.quality import repairs
from larder.session import (
    JOB_SETTINGS,
    set_if_unset,
    compute_shuffle_settings,
    configure_shuffle_partitions,
)


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a query and returns its final physical plan."""

    def explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast off and low skew thresholds to simulate large inputs."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    set_if_unset(session, JOB_SETTINGS | settings)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session, key_col):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return session.range(300_000).withColumn(key_col, key.cast("string"))


def test_parquet_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_tables, plan_of
):
    plan = plan_of(Tables(spark, sample_tables).sales.agg(kpis.total_orders()))
    assert "EqualTo(eval_set,prior)" in plan and "IsNotNull(product_id)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,user_id:string,eval_set:string",
        "order_id:string,product_id:string",
    }


def test_order_cleaning_avoids_shuffles_and_python_udfs(spark, sample_tables, plan_of):
    assert not re.search(
        "Exchange|Python", plan_of(Tables(spark, sample_tables).orders)
    )


def test_line_deduplication_uses_hash_aggregate_without_sorting(
    spark, sample_tables, plan_of
):
    plan = plan_of(repairs.deduplicate_order_lines(Tables(spark, sample_tables).lines))
    assert "HashAggregate" in plan and not re.search("Sort|ObjectHashAggregate", plan)


def test_top_products_avoids_broadcast_and_global_sort(
    as_if_large, sample_tables, plan_of
):
    tables = Tables(as_if_large, sample_tables)
    counts_df = kpis.count_lines_by(
        "product_name", tables.product_lines, tables.dim_products
    )
    plan = plan_of(kpis.get_top_n(counts_df))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Broadcast|Cartesian|rangepartitioning", plan)


def test_fact_join_splits_skewed_order_across_tasks(
    as_if_large, sample_tables, plan_of
):
    lines_df = make_skewed_df(as_if_large, "order_id").withColumns(
        dict.fromkeys(["product_id", "add_to_cart_order", "reordered"], F.hash("id"))
    )
    fact_df = star.fact_order_lines(lines_df, Tables(as_if_large, sample_tables).orders)
    assert "skew=true" in plan_of(fact_df.agg(F.sum("reordered")))


def test_skew_join_splits_hot_key_when_plain_join_does_not(as_if_large, plan_of):
    skewed_df = make_skewed_df(as_if_large, "key")
    counts_df = skewed_df.groupBy("key").count()
    checksum = F.sum(F.col("id") * F.col("count"))
    assert "skew=true" not in plan_of(skewed_df.join(counts_df, "key").agg(checksum))
    assert "skew=true" in plan_of(skew_join(skewed_df, counts_df, "key").agg(checksum))


def test_range_filter_skips_most_stored_orders_for_small_load(spark, empty_tables):
    ids_df = spark.range(1_000_000, numPartitions=2).selectExpr(
        "string(hash(id)) AS order_id"
    )
    stored_df = Tables(spark, empty_tables).store("silver_orders", ids_df)
    filtered_df = stored_df.where(build_range_filter(ids_df.limit(2), "order_id"))
    assert len(filtered_df.collect()) == 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_jobs_preserve_explicit_session_settings(spark, empty_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    Tables(session, empty_tables)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    assert compute_shuffle_settings(session, 2**40) == {}
    session.conf.unset("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    for input_bytes, num_partitions in {
        2**20: cores,
        2**40: 32_768,
        2**50: 200_000,
    }.items():
        assert compute_shuffle_settings(session, input_bytes) == {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
        }


def test_shuffle_partitions_are_derived_from_input_file_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("larder.session.INPUT_BYTES_PER_PARTITION", 10)
    for name in ("orders", "lines"):
        (tmp_path / name).write_bytes(bytes(25_000))
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, str(tmp_path))
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "5000"
    )
