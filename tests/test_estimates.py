"""Tests that sketches stay within their error bounds, measured against exact counts."""

from collections import defaultdict

import pytest

from larder.analytics import estimates, jobs
from tests.support import fetch_rows


@pytest.fixture(params=["larger_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.001 * total
            and abs(estimate - exact_counts[key]) <= 0.0005 * total
        )


def test_volume_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT Customer_Segment, count(*)
        FROM gold_fact_order_lines JOIN gold_dim_customers USING (user_id)
        GROUP BY Customer_Segment, user_id
    """
    volumes = defaultdict(list)
    for segment, volume in fetch_rows(data_dir, query):
        volumes[segment].append(volume)

    rows = jobs.approx_customer_volume_quantiles(spark, data_dir).collect()
    assert len(rows) == len(volumes) * 6
    for segment, percentile, customer_count, estimate in rows:
        segment_volumes = volumes[segment]
        assert customer_count == len(segment_volumes) and estimate in segment_volumes
        assert (
            100 * sum(volume <= estimate for volume in segment_volumes)
            >= (percentile - 0.5) * customer_count
        )
        assert (
            100 * sum(volume < estimate for volume in segment_volumes)
            <= (percentile + 0.5) * customer_count
        )


def test_finds_heavy_hitters(spark, data_dir):
    query = "SELECT product_id, count(*) FROM silver_order_products_prior GROUP BY ALL"
    heavy_hitters = jobs.approx_heavy_products(spark, data_dir).collect()
    assert_heavy_hitters(dict(heavy_hitters), dict(fetch_rows(data_dir, query)))


def test_finds_heavy_hitters_with_more_products_than_counters(spark):
    product_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 = 1 THEN 1 ELSE id END"
    lines = spark.range(300_000).selectExpr(f"string({product_id_expr}) AS product_id")
    exact_counts = dict(lines.groupBy("product_id").count().collect())
    assert_heavy_hitters(
        dict(estimates.find_heavy_hitters(lines).collect()), exact_counts
    )
