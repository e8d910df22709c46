"""Test validation sampling on tables with more customers than the sample size."""

import math
from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from larder.operators import sampling
from larder.validation import jobs
from tests.support import to_multiset, fetch_rows

SEGMENT_SIZES_SQL = (
    "SELECT Customer_Segment, count(*) FROM gold_dim_customers GROUP BY ALL"
)


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).select(F.col("id").cast("string"))
    shuffled_df = df.orderBy(F.rand(1)).repartition(3)
    sample = to_multiset(sampling.sample_exact(df, "id", 400, seed=1))
    assert sample == to_multiset(sampling.sample_exact(shuffled_df, "id", 400, seed=1))
    assert sample != to_multiset(sampling.sample_exact(df, "id", 400, seed=2))
    quartile_counts = Counter(int(key) // 500 for (key,) in sample)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))


def test_hash_cutoff_does_not_change_sample(spark):
    def get_lowest_hash_keys(ids, count):
        return sorted(map(str, ids), key=lambda key: md5(f"{key}1".encode()).digest())[
            :count
        ]

    df = spark.range(50_000).selectExpr(
        "string(id) AS id", "if(id < 7, 'rare', 'usual') AS kind"
    )
    sample = sampling.sample_exact(df, "id", 20, seed=1).collect()
    assert [row.id for row in sample] == get_lowest_hash_keys(range(50_000), 20)
    weights_df = sampling.sample_stratified(df, "id", "kind", 20, seed=1).drop("kind")
    assert dict(weights_df.collect()) == {
        **dict.fromkeys(get_lowest_hash_keys(range(7), 1), 7),
        **dict.fromkeys(get_lowest_hash_keys(range(7, 50_000), 20), 49_993 / 20),
    }


def test_customer_sample_approximates_segment_distribution(spark, larger_tables):
    segment_sizes = dict(fetch_rows(larger_tables, SEGMENT_SIZES_SQL))
    sample_counts = to_multiset(
        jobs.sample_customers(spark, larger_tables).select("customer_segment")
    )
    assert sample_counts.total() == 5000 < sum(segment_sizes.values())
    for segment, size in segment_sizes.items():
        assert sample_counts[(segment,)] / 5000 == pytest.approx(
            size / sum(segment_sizes.values()), abs=0.03
        )


def test_stratified_sample_is_proportional_and_weights_sum_to_population(
    spark, larger_tables
):
    segment_sizes = dict(fetch_rows(larger_tables, SEGMENT_SIZES_SQL))
    population_size = sum(segment_sizes.values())
    sample = jobs.sample_customers_by_segment(spark, larger_tables).collect()
    expected_counts = {
        segment: math.ceil(5000 * size / population_size)
        for segment, size in segment_sizes.items()
    }
    assert Counter(row.customer_segment for row in sample) == expected_counts
    assert sum(row.weight for row in sample) == pytest.approx(population_size)
