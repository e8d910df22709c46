"""Approximate aggregates using mergeable sketches, for when shuffling every ID is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.layers import star

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14

VOLUME_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters, the count error is below 0.035% of all lines. A 0.15% threshold
# therefore includes every product with a share of at least 0.2% and none below 0.1%. At most
# 1,000 products can have a share of 0.1% or more.
MAX_TRACKED_PRODUCTS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_HEAVY_HITTERS = 1000

SKETCH_MERGE_BUCKETS = 256


def estimate_department_reach(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per department; null marks the grand total."""
    id_cols = {"approx_orders": "order_id", "approx_customers": "user_id"}
    sketches = (
        fact.join(star.get_product_departments(products), "product_id")
        .groupBy("department_name", _sketch_merge_key())
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(key), HLL_BITS).alias(key)
                for key in id_cols.values()
            )
        )
    )
    return sketches.rollup("department_name").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(key)).alias(name)
            for name, key in id_cols.items()
        )
    )


def estimate_volume_quantiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate percentiles of the order line count per buyer for each segment."""
    volumes = fact.groupBy("user_id").agg(F.count("*").alias("volume"))
    fractions = [percent / 100 for percent in VOLUME_PERCENTILES]
    quantiles = F.percentile_approx("volume", fractions, QUANTILE_ACCURACY)
    segment_quantiles = (
        volumes.join(star.get_customer_segments(customers), "user_id")
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("total_customers"),
            F.map_from_arrays(F.lit(list(VOLUME_PERCENTILES)), quantiles).alias(
                "quantiles"
            ),
        )
    )
    return segment_quantiles.select(
        "*", F.explode("quantiles").alias("percent", "approx_lines")
    ).select("customer_segment", "percent", "total_customers", "approx_lines")


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Find products with roughly 0.15% or more of all lines, using a frequent-items sketch."""
    partial_sketches = lines.groupBy(_sketch_merge_key()).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.count("*").alias("all_lines"),
    )
    # Spark fails when combining zero sketches, so group by a constant: empty input yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS})").alias("sketch"),
        F.sum("all_lines").alias("all_lines"),
    )
    top_products = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS})")
    )
    return (
        merged_sketch.select(
            "all_lines", top_products.alias("product_id", "approx_lines")
        )
        .where(F.col("approx_lines") >= F.col("all_lines") * HEAVY_HITTER_MIN_SHARE)
        .drop("all_lines")
    )


def _sketch_merge_key() -> Column:
    """Return a bucket key for two-stage aggregation, so no single task merges every sketch."""
    return F.spark_partition_id() % SKETCH_MERGE_BUCKETS
