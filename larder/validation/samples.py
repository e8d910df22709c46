"""Customer-level sampling, since per-customer KPIs cannot be recomputed from a sample of orders."""

from pyspark.sql import DataFrame

from larder.layers import star
from larder.operators import sampling
from larder.storage.scratch import materialize

SAMPLE_SIZE = 5000
SEED = 42


def draw_customer_sample(
    customers: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a simple random sample of the customer dimension, including the segment columns."""
    segments = star.get_customer_segments(
        customers, "segment_sort", "segment_description"
    )
    return sampling.sample_exact(materialize(segments), "user_id", size, seed)


def get_sample_lines(
    sampled_customers: DataFrame, fact_df: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the sampled customers' lines for known products, with segment and product columns."""
    dimension_columns = [
        name
        for name in sampled_customers.columns + products.columns
        if name not in fact_df.columns
    ]
    lines = fact_df.join(sampled_customers, "user_id").join(products, "product_id")
    return lines.select(*fact_df.columns, *dimension_columns)


def draw_stratified_sample(
    customers: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a sample stratified proportionally by loyalty segment, with sampling weights."""
    segments = materialize(star.get_customer_segments(customers))
    return sampling.sample_stratified(
        segments, "user_id", "customer_segment", size, seed
    )
