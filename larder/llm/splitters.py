"""Range partition boundaries (splitters), for operations that compare rows across partitions.

Spark's built-in range partitioning does not expose its bounds, and resamples on every evaluation.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 16

# Caps the sample at about two million keys. Past this limit, ranges grow in size, not in number.
MAX_RANGES = 2**17


def sample_splitters(
    df: DataFrame, key: Column, row_count: int, rows_per_range: int
) -> pa.Array:
    """Return ascending boundary values of a unique `key`, about `rows_per_range` rows apart."""
    range_count = min(-(-row_count // rows_per_range), MAX_RANGES)
    rows_per_sample = max(row_count // (max(range_count, 1) * SAMPLES_PER_RANGE), 1)
    is_sampled = F.lit(range_count > 1) & (
        F.pmod(F.xxhash64(key), F.lit(rows_per_sample)) == 0
    )
    sample = (
        df.where(is_sampled).select(key).toArrow().column(0).combine_chunks().sort()
    )
    split_indices = {len(sample) * i // range_count for i in range(1, range_count)} - {
        0
    }
    return sample.take(pa.array(sorted(split_indices), pa.int64()))
