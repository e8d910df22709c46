"""Many-to-one joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its key and would not be
    reshuffled, leaving all rows of a hot key in one task. Wrapping its join keys in a no-op
    expression forces an extra shuffle of the small side only.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(
        agg_df.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )
