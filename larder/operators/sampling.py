"""Deterministic hash-based sampling.

Each row's key is hashed, and the rows with the lowest hashes are sampled. Unlike rand(), this does
not depend on partitioning, row order or task retries.

A plain top-k would send a full sample from every partition to one task. Hashes are uniformly
distributed, so the row count gives a cutoff for the sampled hashes; only rows below it are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.storage.scratch import materialize

# The cutoff targets twice the sample size plus this many rows, which keeps the probability of too
# few candidates under 1e-30.
OVERSAMPLE_ROWS = 100
CUTOFF_DIGITS = 15


def sample_exact(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of `sample_size` rows, or all rows if there are fewer.

    `key` must be unique, and `df` is read twice.
    """
    key_hash = _ticket(key, seed)
    row_count = df.count()
    candidates_df = df.where(key_hash < _cutoff(F.lit(sample_size), F.lit(row_count)))
    sample_df = candidates_df.orderBy(key_hash, key).limit(sample_size)
    counted_df = sample_df.withColumn(
        "_listed", F.count("*").over(Window.partitionBy())
    )
    return counted_df.where(
        _assert_enough_candidates(F.lit(min(sample_size, row_count)))
    ).drop("_listed")


def sample_stratified(
    df: DataFrame, key: str, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Like `sample_exact`, allocating the sample proportionally to each stratum, rounded up.

    Adds a weight column with the number of input rows that each sampled row represents.
    """
    stratum_size = F.col("_members")
    quota = F.col("_places")
    key_hash = _ticket(key, seed)
    total_rows = F.sum(stratum_size).over(Window.partitionBy())
    allocation = F.call_function(
        "div", stratum_size * sample_size + total_rows - 1, total_rows
    )
    strata_df = materialize(
        df.groupBy(stratum_col)
        .agg(F.count("*").alias("_members"))
        .withColumn("_places", F.least(stratum_size, allocation))
        .withColumn("_cutoff", _cutoff(quota, stratum_size))
    )
    return (
        df.join(strata_df, stratum_col)
        .where(key_hash < F.col("_cutoff"))
        .withColumn(
            "_turn",
            F.row_number().over(Window.partitionBy(stratum_col).orderBy(key_hash, key)),
        )
        .withColumn("_listed", F.count("*").over(Window.partitionBy(stratum_col)))
        .where(_assert_enough_candidates(quota) & (F.col("_turn") <= quota))
        .select(*df.columns, (stratum_size / quota).alias("weight"))
    )


def _assert_enough_candidates(sample_size: Column) -> Column:
    error = F.raise_error(
        "too few tickets lay below the cutoff; draw with another seed"
    )
    return F.when(F.col("_listed") >= sample_size, True).otherwise(error)


def _ticket(key: str, seed: int) -> Column:
    return F.md5(F.concat(key, F.lit(str(seed))))


def _cutoff(sample_size: Column, row_count: Column) -> Column:
    """Return a hex threshold with enough hashes below it; 'g' sorts after every hash."""
    fraction = F.try_divide(sample_size * 2 + OVERSAMPLE_ROWS, row_count)
    threshold = (fraction * 16.0**CUTOFF_DIGITS).try_cast("long")
    return F.when(
        fraction < 1, F.format_string(f"%0{CUTOFF_DIGITS}x", threshold)
    ).otherwise("g")
