"""Range and Bloom filters that limit scans and shuffles to rows that may match a set of keys.

A join alone scans the whole table. Literal range predicates are pushed down to the Parquet reader,
which skips row groups and pages using their min/max statistics. Keys scattered across the table
prune no pages, but a Bloom filter still drops most non-matching rows before the shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

# Two keys per 64-bit word give a 3% false positive rate. The Bloom filter is capped at 8 MB.
KEYS_PER_WORD = 2
MAX_SIEVE_WORDS = 2**20


def compute_key_ranges(rows: DataFrame, key: Column | str) -> list[tuple]:
    """Return up to `MAX_RANGES` (low, high) ranges that cover all non-null values of `key`."""
    keys_df = (
        rows.select(key)
        .toDF("key")
        .dropna()
        .distinct()
        .repartitionByRange(MAX_RANGES, "key")
    )
    bounds_df = keys_df.groupBy(F.spark_partition_id()).agg(F.min("key"), F.max("key"))
    return [(low, high) for _, low, high in bounds_df.collect()]


def in_ranges(column: str, ranges: list[tuple]) -> Column:
    """Return a predicate that checks whether `column` is in any of the inclusive ranges."""
    return reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )


def build_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a filter for another table that matches every `key` value in `rows`, and few others."""
    return in_ranges(key, compute_key_ranges(rows, key))


def build_bloom_filter(rows: DataFrame, key: str) -> Column:
    """Like `build_range_filter`, but hash-based, so column types must match. Reads `rows` twice.

    Exceeding the filter's capacity only adds false positives; there are no false negatives.
    """
    num_keys = rows.agg(F.approx_count_distinct(key)).first()[0]
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(num_words)).cast("int")
    bit_index = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    bitmasks_df = rows.select(
        word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    )
    bitset_df = (
        bitmasks_df.toDF("word", "bits")
        .union(rows.sparkSession.range(num_words).select("id", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return F.bit_get(F.get(bitset_df.scalar(), word_index), bit_index) == 1
