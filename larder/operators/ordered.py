"""Skew-resistant ordered window calculations per key.

A window partitioned by customer sorts all rows of the largest customer in a single task. These
operators split each key's rows into consecutive blocks instead. Blocks are processed separately,
and only one summary row per block is combined to carry results from one block to the next.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.storage.scratch import materialize

# A block spans 2^12 positions, so a key with 32-bit positions has at most 2^20 blocks.
BLOCK_BITS = 12


class WindowAggregate(NamedTuple):
    """A running aggregate computed by `scan`, such as `total` or `lag`."""

    value: Column
    of_block: Callable[[Column, Column], Column]
    """Aggregates a block's values, given their sort order, into a single summary value."""
    of_frame: Callable[[Column], Column]
    frame_end: int

    def over(self, name: str, window: WindowSpec, frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.of_frame(F.col(name)).over(frame)


def total(value: Column) -> WindowAggregate:
    """Return an aggregate for the running sum of `value`, including the current row."""
    return WindowAggregate(
        value, lambda values, _order: F.sum(values), F.sum, Window.currentRow
    )


def first(value: Column) -> WindowAggregate:
    """Return an aggregate for `value` in the key's first row."""
    return WindowAggregate(value, F.min_by, F.first, Window.currentRow)


def lag(value: Column) -> WindowAggregate:
    """Return an aggregate for `value` in the previous row, or null for the key's first row."""
    return WindowAggregate(value, F.max_by, F.last, -1)


def latest(value: Column) -> WindowAggregate:
    """Return an aggregate for the last non-null `value`, up to and including the current row."""
    return WindowAggregate(
        value,
        lambda values, order: F.max_by(values, F.when(values.isNotNull(), order)),
        lambda values: F.last(values, ignorenulls=True),
        Window.currentRow,
    )


def get_block_id(position: Column) -> Column:
    """Return the ID of the block that contains an integer position."""
    return F.shiftright(position, BLOCK_BITS)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    block_id: Column,
    **aggregates: WindowAggregate
) -> DataFrame:
    """Add a column for each of `aggregates`, computed per key in ascending `order`.

    Keys must be non-null, `order` must be unique within a key, and `block_id` must be
    non-decreasing in `order`. Every block except a key's first starts with a carry-in row that
    summarizes all preceding blocks, so a window over the block alone gives the same result as a
    window over the whole key. Most keys fit in block 0 and need no carry-in rows.
    """
    value_cols = {name: spec.value for name, spec in aggregates.items()}
    blocked_df = rows.withColumns({"_order": order, "_block": block_id, **value_cols})
    multi_block_df = blocked_df
    if keys:
        multi_block_keys_df = materialize(
            rows.where(block_id != 0).select(*keys).distinct()
        )
        multi_block_df = blocked_df.join(multi_block_keys_df, list(keys), "left_semi")
    summaries_df = multi_block_df.groupBy(*keys, "_block").agg(
        *(
            spec.of_block(F.col(name), F.col("_order")).alias(name)
            for name, spec in aggregates.items()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    carry_cols = {
        name: spec.over(name, key_window, -1) for name, spec in aggregates.items()
    }
    carry_df = summaries_df.withColumns(
        {**carry_cols, "_head": F.row_number().over(key_window) > 1}
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_head"), "_order"
    )
    result_cols = {
        name: spec.over(name, block_window, spec.frame_end)
        for name, spec in aggregates.items()
    }
    return (
        blocked_df.withColumn("_head", F.lit(False))
        .unionByName(carry_df.where("_head"), allowMissingColumns=True)
        .withColumns(result_cols)
        .where(~F.col("_head"))
        .drop("_order", "_block", "_head")
    )


def scan_table(
    rows: DataFrame, order: Sequence[Column], **aggregates: WindowAggregate
) -> DataFrame:
    """Run `scan` over a whole table in a unique, ascending global order, such as a ranking.

    Range partitions serve as the blocks. Spark resamples their boundaries on every evaluation, so
    the partitioned data is materialized to keep them stable.
    """
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    result_df = scan(
        materialize(partitioned_df), [], F.struct(*order), F.col("_range"), **aggregates
    )
    return result_df.drop("_range")


def steps(rows: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Flag each key's presence at each pair of consecutive positions.

    Returns the key columns, step, in_earlier and in_later for every step (position n to n + 1)
    where the key occurs at either end. Requires one aggregation and no sort or self-join.
    """
    exploded_df = rows.select(
        *keys, position_col, F.explode(F.lit([0, 1])).alias("_back")
    )
    step = F.col(position_col).cast("long") - F.col("_back")
    return exploded_df.groupBy(*keys, step.alias("step")).agg(
        F.bool_or(F.col("_back") == 0).alias("in_earlier"),
        F.bool_or(F.col("_back") == 1).alias("in_later"),
    )


def partition_steps_by_block(
    rows: DataFrame, partition_key: str, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Compute `steps` with a block column, partitioned by `partition_key` and block.

    Rows are shuffled once, before `steps` doubles them, so later aggregations by partition key,
    block and step need no further shuffle. Rows at a block's first position are also replicated
    to the previous block.
    """
    position = F.col(position_col).cast("long")
    block_ids = F.explode(
        F.sequence(get_block_id(position - 1), get_block_id(position))
    )
    partitioned_df = rows.withColumn("block", block_ids).repartition(
        partition_key, "block"
    )
    steps_df = steps(partitioned_df, [partition_key, "block", *keys], position_col)
    return steps_df.where(get_block_id(F.col("step")) == F.col("block"))


def compute_streaks(
    rows: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return low, high, size and longest_streak of each key's distinct integer positions.

    A range of positions is summarized by its bounds and its leading, trailing and longest streaks.
    These summaries are merged in two stages: first within each block, then across blocks.
    One shuffle by key serves both stages; a task holds one block's positions at a time.
    """
    one = F.lit(1).cast("long")
    position_summaries = F.transform(
        F.sort_array(F.collect_set(position_col)),
        lambda pos: _build_streak_summary(pos, pos, one, one, one, one),
    )
    partitioned_df = rows.repartition(*keys)
    per_block_df = partitioned_df.groupBy(*keys, get_block_id(F.col(position_col))).agg(
        position_summaries.alias("_stretches")
    )
    merged_summary = _merge_streak_summaries(F.col("_stretches"))
    per_key_df = per_block_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(merged_summary)).alias("_stretches")
    )
    return per_key_df.select(*keys, F.inline(F.array(merged_summary))).drop(
        "head", "tail"
    )


def _build_streak_summary(*fields: Column) -> Column:
    names = ("low", "high", "size", "head", "tail", "longest_streak")
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _merge_streak_summaries(summaries: Column) -> Column:
    def merge(left: Column, right: Column) -> Column:
        is_adjacent = left["high"] + 1 == right["low"]
        merged_streak = F.when(is_adjacent, left["tail"] + right["head"])
        return _build_streak_summary(
            left["low"],
            right["high"],
            left["size"] + right["size"],
            F.when(
                is_adjacent & (left["head"] == left["size"]), merged_streak
            ).otherwise(left["head"]),
            F.when(
                is_adjacent & (right["tail"] == right["size"]), merged_streak
            ).otherwise(right["tail"]),
            F.greatest(left["longest_streak"], right["longest_streak"], merged_streak),
        )

    return F.aggregate(F.slice(summaries, 2, F.size(summaries)), summaries[0], merge)
