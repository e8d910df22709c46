"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL_COLUMNS = ("line_count", "flag_sum", "flag_count")


def rounded_ratio(numerator: Column, denominator: Column, times: int = 1) -> Column:
    """Return the ratio of two integers, scaled by `times` and rounded to two decimal places.

    Ties round away from zero. Uses decimal division because a floating-point result can fall just
    below an exact tie. Returns null if the denominator is zero.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(19, 0)") * times, denominator.cast("decimal(19, 0)")
    )
    return F.round(ratio, 2).cast("double")


def rounded_mean(value: Column, times: int = 1) -> Column:
    """Return the mean of an integer column's non-null values, using `rounded_ratio`."""
    return rounded_ratio(F.sum(value), F.count(value), times)


def reorder_rate() -> Column:
    """Return the unrounded percentage of reorders among lines with a non-null `reordered` flag."""
    return (F.avg("reordered") * 100).alias("reorder_rate")


def line_totals() -> list[Column]:
    """Return additive line measures, so rollups can use a small aggregate of the fact table."""
    return [
        F.count("*").alias("line_count"),
        F.sum("reordered").alias("flag_sum"),
        F.count("reordered").alias("flag_count"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in col_names]


def reorder_rate_from_totals() -> Column:
    """Compute `reorder_rate` from rows pre-aggregated with `line_totals`."""
    return (F.try_divide(F.sum("flag_sum"), F.sum("flag_count")) * 100).alias(
        "reorder_rate"
    )
