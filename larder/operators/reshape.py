"""Union and reshape DataFrames into long format."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, with a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot numeric columns into (metric, value) rows."""
    doubles_df = metrics_df.select(
        [F.col(name).cast("double") for name in metrics_df.columns]
    )
    return doubles_df.unpivot([], metrics_df.columns, "metric", "value")


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return each row plus a copy with its _a and _b columns swapped, in a single pass."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    swapped_cols = [
        F.col(name[:-2] + opposite_suffix.get(name[-2:], name[-2:])).alias(name)
        for name in pairs_df.columns
    ]
    return pairs_df.select(
        F.inline(F.array(F.struct(*pairs_df.columns), F.struct(*swapped_cols)))
    )
