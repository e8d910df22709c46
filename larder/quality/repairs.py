"""Helpers for quarantining dropped orders and deduplicating order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.errors import ReconciliationError
from larder.layers import silver
from larder.operators import checks
from larder.sources.schemas import ORDER_COLUMNS

INT_BITS = 32
INT_MAX = 2**31 - 1


def find_dropped_orders(bronze_orders: DataFrame) -> DataFrame:
    """Return the bronze order rows excluded from silver, each with the first matching reason."""
    reason = (
        F.when(F.col("eval_set").isin("train", "test"), "other_set")
        .when(F.col("eval_set").isNull() | ~silver.is_prior(), "bad_eval_set")
        .when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("user_id").isNull(), "null_user_id")
    )
    return bronze_orders.select(*ORDER_COLUMNS, reason.alias("reason")).dropna(
        subset="reason"
    )


def validate_row_counts(
    source_df: DataFrame, kept: DataFrame, dropped: DataFrame
) -> None:
    """Raise ReconciliationError unless the kept and dropped row counts sum to the source count."""
    counts = checks.row_counts(delivered=source_df, kept=kept, dropped=dropped).first()
    if counts.kept + counts.dropped != counts.delivered:
        raise ReconciliationError(f"row counts do not add up: {counts.asDict()}")


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Return one line per order and product, with the original row count in `copies`.

    Keeps the line with the lowest add_to_cart_order, breaking ties by the highest reordered flag.
    Nulls rank last.
    """
    position = F.col("add_to_cart_order")
    reordered = F.col("reordered")
    # Pack both values into one long to allow hash aggregation; a struct would force a sort.
    packed = F.shiftleft(position.cast("long"), INT_BITS) + (
        INT_MAX - reordered.cast("long")
    )
    unpacked_position = F.shiftright(F.min(packed), INT_BITS)
    unpacked_flag = (INT_MAX - F.min(packed).bitwiseAND(2**INT_BITS - 1)).cast("int")
    min_position = F.min(position)
    selected_flag = F.when(min_position.isNull(), F.max(reordered)).when(
        min_position == unpacked_position, unpacked_flag
    )
    return lines.groupBy("order_id", "product_id").agg(
        min_position.alias("add_to_cart_order"),
        selected_flag.alias("reordered"),
        F.count("*").alias("copies"),
    )
