"""Dashboard metrics for every combination of department, customer segment and weekday filters.

Exact distinct counts are not additive, and a plain CUBE shuffles each order line once per grouping
set and distinct count, 24 times in total. Segment and weekday, including their 'all' levels, form
only 54 combinations (slots), so the slots an order or customer belongs to fit in a 64-bit bitmask.
Order bitmasks reuse the partitioning of the line-order join, so only customers are reshuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import labels
from larder.functions.measures import (
    LINE_TOTAL_COLUMNS,
    reorder_rate_from_totals,
    sum_columns,
)
from larder.layers import star
from larder.operators.joins import skew_join
from larder.storage.scratch import materialize

# The index after the last label represents 'all'.
SEGMENTS = [segment.label for segment in labels.SEGMENTS]
DAYS = [*labels.WEEKDAYS, labels.UNKNOWN]
SLOTS_PER_SEGMENT = len(DAYS) + 1
SLOT_COUNT = (len(SEGMENTS) + 1) * SLOTS_PER_SEGMENT


def build_dashboard_cube(
    lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute line, order and customer counts and the reorder rate for each cube cell.

    A null dimension means 'all'. Lines are enriched with their department and orders with their
    segment before the two are joined.
    """
    if SLOT_COUNT > 64:
        raise ValueError(
            "the segments and weekdays no longer fit into the bits of one long"
        )
    order_masks = skew_join(
        orders, customers.select("user_id", "segment_sort"), "user_id"
    ).select(
        "order_id",
        "user_id",
        _slots(F.col("segment_sort"), F.col("order_day")).alias("slots"),
    )
    enriched_lines = lines.join(
        star.get_product_departments(products), "product_id"
    ).join(order_masks, "order_id")
    department_levels = F.explode(F.array("department_name", F.lit(None)))
    order_window = Window.partitionBy("order_id", "department_name").orderBy(
        "user_id", "slots"
    )
    running_mask = F.bit_or("slots").over(
        order_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last = F.lead("slots").over(order_window).isNull()
    order_totals = materialize(
        star.add_line_totals(enriched_lines)
        .withColumn("department_name", department_levels)
        .groupBy("order_id", "department_name", "user_id", "slots")
        .agg(
            *(
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in LINE_TOTAL_COLUMNS
            )
        )
        .withColumn("order_slots", F.when(is_last, running_mask))
        .drop("order_id")
    )
    masks_by_metric = {
        "total_orders": order_totals.select(
            "department_name", F.col("order_slots").alias("slots")
        ),
        "total_customers": order_totals.groupBy("department_name", "user_id").agg(
            F.bit_or("slots").alias("slots")
        ),
    }

    metrics = order_totals.groupBy("department_name", "slots").agg(
        *sum_columns(*LINE_TOTAL_COLUMNS)
    )
    for name, masks in masks_by_metric.items():
        counts = masks.groupBy("department_name", "slots").agg(
            F.count("slots").alias(name)
        )
        metrics = metrics.unionByName(counts, allowMissingColumns=True)

    slot = F.col("slot")
    segment = labels.label_at_index(SEGMENTS, (slot / SLOTS_PER_SEGMENT).cast("int"))
    day = labels.label_at_index(DAYS, slot % SLOTS_PER_SEGMENT)
    return (
        metrics.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(SLOT_COUNT - 1)))
        )
        .where(F.bit_get("slots", slot) == 1)
        .groupBy(
            "department_name", segment.alias("customer_segment"), day.alias("order_day")
        )
        .agg(
            *sum_columns("line_count", "total_orders", "total_customers"),
            reorder_rate_from_totals()
        )
    )


def _slots(segment_index: Column, day_label: Column) -> Column:
    """Build the bitmask of a line's four slots: (its segment, all) x (its weekday, all)."""
    day_index = F.array_position(F.lit(DAYS), day_label).cast("int") - 1
    day_mask = F.call_function("shiftleft", F.lit(1).cast("long"), day_index) + (
        1 << len(DAYS)
    )
    segment_mask = F.call_function(
        "shiftleft", day_mask, segment_index * SLOTS_PER_SEGMENT
    )
    return segment_mask.bitwiseOR(
        F.shiftleft(day_mask, len(SEGMENTS) * SLOTS_PER_SEGMENT)
    )
