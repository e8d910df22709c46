"""Test which order line deduplication keeps, across combinations of null and boundary values."""

from itertools import combinations_with_replacement, product

from larder.quality import repairs
from tests.support import to_multiset, frame, make_line

BOUNDARY_VALUES = [None, -(2**31), -1, 0, 1, 2**31 - 1]


def preference(values: tuple) -> tuple:
    position, reordered = values
    return position is None, position or 0, reordered is None, -(reordered or 0)


def test_deduplication_prefers_lowest_position_then_highest_flag_with_nulls_last(spark):
    duplicate_groups = [
        group
        for count in (1, 2, 3)
        for group in combinations_with_replacement(
            product(BOUNDARY_VALUES, BOUNDARY_VALUES), count
        )
    ]
    lines = [
        make_line(order_id, "tea", *values)
        for order_id, group in enumerate(duplicate_groups)
        for values in group
    ]
    deduplicated_df = repairs.deduplicate_order_lines(
        frame(spark, "raw_order_products_prior", lines)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*make_line(order_id, "tea", *min(group, key=preference)), len(group))
        for order_id, group in enumerate(duplicate_groups)
    )
