"""Business labels for orders and customers, as displayed on the dashboard."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Weekday names indexed by order_dow (zero-based).
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


class Band(NamedTuple):
    """A named, inclusive integer range; `high` is None if there is no upper bound."""

    low: int
    high: int | None
    label: str
    description: str


# Reorder cycles by days since the prior order, plus the label and description for first orders.
FIRST_ORDER_LABEL = "First order"
FIRST_ORDER_DESCRIPTION = "No prior order"
REORDER_CYCLES = (
    Band(0, 3, "0-3 days", "Immediate reorder"),
    Band(4, 7, "4-7 days", "Weekly cycle"),
    Band(8, 14, "8-14 days", "Bi-weekly"),
    Band(15, 21, "15-21 days", "Occasional"),
    Band(22, 30, "22-30 days", "Monthly"),
)

# Loyalty segments by number of orders.
SEGMENTS = (
    Band(1, 2, "First-time (1–2)", "First-time customers with only 1–2 orders"),
    Band(3, 5, "New (3–5)", "Customers starting to repeat purchases"),
    Band(6, 10, "Growing (6–10)", "Customers becoming loyal with consistent ordering"),
    Band(11, 20, "Regular (11–20)", "Highly engaged customers with frequent purchases"),
    Band(21, None, "Power Users (20+)", "Top customers with very high order activity"),
)

# The source data caps the interval between orders at this many days.
LONGEST_GAP = REORDER_CYCLES[-1].high

_CYCLE_BY_DAYS = [
    cycle for cycle in REORDER_CYCLES for _ in range(cycle.low, cycle.high + 1)
]


def reorder_cycle(days: Column) -> Column:
    """Map days since the prior order to a reorder cycle label, or null if outside 0 to 30."""
    label = label_at_index((cycle.label for cycle in _CYCLE_BY_DAYS), days)
    return F.when(days.isNull(), FIRST_ORDER_LABEL).otherwise(label)


def reorder_tooltip(days: Column) -> Column:
    """Return the description for the corresponding `reorder_cycle` label."""
    description = label_at_index((cycle.description for cycle in _CYCLE_BY_DAYS), days)
    return F.when(days.isNull(), FIRST_ORDER_DESCRIPTION).otherwise(description)


def weekday(day_number: Column) -> Column:
    """Map 0-6 to 'Sun' through 'Sat', and any other value to 'Unknown'."""
    return F.coalesce(label_at_index(WEEKDAYS, day_number), F.lit(UNKNOWN))


def clock_hour(hour: Column) -> Column:
    """Map 0-23 to '12 AM' through '11 PM', and any other value to 'Unknown'."""
    hour_labels = [
        f"{number or 12} {suffix}" for suffix in ("AM", "PM") for number in range(12)
    ]
    return F.coalesce(label_at_index(hour_labels, hour), F.lit(UNKNOWN))


def segment_sort(order_count: Column) -> Column:
    """Return the zero-based loyalty segment index for an order count, or null if none matches."""
    candidates = [
        F.when(order_count >= band.low, index) for index, band in enumerate(SEGMENTS)
    ]
    return F.greatest(*candidates)


def segment_label(order_count: Column) -> Column:
    """Return the loyalty segment label for an order count, or null if none matches."""
    return label_at_index((band.label for band in SEGMENTS), segment_sort(order_count))


def segment_description(order_count: Column) -> Column:
    """Return the description for the corresponding `segment_label`."""
    return label_at_index(
        (band.description for band in SEGMENTS), segment_sort(order_count)
    )


def label_at_index(labels: Iterable[str], index: Column) -> Column:
    """Return the label at the zero-based `index`, or null if it is out of range.

    Labels must not contain newlines. They are sent to the JVM as a single string to avoid one call
    per label, then split during query planning.
    """
    return F.get(F.split(F.lit("\n".join(labels)), "\n"), index)
