"""Match cart additions from the line feed to checkouts from the order feed.

A stream-stream outer join requires watermarks, which would drop late events and delay the latest
unmatched additions. Both sides are therefore stored in tables instead of streaming state. Each
batch reads only the hours around its own events and rewrites the additions it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import time
from larder.layers import silver
from larder.layers.tables import Tables
from larder.operators.pruning import compute_key_ranges, in_ranges
from larder.storage.scratch import Scratch
from larder.storage.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.batches import LandingZone

CHECKOUTS_TABLE = "live_checkouts"
MATCHES_TABLE = "live_cart_checkout_matches"

MAX_WAIT = time.MICROS_PER_HOUR
CART_ADD_COLUMNS = ("event_id", "order_id", "product_id", "added_at")
CHECKOUT_COLUMNS = ("change_id", "order_id", "user_id", "changed_at")


def stream_cart_checkout_match(tables: Tables, landing: LandingZone) -> StreamingQuery:
    """Maintain a left join of cart additions to the checkouts that follow within one hour."""
    lines = landing.read(tables.spark, "line_feed")
    changes = landing.read(tables.spark, "order_feed")
    additions = lines.where(silver.both_not_null("order_id", "product_id")).select(
        *CART_ADD_COLUMNS
    )
    checkouts = changes.where(F.col("change_type") == "insert").select(
        *CHECKOUT_COLUMNS
    )
    events = additions.unionByName(checkouts, allowMissingColumns=True)
    return batches.start(MATCHES_TABLE, events, _write_batch, tables.warehouse, landing)


def _join_additions_to_checkouts(
    additions: DataFrame, checkouts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join cart additions to checkouts of the same order that occur 0 to 3,600 seconds later.

    The hour is part of the join key to limit fan-out for orders with many events. Both sides grow
    with the feeds, so a sort-merge join is used instead of a broadcast.
    """
    hour = time.period_number("changed_at", MAX_WAIT)
    binned_checkouts = checkouts.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    return additions.join(
        binned_checkouts.withColumnRenamed("order_id", "checked_out").hint("merge"),
        (F.col("order_id") == F.col("checked_out"))
        & (time.period_number("added_at", MAX_WAIT) == F.col("hour"))
        & time.micros_between("added_at", "changed_at").between(0, MAX_WAIT),
        how,
    )


def _hour_to_timestamp(hour: int) -> Column:
    return F.timestamp_micros(F.lit(hour * MAX_WAIT))


def _write_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    checkouts_table = warehouse.table(CHECKOUTS_TABLE)
    matches_table = warehouse.table(MATCHES_TABLE)
    hour = time.period_number(F.coalesce("added_at", "changed_at"), MAX_WAIT)
    time_ranges = [
        (_hour_to_timestamp(low - 1), _hour_to_timestamp(high + 2))
        for low, high in compute_key_ranges(batch, hour)
    ]

    batch_checkouts = (
        batch.dropna(subset="change_id").select(*CHECKOUT_COLUMNS).distinct()
    )
    new_checkouts = checkouts_table.upsert(
        batch_checkouts.sortWithinPartitions("changed_at"), ["change_id"]
    )
    affected_additions = batch.dropna(subset="event_id").select(*CART_ADD_COLUMNS)
    if matches_table.exists():
        existing_additions = (
            matches_table.read()
            .where(in_ranges("added_at", time_ranges))
            .select(*CART_ADD_COLUMNS)
        )
        affected_additions = affected_additions.unionByName(
            _join_additions_to_checkouts(existing_additions, new_checkouts, "left_semi")
        )

    with Scratch(warehouse.spark, "additions") as scratch:
        affected_additions = scratch.write(affected_additions.distinct())
        candidate_checkouts = checkouts_table.read().where(
            in_ranges("changed_at", time_ranges)
        )
        wait_seconds = (
            time.micros_between("added_at", "changed_at") / time.MICROS_PER_SECOND
        )
        matches = _join_additions_to_checkouts(
            affected_additions, candidate_checkouts
        ).select(
            *CART_ADD_COLUMNS,
            "change_id",
            "user_id",
            wait_seconds.alias("wait_seconds")
        )
        matches_table.replace_keys(
            affected_additions.select("event_id"),
            matches.sortWithinPartitions("added_at"),
        )
