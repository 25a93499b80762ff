"""Chains of events: those of one key that follow each other closely.

Two events belong to one chain if they are at most ``reach`` apart, directly
or through others between them.  Times are whole numbers in any unit.

Events are first summed per slot of ``reach + 1`` units.  All events of a slot
are in reach of each other, so its first and last time and its count say
all that a chain needs.  However many events a key has, its chains are then
put together from one row per slot of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_COLUMNS = ("slot", "first_at", "last_at", "events")


def event_slots(events: DataFrame, keys: list[str], at: str, reach: int) -> DataFrame:
    """Per key and slot: the first and last time in it and the number of events.

    Works on batches and on streams.  Events whose time is NULL share a slot
    of their own.
    """
    slot = F.col(at) - F.pmod(F.col(at), F.lit(reach + 1))
    return events.groupBy(*keys, slot.alias("slot")).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count(F.lit(1)).alias("events")
    )


def chains_of_slots(slots: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """One row per chain: its key, ``first_at``, ``last_at`` and ``events``."""
    in_order = Window.partitionBy(*keys).orderBy("slot")
    apart = F.col("first_at") - F.lag("last_at").over(in_order) > reach
    numbered = slots.withColumn("_starts", F.when(apart, 1).otherwise(0)).withColumn(
        "_chain", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_chain").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("events").alias("events")
    ).drop("_chain")
