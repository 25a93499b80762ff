"""Join documents with a small table without moving their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that are sent to every executor at most; with 32 bytes each, 16 MB.
SENT_KEYS = 500_000
#: Bytes of a table with arrays that are sent to every executor at most.
SENT_BYTES = 8 << 20


def if_few(keys: DataFrame) -> DataFrame:
    """Mark ``keys`` (a written-out table of narrow rows) for broadcast if it has few rows.

    Beyond ``SENT_KEYS`` rows Spark joins by shuffling, with the same result.
    """
    return F.broadcast(keys) if are_few(keys) else keys


def are_few(keys: DataFrame) -> bool:
    """Whether ``keys`` (a written-out table of narrow rows) may be sent to every executor."""
    return keys.limit(SENT_KEYS + 1).count() <= SENT_KEYS


def if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark ``rows`` (a written-out table) for broadcast if ``row_bytes`` add up to ``SENT_BYTES`` at most.

    For rows with arrays, whose number says little about their size.
    """
    small = (rows.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0) <= SENT_BYTES
    return F.broadcast(rows) if small else rows
