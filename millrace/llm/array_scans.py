"""Running results over long arrays inside one row, with built-in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items of an array that are gone through at once.
BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], out_type: str) -> Column:
    """The outputs of ``step`` for every item in order; ``step`` turns state and item into the next state and an output.

    Appending to an array copies it.  Blocks of outputs are therefore built one
    by one and joined at the end, so that twice the items take about twice the
    time.  ``out_type`` is the output's SQL type.
    """
    def empty(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        return bind(F.struct(*step(done["state"], item)), lambda new: F.struct(
            new["col1"].alias("state"), F.array_append(done["outputs"], new["col2"]).cast(f"array<{out_type}>").alias("outputs")
        ))

    def add_block(items: Column) -> Callable[[Column, Column], Column]:
        def go(done: Column, block: Column) -> Column:
            start = F.struct(done["state"].alias("state"), empty(out_type).alias("outputs"))
            return bind(F.aggregate(F.slice(items, block * BLOCK + 1, F.lit(BLOCK)), start, add), lambda new: F.struct(
                new["state"].alias("state"), F.array_append(done["outputs"], new["outputs"]).cast(f"array<array<{out_type}>>").alias("outputs")
            ))

        return go

    def all_blocks(items: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        start = F.struct(state.alias("state"), empty(f"array<{out_type}>").alias("outputs"))
        return F.when(F.size(items) == 0, empty(out_type)).otherwise(
            F.aggregate(blocks, start, add_block(items), lambda done: F.flatten(done["outputs"]))
        )

    return bind(items, all_blocks)
