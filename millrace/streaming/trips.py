"""Trip streams: running per-day totals while trip files keep landing."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import trips as ops
from millrace.sinks import batches
from millrace.streaming.signups import AVAILABLE_NOW, keep_current

RUNNING_TOTALS_SCHEMA = "day STRING, trips BIGINT, miles DOUBLE, fare_amount DOUBLE, total_time DOUBLE"
DAY_KEYS = ["day"]


def running_day_totals(lines: DataFrame) -> DataFrame:
    """Per-day trips, miles, fare and wrapped seconds over a stream of landed lines."""
    return ops.valid_trips(ops.lines_only(lines)).groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
        F.sum("trip_seconds").cast("double").alias("total_time"),
    )


def day_totals_stream(lines: DataFrame, table: str, root: str, checkpoint: str,
                      trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Keep a day table of running totals current as landed lines arrive.

    The sums live in the streaming aggregation's state (in the checkpoint),
    so a restart neither loses nor double counts a file.  Each micro-batch
    stores only the days it changed.  Read the table through
    :func:`read_day_totals`.
    """
    batches.create_keyed_table(lines.sparkSession, table, RUNNING_TOTALS_SCHEMA, root)
    return keep_current(running_day_totals(lines), table, DAY_KEYS, root, checkpoint, trigger)


def read_day_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals kept by :func:`day_totals_stream`."""
    return batches.read_keyed(spark, table, DAY_KEYS)
