"""Trip-line operators: classify landed lines and roll valid trips up.

Input is a DataFrame of landed lines with ``source_file``, ``line_no`` and
``line`` (one row per physical line, line 1 of each file being its header).
:func:`classify_lines` parses each line once into typed columns plus a
``kind`` ('header', 'blank', 'valid', 'invalid') and a ``reason`` for invalid
lines; every rollup below starts from its valid rows.

All rollups are single ``groupBy`` aggregations, which Spark plans as a
partial aggregation before the shuffle, so a hot key (one day or one zone
holding a large share of the lines) is pre-summed on every task and never
concentrates raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import trips as T
from millrace.operators.fence import computed_once
from millrace.session import checkpoint_root

HEADER, BLANK, VALID, INVALID = "header", "blank", "valid", "invalid"

# Reasons an invalid data line is set aside, in the order they are tested.
REJECT_REASONS = ("short", "bad_pickup", "bad_dropoff", "bad_distance", "bad_fare")

# Hashes of repeated texts that are sent to every executor at most: 16 MB, however many lines landed.
SENT_HASHES = 500_000

DAY_TABLE_COLUMNS = ("day", "miles", "fare_amount", "total_time")

TRIP_TABLE_SCHEMA = (
    "source_file STRING, line_no INT, day STRING, pickup TIMESTAMP_NTZ, "
    "dropoff TIMESTAMP_NTZ, distance DOUBLE, fare DOUBLE, trip_seconds BIGINT, "
    "elapsed_seconds BIGINT"
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every landed line and label it.

    Adds ``text`` (the line without one trailing carriage return), ``kind``,
    ``reason`` (NULL unless invalid; 'blank' for empty data lines) and the
    parsed fields ``day``, ``pickup``, ``dropoff``, ``distance``, ``fare``,
    ``pickup_zone``, ``dropoff_zone``, ``elapsed_seconds`` and
    ``trip_seconds``.  Fields are taken by position after splitting on every
    comma, so a quoted comma shifts later fields exactly as a plain split does.
    """
    text = T.strip_one_cr(F.col("line"))
    parsed = lines.withColumn("text", text).withColumn("fields", T.split_fields(F.col("text")))
    f = F.col("fields")
    parsed = parsed.select(
        "*",
        T.wall_clock_instant(T.field(f, T.PICKUP_FIELD)).alias("_pickup_at"),
        T.wall_clock_instant(T.field(f, T.DROPOFF_FIELD)).alias("_dropoff_at"),
    )
    parsed = parsed.select(
        "*",
        F.size(f).alias("n_fields"),
        T.wall_clock_from(T.field(f, T.PICKUP_FIELD), F.col("_pickup_at")).alias("pickup"),
        T.wall_clock_from(T.field(f, T.DROPOFF_FIELD), F.col("_dropoff_at")).alias("dropoff"),
        T.decimal_number(T.field(f, T.DISTANCE_FIELD)).alias("distance"),
        T.decimal_number(T.field(f, T.FARE_FIELD)).alias("fare"),
        T.day_key(T.field(f, T.PICKUP_FIELD)).alias("day"),
        F.trim(T.field(f, T.PICKUP_ZONE_FIELD)).alias("pickup_zone"),
        F.trim(T.field(f, T.DROPOFF_ZONE_FIELD)).alias("dropoff_zone"),
    )
    reason = (
        F.when(F.col("line_no") <= 1, F.lit(None))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.col("n_fields") < T.MIN_FIELDS, F.lit("short"))
        .when(F.col("pickup").isNull(), F.lit("bad_pickup"))
        .when(F.col("dropoff").isNull(), F.lit("bad_dropoff"))
        .when(F.col("distance").isNull(), F.lit("bad_distance"))
        .when(F.col("fare").isNull(), F.lit("bad_fare"))
    )
    kind = (
        F.when(F.col("line_no") <= 1, F.lit(HEADER))
        .when(F.col("reason").isNull(), F.lit(VALID))
        .when(F.col("reason") == "blank", F.lit(BLANK))
        .otherwise(F.lit(INVALID))
    )
    elapsed = T.elapsed_seconds(F.col("_pickup_at"), F.col("_dropoff_at"))
    labelled = (
        parsed.withColumn("reason", reason)
        .withColumn("kind", kind)
        .withColumn("elapsed_seconds", F.when(F.col("kind") == VALID, elapsed))
        .withColumn("trip_seconds", T.wrapped_seconds(F.col("elapsed_seconds")))
        .drop("fields", "_pickup_at", "_dropoff_at")
    )
    return computed_once(labelled)


def lines_only(lines: DataFrame) -> DataFrame:
    """Just ``line_no`` and ``line``: what per-day rollups need from the landed lines.

    Selecting them before classification keeps every other column out of the
    scan, since the parse fence carries all columns it is given.
    """
    return lines.select("line_no", "line")


def lines_landed_again(lines: DataFrame) -> DataFrame:
    """The landed lines whose text comes more than once, a trailing carriage return aside.

    Texts are counted by a 64-bit hash, so that lines are neither moved nor
    parsed to find the few that repeat.  Two texts with the same hash both
    stay, so callers still compare the texts themselves.
    """
    checkpoint_root(lines.sparkSession)
    text_hash = F.xxhash64(T.strip_one_cr(F.col("line")))
    repeated = (
        lines.groupBy(text_hash.alias("_text_hash"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("_text_hash")
        .checkpoint()
    )
    if repeated.limit(SENT_HASHES + 1).count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    return lines.join(repeated, text_hash == F.col("_text_hash"), "left_semi")


def valid_trips(lines: DataFrame) -> DataFrame:
    """Typed trips from the valid data lines; repeated lines stay repeated."""
    return classify_lines(lines).where(F.col("kind") == VALID)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every data line that is not a valid trip, with the first failing reason.

    Blank data lines are listed with reason 'blank'; header lines never are.
    """
    return (
        classify_lines(lines)
        .where(F.col("kind").isin(BLANK, INVALID))
        .select("source_file", "line_no", "line", "reason")
    )


def trip_table(lines: DataFrame) -> DataFrame:
    """The typed trip table: one row per valid data line."""
    return valid_trips(lines).select(
        "source_file",
        "line_no",
        "day",
        "pickup",
        "dropoff",
        "distance",
        "fare",
        "trip_seconds",
        "elapsed_seconds",
    )


def in_month(month: str = "01") -> Column:
    """Keep days whose second '-' token equals ``month`` exactly, any year."""
    return T.month_token(F.col("day")) == F.lit(month)


def day_totals(trips: DataFrame, time_column: str = "trip_seconds") -> DataFrame:
    """Per day: summed miles, fare and trip seconds in one aggregation.

    ``time_column`` picks wrapped ('trip_seconds') or true
    ('elapsed_seconds') durations.  One scan and one exchange, however many
    measures are summed.
    """
    return trips.groupBy("day").agg(
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
        F.sum(time_column).cast("double").alias("total_time"),
    )


def daily_trip_totals(lines: DataFrame, month: str | None = "01") -> DataFrame:
    """The day table: January (or ``month``) totals per pickup day, any year.

    ``month=None`` keeps every day.
    """
    trips = valid_trips(lines_only(lines))
    if month is not None:
        trips = trips.where(in_month(month))
    return day_totals(trips)


def cogrouped_day_totals(lines: DataFrame) -> DataFrame:
    """Every day's totals, each measure held as a one-element array.

    This is the co-grouped shape of three keyed sums over the same key: each
    key has exactly one sum per measure, so one aggregation gives the same
    rows as three sums followed by a co-group, with one scan and one shuffle.
    """
    return day_totals(valid_trips(lines_only(lines))).select(
        "day",
        F.array("miles").alias("miles"),
        F.array("fare_amount").alias("fare_amount"),
        F.array("total_time").alias("total_time"),
    )


def landing_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: counts of header, blank, valid, invalid and repeated lines.

    ``repeated_rows`` is rows minus distinct (line_no, line) pairs; it takes a
    second aggregation on (source_file, line_no, line), joined back on the
    file, so no file's rows are ever gathered in one task.
    """
    labelled = classify_lines(lines)
    per_file = labelled.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("line_numbers"),
        F.sum(F.when(F.col("kind") == HEADER, 1).otherwise(0)).cast("bigint").alias("header_rows"),
        F.sum(F.when(F.col("kind") == BLANK, 1).otherwise(0)).cast("bigint").alias("blank_rows"),
        F.sum(F.when(F.col("kind") == VALID, 1).otherwise(0)).cast("bigint").alias("valid_rows"),
        F.sum(F.when(F.col("kind") == INVALID, 1).otherwise(0)).cast("bigint").alias("invalid_rows"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
    )
    distinct_positions = (
        lines.select("source_file", "line_no", "line")
        .distinct()
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_pairs"))
    )
    return per_file.join(distinct_positions, "source_file").select(
        "source_file",
        "rows",
        "line_numbers",
        "header_rows",
        "blank_rows",
        "valid_rows",
        "invalid_rows",
        (F.col("rows") - F.col("distinct_pairs")).alias("repeated_rows"),
        "crlf",
    )


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank = 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those reach the final merge, whatever the input size.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
