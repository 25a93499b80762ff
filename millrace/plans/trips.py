"""Trip-file jobs, each runnable over a folder of input tables.

Every function takes ``(spark, folder)``, reads ``trip_lines`` (and
``taxi_zones`` where a borough is needed) from that folder, writes whatever
the job writes under a fresh run folder of the session's checkpoint root, and
returns the job's result as a DataFrame (read back from what was written
where the job has an output table or folder).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import sinks, sources
from millrace.functions import pytext
from millrace.functions import trips as T
from millrace.operators import trips as ops
from millrace.session import run_folder, table_name
from millrace.streaming import trips as trip_streams

DAY_TABLE_SCHEMA = "day STRING, miles DOUBLE, fare_amount DOUBLE, total_time DOUBLE"
EXPORT_SCHEMA = "day STRING, miles ARRAY<DOUBLE>, fare_amount ARRAY<DOUBLE>, total_time ARRAY<DOUBLE>"
REJECT_SCHEMA = "source_file STRING, line_no INT, line STRING, reason STRING"

# Approximate-quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10_000


class InvalidTripLine(ValueError):
    """A data line failed validation in a fail-fast run."""


def _january(lines: DataFrame) -> DataFrame:
    return ops.valid_trips(ops.lines_only(lines)).where(ops.in_month("01"))


def _all_days(lines: DataFrame) -> DataFrame:
    return ops.valid_trips(ops.lines_only(lines))


def set_aside_rejects(lines: DataFrame, name: str, location: str) -> None:
    """Write every blank or invalid data line, with its reason, to a reject table."""
    sinks.append_creating(ops.rejected_lines(lines), name, REJECT_SCHEMA, location)


def append_day_table(lines: DataFrame, name: str, location: str, month: str | None = "01") -> None:
    """Append the month's per-day totals to the day table, creating it if missing."""
    sinks.append_creating(ops.daily_trip_totals(lines, month), name, DAY_TABLE_SCHEMA, location)


def daily_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """January totals per pickup day, appended to a new day table.

    Invalid lines are set aside in a reject table first; a second run of
    :func:`append_day_table` would append the same rows again.
    """
    lines = sources.trip_lines(spark, folder)
    run = run_folder(spark, "daily_trip_table")
    set_aside_rejects(lines, table_name("trip_rejects"), os.path.join(run, "rejects"))
    day_table = table_name("trip_days")
    append_day_table(lines, day_table, os.path.join(run, "days"))
    return spark.table(day_table)


def daily_trip_table_for_month(spark: SparkSession, folder: str, month: str = "02") -> DataFrame:
    """The day table for another month token, still matched as text in any year."""
    lines = sources.trip_lines(spark, folder)
    run = run_folder(spark, "daily_trip_table_for_month")
    day_table = table_name("trip_days")
    append_day_table(lines, day_table, os.path.join(run, "days"), month=month)
    return spark.table(day_table)


def daily_trip_table_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """January per-day totals with true elapsed time instead of wrapped time."""
    lines = sources.trip_lines(spark, folder)
    return ops.day_totals(_january(lines), time_column="elapsed_seconds")


def first_invalid_line(lines: DataFrame) -> tuple[str, int] | None:
    """(source_file, line_no) of one invalid data line, or None when all are valid.

    Blank lines are not errors.  The scan stops as soon as one is found.
    """
    hit = (
        ops.classify_lines(lines)
        .where(F.col("kind") == ops.INVALID)
        .select("source_file", "line_no")
        .limit(1)
        .collect()
    )
    return (hit[0][0], hit[0][1]) if hit else None


def append_day_table_strict(lines: DataFrame, name: str, location: str) -> None:
    """Fail-fast day table: validate every line first, write only if all pass.

    Raises :class:`InvalidTripLine` naming a failing file and line; the table
    is created if missing but no row is written on failure.
    """
    spark = lines.sparkSession
    sinks.create_table_if_missing(spark, name, DAY_TABLE_SCHEMA, location)
    bad = first_invalid_line(lines)
    if bad is not None:
        raise InvalidTripLine(f"unparsable trip line {bad[1]} in {bad[0]}")
    append_day_table(lines, name, location)


def daily_trip_table_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fail-fast day table; return the day table afterwards.

    With any invalid line in the input the run fails before writing, so the
    returned table holds no rows.
    """
    lines = sources.trip_lines(spark, folder)
    run = run_folder(spark, "daily_trip_table_strict")
    day_table = table_name("trip_days")
    try:
        append_day_table_strict(lines, day_table, os.path.join(run, "days"))
    except InvalidTripLine:
        pass
    return spark.table(day_table)


def daily_trip_export(spark: SparkSession, folder: str) -> DataFrame:
    """All days' totals in co-grouped form, written as JSON lines and read back."""
    lines = sources.trip_lines(spark, folder)
    out = os.path.join(run_folder(spark, "daily_trip_export"), "export")
    sinks.write_json_lines(ops.cogrouped_day_totals(lines), out)
    return spark.read.schema(EXPORT_SCHEMA).json(out)


def native_tuple_lines(lines: DataFrame) -> DataFrame:
    """Daily totals as the text of the co-grouped Python tuple, one line per day.

    For example ``('2023-01-05', {'miles': [1.5], 'fare_amount': [10.0],
    'total_time': [600.0]})``, numbers written the way Python prints floats.
    """
    cog = ops.cogrouped_day_totals(lines)
    for c in ("miles", "fare_amount", "total_time"):
        cog = pytext.with_float_text(cog.withColumn(f"_{c}", F.col(c)[0]), f"_{c}", f"{c}_text")
    def listed(c: str):
        return F.concat(F.lit("["), F.col(f"{c}_text"), F.lit("]"))
    return cog.select(
        F.concat(
            F.lit("('"), F.col("day"), F.lit("', {'miles': "), listed("miles"),
            F.lit(", 'fare_amount': "), listed("fare_amount"),
            F.lit(", 'total_time': "), listed("total_time"), F.lit("})"),
        ).alias("value")
    )


def daily_trip_export_native_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export daily totals as native tuple text lines; return the lines read back."""
    lines = sources.trip_lines(spark, folder)
    out = os.path.join(run_folder(spark, "daily_trip_export_native_text"), "export")
    native_tuple_lines(lines).write.mode("errorifexists").text(out)
    return spark.read.text(out)


def trip_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every blank or invalid data line with its reason, from the reject table."""
    lines = sources.trip_lines(spark, folder)
    name = table_name("trip_rejects")
    set_aside_rejects(lines, name, os.path.join(run_folder(spark, "trip_line_quarantine"), "rejects"))
    return spark.table(name)


def trip_lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid lines once into a typed trip table partitioned by pickup day.

    Rejected lines go to a reject table beside it.  Partitioning by day lets
    later per-day rollups read only the days they need.
    """
    lines = sources.trip_lines(spark, folder)
    run = run_folder(spark, "trip_lines_to_table")
    set_aside_rejects(lines, table_name("trip_rejects"), os.path.join(run, "rejects"))
    name = table_name("trips")
    trips = ops.trip_table(lines)
    sinks.create_table_if_missing(spark, name, ops.TRIP_TABLE_SCHEMA, os.path.join(run, "trips"),
                                  partition_by=("day",))
    # Rebalancing on day keeps each day's rows in few files; adaptive execution
    # splits a day holding a large share of all trips over several tasks and
    # merges small days, from the real partition sizes, without a sampling pass.
    sinks.append_to_table(trips.hint("rebalance", "day"), name)
    return spark.table(name).select(*[c.split()[0] for c in ops.TRIP_TABLE_SCHEMA.split(", ")])


def merge_day_table(lines: DataFrame, name: str, root: str) -> None:
    """Merge January per-day totals into the day table keyed by day.

    Matching days are replaced, new days inserted, other days kept; running
    it again changes nothing.
    """
    sinks.upsert_table(ops.daily_trip_totals(lines, "01"), name, ["day"], root)


def daily_trip_table_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """January per-day totals counting each (file, line number) position once."""
    lines = sources.trip_lines(spark, folder).dropDuplicates(["source_file", "line_no"])
    return _january(lines).groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
        F.sum("trip_seconds").cast("double").alias("total_time"),
    )


def month_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips rolled up to the pickup month text ('2023-01')."""
    trips = _all_days(sources.trip_lines(spark, folder))
    return trips.groupBy(T.month_key(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("day").alias("days"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
        F.sum("trip_seconds").cast("double").alias("total_time"),
    )


def hourly_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """January totals per pickup day and pickup hour."""
    trips = _january(sources.trip_lines(spark, folder))
    return trips.groupBy("day", F.hour("pickup").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
        F.sum("trip_seconds").cast("double").alias("total_time"),
    )


def zone_daily_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup day and pickup zone: trips, miles and fare, with the borough.

    The zone lookup is joined after the aggregation, so it meets one row per
    (day, zone) instead of one per trip.
    """
    trips = _all_days(sources.trip_lines(spark, folder))
    totals = trips.groupBy("day", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
    )
    zones = sources.taxi_zones(spark, folder).select(
        F.col("location_id").cast("string").alias("pickup_zone"), "borough"
    )
    return totals.join(zones, "pickup_zone", "left").select(
        "day", "pickup_zone", "borough", "trips", "miles", "fare_amount"
    )


def borough_trip_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """January trips rolled up by (borough, zone), by borough and overall.

    Trips are first summed per pickup zone text, the zone lookup is joined to
    those few rows, and ROLLUP builds the three levels from them.
    """
    trips = _january(sources.trip_lines(spark, folder))
    per_zone = trips.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance").alias("miles"),
        F.sum("fare").alias("fare_amount"),
    )
    zones = sources.taxi_zones(spark, folder).select(
        F.col("location_id").cast("string").alias("pickup_zone"), "borough", "zone"
    )
    joined = per_zone.join(zones, "pickup_zone", "left")
    rolled = joined.rollup("borough", "zone").agg(
        F.sum("trips").alias("trips"),
        F.sum("miles").alias("miles"),
        F.sum("fare_amount").alias("fare_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "miles", "fare_amount")


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: header, blank, valid, invalid and repeated line counts."""
    return ops.landing_audit(sources.trip_lines(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: valid trips whose pickup day lies outside the file's month."""
    trips = ops.valid_trips(sources.trip_lines(spark, folder))
    file_month = F.element_at(F.split(F.col("source_file"), "/"), -2)
    trips = trips.withColumn("file_month", file_month)
    outside = ~F.col("day").startswith(F.concat(F.col("file_month"), F.lit("-")))
    return trips.groupBy("source_file", "file_month").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.sum(F.when(outside, 1).otherwise(0)).cast("bigint").alias("out_of_period"),
        F.min("pickup").alias("earliest_pickup"),
        F.max("pickup").alias("latest_pickup"),
    )


def duplicate_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trip texts found at two or more (file, line number) positions."""
    trips = ops.valid_trips(ops.lines_landed_again(sources.trip_lines(spark, folder)))
    return (
        trips.groupBy(F.col("text").alias("line"))
        .agg(
            F.count_distinct("source_file", "line_no").alias("positions"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("positions") >= 2)
    )


def trip_zone_pair_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest January (pickup zone, dropoff zone) pairs by trip count."""
    trips = _january(sources.trip_lines(spark, folder))
    pairs = trips.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_amount")
    )
    order = [F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    return ops.ranked(pairs, order, k).select("rank", "pickup_zone", "dropoff_zone", "trips", "fare_amount")


def top_fare_days(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup days with the highest summed fare over all valid lines."""
    totals = ops.day_totals(_all_days(sources.trip_lines(spark, folder)))
    order = [F.col("fare_amount").desc(), F.col("day").asc()]
    return ops.ranked(totals, order, k).select("rank", "day", "fare_amount")


def zone_fare_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per January pickup zone.

    ``percentile_approx`` keeps a mergeable sketch per zone on every task, so
    a zone holding a large share of all trips is summarised where its rows
    are and only the sketches are shuffled.
    """
    trips = _january(sources.trip_lines(spark, folder))
    q = F.percentile_approx("fare", [0.5, 0.9], QUANTILE_ACCURACY)
    return trips.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_zone", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of wrapped trip seconds per January day."""
    trips = _january(sources.trip_lines(spark, folder))
    q = F.percentile_approx(F.col("trip_seconds").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return trips.groupBy("day").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "day", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def trip_time_anomalies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: trips with negative, zero or over-a-day elapsed time, and the seconds wrapping hides."""
    trips = _all_days(sources.trip_lines(spark, folder))
    e = F.col("elapsed_seconds")
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return trips.groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(e < 0).alias("negative"),
        count_if(e == 0).alias("zero"),
        count_if(e >= T.SECONDS_PER_DAY).alias("over_day"),
        F.sum(e - F.col("trip_seconds")).cast("bigint").alias("lost_seconds"),
    )


def fare_distance_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of fare against distance over January trips.

    Training rows have 0 < distance <= 100 and fare > 0.  The fit uses Spark's
    linear-regression aggregates, one pass of partial sums with no shuffle of
    rows.
    """
    trips = _january(sources.trip_lines(spark, folder)).where(
        (F.col("distance") > 0) & (F.col("distance") <= 100) & (F.col("fare") > 0)
    )
    return trips.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("fare", "distance").alias("intercept"),
        F.regr_slope("fare", "distance").alias("slope"),
        F.regr_r2("fare", "distance").alias("r2"),
    )


def trip_stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-day totals kept by a stream over the landed lines; the final table."""
    run = run_folder(spark, "trip_stream_daily_totals")
    name = table_name("trip_running_days")
    trip_streams.day_totals_stream(
        sources.stream_trip_lines(spark, folder), name,
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    ).awaitTermination()
    return trip_streams.read_day_totals(spark, name)


def trip_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and reject reason: how many data lines were set aside.

    A landing-quality report: a file whose share of 'short' or 'bad_pickup'
    lines jumps points at a changed or broken export upstream.
    """
    rejects = ops.rejected_lines(sources.trip_lines(spark, folder))
    return rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
