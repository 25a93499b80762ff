"""Fleet planning jobs over the trip lines in a folder: trips under way at once, demand to come, rides to share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import sources
from millrace.operators import trips as ops
from millrace.operators.chains import chains_of_slots, event_slots
from millrace.session import checkpoint_root


def wall_clock(moment: dt.datetime) -> Column:
    """A wall-clock time as a literal that no time zone shifts."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def clock_hour(moment: Column) -> Column:
    """The first moment of a wall-clock time's hour, without any time zone."""
    return moment - F.make_dt_interval(mins=F.minute(moment), secs=F.second(moment))


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per clock hour with a pickup: trips started, carried over and at most under way at once.

    A trip is under way from its pickup until just before its dropoff.  Starts
    and ends are first summed per second.  A running total then needs one row
    per day over all days, and at most 86,400 rows inside a day, however many
    trips there are.
    """
    moving = trips.where(F.col("elapsed_seconds") > 0)
    starts_and_ends = F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("dropoff").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    checkpoint_root(trips.sparkSession)
    # Written out once: the totals of days and of moments both read it.
    moments = moving.select(F.inline(starts_and_ends)).groupBy("at").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    ).withColumn("day", F.to_date("at")).checkpoint()
    change = F.col("starts") - F.col("ends")
    before_day = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    days = moments.groupBy("day").agg(F.sum(change).alias("change")).select("day", before_day.alias("overnight"))
    in_day = Window.partitionBy("day").orderBy("at")
    levels = moments.withColumn("since_midnight", F.sum(change).over(in_day)).join(days, "day").select(
        "at", "starts", "ends",
        clock_hour(F.col("at")).alias("hour"),
        (F.col("overnight") + F.col("since_midnight")).alias("under_way"),
    )
    # Trips under way as the hour begins, those that start at that moment left out.
    at_begin = F.col("under_way") - F.col("starts") + F.when(F.col("at") == F.col("hour"), 0).otherwise(F.col("ends"))
    return levels.groupBy("hour").agg(
        F.sum("starts").alias("started"),
        F.min_by(at_begin, "at").alias("carried"),
        F.max("under_way").alias("most"),
    ).where(F.col("started") > 0).select(
        "hour", "started", "carried", F.greatest("most", "carried").alias("peak")
    )


def trips_in_progress_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way per clock hour over all valid trip lines."""
    return trips_in_progress(ops.valid_trips(ops.lines_only(sources.trip_lines(spark, folder))))


def demand_forecast(trips: DataFrame, zones: DataFrame, week: dt.datetime, history_days: int = 24) -> DataFrame:
    """Actual and expected pickups per zone and hour of the seven days from ``week``.

    A zone's mean pickups per day, over the ``history_days`` before the week,
    are spread over the day as all zones' pickups were.  The shared daily
    rhythm keeps quiet zones from following chance.
    """
    first, end = week - dt.timedelta(days=history_days), week + dt.timedelta(days=7)
    checkpoint_root(trips.sparkSession)
    zone = zones.select("location_id", F.col("location_id").cast("string").alias("pickup_zone"))
    # One row per zone and hour, written out once for the three uses below.
    recent = trips.where((F.col("pickup") >= wall_clock(first)) & (F.col("pickup") < wall_clock(end)))
    counts = recent.groupBy("pickup_zone", clock_hour(F.col("pickup")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    ).join(zone, "pickup_zone").checkpoint()
    past = counts.where(F.col("hour") < wall_clock(week))
    per_zone = past.groupBy("location_id").agg((F.sum("trips") / history_days).alias("per_day"))
    rhythm = past.groupBy(F.hour("hour").alias("hour_of_day")).agg(F.sum("trips").alias("n"))
    rhythm = rhythm.select("hour_of_day", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    hours = F.sequence(wall_clock(week), wall_clock(end - dt.timedelta(hours=1)), F.make_dt_interval(hours=F.lit(1)))
    grid = zones.select("location_id", F.explode(hours).alias("hour")).withColumn("hour_of_day", F.hour("hour"))
    return (
        grid.join(counts.select("location_id", "hour", "trips"), ["location_id", "hour"], "left")
        .join(per_zone, "location_id", "left")
        .join(rhythm, "hour_of_day", "left")
        .select(
            "location_id", "hour",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual"),
            F.coalesce(F.col("per_day") * F.col("share"), F.lit(0.0)).alias("forecast"),
        )
    )


def zone_demand_forecast(spark: SparkSession, folder: str, week: dt.datetime = dt.datetime(2023, 1, 25)) -> DataFrame:
    """Hourly pickups per taxi zone for one week, forecast from the trips before it."""
    trips = ops.valid_trips(ops.lines_only(sources.trip_lines(spark, folder)))
    return demand_forecast(trips, sources.taxi_zones(spark, folder), week)


def wall_seconds(moment: Column) -> Column:
    """Seconds on the wall clock since 1970 began, without any time zone."""
    day = F.unix_date(F.to_date(moment)).cast("long")
    return day * 86_400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment).cast("long")


def shared_rides(trips: DataFrame, minutes: int = 10) -> DataFrame:
    """Per pickup zone: its trips, and how many pairs of them could have shared a ride.

    Trips on one route whose pickups are at most ``minutes`` apart can share.
    In a chain of such trips each can share with the next, so half of the
    chain's trips, rounded down, is the largest number of pairs.  Trips with
    the same text are one trip; those without either zone are left out.
    """
    route, reach = ["pickup_zone", "dropoff_zone"], minutes * 60
    # A digest stands for the text, so that the text itself isn't shuffled.
    distinct = trips.where((F.col("pickup_zone") != "") & (F.col("dropoff_zone") != "")).select(
        *route, wall_seconds(F.col("pickup")).alias("at"), F.unhex(F.md5("text")).alias("trip")
    ).distinct()
    chains = chains_of_slots(event_slots(distinct, route, "at", reach), route, reach)
    return chains.groupBy("pickup_zone").agg(
        F.sum("events").alias("trips"), F.sum(F.floor(F.col("events") / 2)).alias("shared_rides")
    )


def shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone that could have been paired with another on the same route within ten minutes."""
    return shared_rides(ops.valid_trips(ops.lines_only(sources.trip_lines(spark, folder))))
