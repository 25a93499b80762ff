"""Single steps of the trip and signup jobs, run over a folder of input tables.

Each function takes ``(spark, folder)`` and returns the output of one step of
the jobs over the whole input: the fields a line splits into, the parsed
timestamps or measures, the keyed sums before they are combined, the
envelopes and user elements of the messages.  They serve to inspect
intermediate results when a rollup looks wrong, without re-running the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import sinks, sources
from millrace.functions import messages as M
from millrace.functions import trips as T
from millrace.operators import signups as S
from millrace.operators import trips as ops
from millrace.operators.joins import cogroup_by_key as cogroup
from millrace.operators.joins import first_of_each
from millrace.session import run_folder, table_name

POSITIONAL_FIELDS = 19


def _data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sources.trip_lines(spark, folder).where(F.col("line_no") > 1)


def message_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered messages as a stream reads them, landed in a folder and read back."""
    run = run_folder(spark, "message_stream_source")
    name = table_name("received")
    sinks.stream_to_table(
        sources.stream_signup_messages(spark, folder), name, os.path.join(run, "checkpoint"),
        os.path.join(run, "received"), sources.MESSAGE_SCHEMA,
    ).awaitTermination()
    return spark.table(name)


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line (header skipped) as positional text fields ``f0`` .. ``f18``.

    Fields come from splitting on every comma; quotes carry no meaning,
    missing fields are NULL and fields past the last position are ignored.
    """
    fields = T.split_fields(T.strip_one_cr(F.col("line")))
    return _data_lines(spark, folder).select(
        "source_file", "line_no", *[T.field(fields, i).alias(f"f{i}") for i in range(POSITIONAL_FIELDS)]
    )


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line split on every comma, as an array of text fields."""
    return _data_lines(spark, folder).select(
        "source_file", "line_no", T.split_fields(T.strip_one_cr(F.col("line"))).alias("fields")
    )


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip's pickup day: the pickup text before its first space."""
    return ops.valid_trips(sources.trip_lines(spark, folder)).select("source_file", "line_no", "day")


def month_token(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip's day and the second '-' token of it, the month the filter compares."""
    return ops.valid_trips(sources.trip_lines(spark, folder)).select(
        "source_file", "line_no", "day", T.month_token(F.col("day")).alias("month_token")
    )


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line's distance and fare as numbers; NULL where not a finite decimal."""
    return ops.classify_lines(_data_lines(spark, folder)).select("source_file", "line_no", "distance", "fare")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line's pickup and dropoff as wall-clock times; NULL where not a real time."""
    return ops.classify_lines(_data_lines(spark, folder)).select("source_file", "line_no", "pickup", "dropoff")


def trip_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip's seconds wrapped to one day, beside the true elapsed seconds."""
    return ops.valid_trips(sources.trip_lines(spark, folder)).select(
        "source_file", "line_no", "trip_seconds", "elapsed_seconds"
    )


def key_value_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip's (day, measure) pairs: distance, fare and wrapped seconds."""
    return ops.valid_trips(sources.trip_lines(spark, folder)).select(
        "day", "distance", "fare", "trip_seconds"
    )


def month_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The valid trips the January filter keeps (second '-' token '01', any year)."""
    return ops.valid_trips(sources.trip_lines(spark, folder)).where(ops.in_month("01")).select(
        "source_file", "line_no", "day"
    )


def _keyed_sum(spark: SparkSession, folder: str, measure: str, out: str) -> DataFrame:
    trips = ops.valid_trips(ops.lines_only(sources.trip_lines(spark, folder)))
    return trips.groupBy("day").agg(F.sum(measure).cast("double").alias(out))


def daily_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Summed distance per pickup day over all valid trips."""
    return _keyed_sum(spark, folder, "distance", "miles")


def daily_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Summed fare per pickup day over all valid trips, refunds included."""
    return _keyed_sum(spark, folder, "fare", "fare_amount")


def daily_total_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summed wrapped trip seconds per pickup day over all valid trips."""
    return _keyed_sum(spark, folder, "trip_seconds", "total_time")


def _three_sums(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "miles": daily_miles(spark, folder).withColumnRenamed("miles", "value"),
        "fare_amount": daily_fare(spark, folder).withColumnRenamed("fare_amount", "value"),
        "total_time": daily_total_time(spark, folder).withColumnRenamed("total_time", "value"),
    }


def cogroup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The three per-day sums computed separately and co-grouped on the day.

    Each day gets one array per measure; every array holds that day's single
    sum.  Equal to the co-grouped export, reached the long way round.
    """
    return cogroup("day", **_three_sums(spark, folder))


def flatten_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """The co-grouped per-day sums of January days flattened to one value per measure."""
    sums = {k: v.where(ops.in_month("01")) for k, v in _three_sums(spark, folder).items()}
    return first_of_each(cogroup("day", **sums), "day", list(sums))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered payload as text, or NULL where the bytes are not UTF-8."""
    messages = sources.signup_messages(spark, folder)
    return messages.select(
        "message_id",
        M.is_utf8(F.col("payload")).alias("utf8"),
        F.when(M.is_utf8(F.col("payload")), M.payload_text(F.col("payload"))).alias("text"),
    )


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message's verdict and, when valid, how many users it holds."""
    classified = S.classify_messages(sources.signup_messages(spark, folder))
    users = F.when(F.col("users").isNotNull(), F.size("users"))
    return classified.select("message_id", "reason", users.alias("users"))


def explode_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user element of every valid message, the element as JSON text."""
    classified = S.classify_messages(sources.signup_messages(spark, folder)).where(F.col("reason").isNull())
    return classified.select("message_id", F.posexplode("users").alias("position", "element")).select(
        "message_id", "position", F.to_json("element").alias("element")
    )


def nested_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leaves of every user element, in record order (postcode before country)."""
    elements = S.user_elements(sources.signup_messages(spark, folder), keep=("message_id",))
    return elements.select(
        "message_id", "position", "login_username", "first_name", "last_name", "gender", "dob",
        "postcode", "country", "email",
    )


def name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The user elements as named users-table columns, in table order."""
    return S.decode_users(sources.signup_messages(spark, folder))
