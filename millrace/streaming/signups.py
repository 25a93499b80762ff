"""Signup streams: decode delivered messages continuously into tables.

Every job takes a streaming DataFrame of delivered messages (``message_id``,
``publish_time``, ``payload``), a checkpoint folder and its targets, and
returns the started :class:`StreamingQuery`.  The checkpoint records the
files already read, so a restarted query resumes after the last committed
micro-batch; file sinks commit each micro-batch exactly once through their
own log.  ``trigger`` defaults to processing everything available and then
stopping; pass ``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import sinks
from millrace.functions import messages as M
from millrace.functions.timeparts import utc_date
from millrace.operators import signups as S
from millrace.operators.chains import chains_of_slots, event_slots
from millrace.sinks import batches

AVAILABLE_NOW: dict[str, Any] = {"availableNow": True}

USERS_FOLDER_SCHEMA = (
    "message_id BIGINT, publish_time TIMESTAMP, publish_date DATE, " + M.USERS_SCHEMA
)
USERS_FOLDER_COLUMNS = [c.split()[0] for c in USERS_FOLDER_SCHEMA.split(", ")]
DEAD_LETTER_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, payload BINARY, reason STRING"
ARCHIVE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, payload BINARY, publish_date DATE"
LATEST_SCHEMA = M.USERS_SCHEMA + ", last_seen TIMESTAMP, signups BIGINT"
LATEST_KEYS = ["login_username"]
HOURLY_SCHEMA = "window_start TIMESTAMP, country STRING, users BIGINT, messages BIGINT"
HOURLY_KEYS = ["window_start", "country"]
SLOTS_SCHEMA = "login_username STRING, slot BIGINT, first_at BIGINT, last_at BIGINT, events BIGINT"
SLOTS_KEYS = ["login_username", "slot"]
# Signups less than half an hour apart are one burst; in microseconds.
BURST_REACH = 30 * 60 * 1_000_000 - 1
EMAIL_SHARES = 16
OFFERS_SCHEMA = "email STRING, login_username STRING, first_name STRING, last_name STRING, country STRING, publish_time TIMESTAMP"
# Micro-batches between two merges of a keyed table's changes.
MERGE_EVERY = 100


def with_message_metrics(messages: DataFrame, name: str = "signup_messages") -> DataFrame:
    """Classify messages and observe per-batch counts of all and of invalid ones.

    The counts appear in the query's progress (``observedMetrics``) for every
    micro-batch, without a second pass over the data.
    """
    invalid = F.col("reason").isNotNull()
    classified = S.classify_messages(messages)
    return classified.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid_messages"),
    )


def ingest_users(stream: DataFrame, table: str, location: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Append the users of every valid message to the users table.

    Creates the table from the declared schema if missing and lands columns
    by name.  Invalid messages yield no rows; their count is observed per
    batch under the name ``signup_messages``.
    """
    users = S.users_of_classified(with_message_metrics(stream)).select(*M.USER_COLUMNS)
    return sinks.stream_to_table(users, table, checkpoint, location, M.USERS_SCHEMA, trigger=trigger)


def ingest_users_fail_fast(stream: DataFrame, table: str, location: str, checkpoint: str,
                           trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Like :func:`ingest_users`, but an invalid message fails the query.

    The micro-batch holding the first invalid message is not committed, so
    the table keeps exactly the rows of the batches before it, and a restart
    fails on the same message again until it is dealt with.
    """
    classified = S.classify_messages(stream)
    guarded = classified.where(
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(
                F.lit("invalid signup message "), F.col("message_id").cast("string"),
                F.lit(": "), F.col("reason"),
            )),
        ).otherwise(F.lit(True))
    )
    users = S.users_of_classified(guarded).select(*M.USER_COLUMNS)
    return sinks.stream_to_table(users, table, checkpoint, location, M.USERS_SCHEMA, trigger=trigger)


def ingest_users_deduplicated(stream: DataFrame, table: str, location: str, checkpoint: str,
                              trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Append users once per message id, ignoring redelivered copies.

    The message ids already processed live in the query's state store (kept
    in the checkpoint), so copies arriving in later batches or after a
    restart are dropped too.
    """
    unique = stream.dropDuplicates(["message_id"])
    users = S.decode_users(unique)
    return sinks.stream_to_table(users, table, checkpoint, location, M.USERS_SCHEMA, trigger=trigger)


def users_folder(stream: DataFrame, table: str, location: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Write decoded users with their message id and time, partitioned by UTC publish date."""
    rows = S.user_elements(stream, keep=("message_id", "publish_time")).drop("position").withColumn(
        "publish_date", utc_date(F.col("publish_time"))
    )
    return sinks.stream_to_table(rows, table, checkpoint, location, USERS_FOLDER_SCHEMA,
                                 partition_by=("publish_date",), trigger=trigger)


def archive_once(stream: DataFrame, table: str, location: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Archive raw messages once per message id, partitioned by UTC publish date."""
    unique = stream.dropDuplicates(["message_id"]).withColumn(
        "publish_date", utc_date(F.col("publish_time"))
    )
    return sinks.stream_to_table(unique, table, checkpoint, location, ARCHIVE_SCHEMA,
                                 partition_by=("publish_date",), trigger=trigger)


def append_to_existing(stream: DataFrame, table: str, checkpoint: str,
                       trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Append decoded users to a table that already holds rows of its own.

    The table comes from :func:`millrace.sinks.batches.create_loads_table`.
    Each micro-batch fills its own partition, so a replayed batch replaces
    itself and the rows already there are never rewritten.
    """
    users = S.decode_users(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch(batch, table, batch_id, checkpoint)

    return (
        users.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def ingest_with_dead_letters(stream: DataFrame, users_table: str, dead_letter_table: str, root: str,
                             trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Route each micro-batch: valid messages' users to the users table,
    invalid messages (unchanged, with their reason) to a dead-letter table.

    Each batch is classified once and cached for its two writes; a replayed
    batch replaces what it wrote before.  Read both tables through
    :func:`millrace.sinks.batches.read_loads`.
    """
    spark = stream.sparkSession
    for table, schema, place in ((users_table, M.USERS_SCHEMA, "users"), (dead_letter_table, DEAD_LETTER_SCHEMA, "dead_letters")):
        sinks.create_table_if_missing(
            spark, table, f"{schema}, {batches.LOAD} STRING", f"{root}/{place}", partition_by=(batches.LOAD,)
        )
    checkpoint = f"{root}/checkpoint"

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = S.classify_messages(batch).persist()
        try:
            users = S.users_of_classified(classified).select(*M.USER_COLUMNS)
            batches.append_batch(users, users_table, batch_id, checkpoint)
            dead = classified.where(F.col("reason").isNotNull()).drop("users")
            batches.append_batch(dead, dead_letter_table, batch_id, checkpoint)
        finally:
            classified.unpersist()

    return (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def keep_current(changed: DataFrame, table: str, keys: list[str], root: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep a table of one row per key current from a streaming aggregation.

    ``changed`` gives the whole new row of every key that a micro-batch
    changes.  Before every ``merge_every``-th batch, the changes so far are
    folded into the table.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % merge_every == 0:
            batches.merge_changes(batch.sparkSession, table, keys, root, before=batch_id)
        batches.write_changes(batch, table, batch_id)

    return (
        changed.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def latest_users(stream: DataFrame, table: str, root: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep a one-row-per-username users table current from the stream.

    Redeliveries are dropped by message id in the state store, each
    message's repeated usernames keep their last element, and a streaming
    aggregation holds, per username, the count of messages and the newest
    element by (publish_time, message_id, position).  A message arriving
    late cannot displace a newer one, because the newest is a maximum, not
    the last seen.  Each micro-batch stores only the usernames it changed.
    Read the table through :func:`read_latest_users`.
    """
    spark = stream.sparkSession
    batches.create_keyed_table(spark, table, LATEST_SCHEMA, root)
    unique = stream.dropDuplicates(["message_id"])
    elements = S.user_elements(unique, keep=("message_id", "publish_time"), last_per_username=True)
    latest = S.latest_per_username(elements, deduplicated=True)

    return keep_current(latest, table, LATEST_KEYS, root, checkpoint, trigger, merge_every)


def read_latest_users(spark: SparkSession, table: str) -> DataFrame:
    """The current users table kept by :func:`latest_users`."""
    return batches.read_keyed(spark, table, LATEST_KEYS)


def hourly_country_counts(stream: DataFrame, table: str, root: str, checkpoint: str,
                          trigger: dict[str, Any] = AVAILABLE_NOW, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Users and distinct messages per country in UTC-hour publish windows.

    Every element counts (redeliveries too) toward ``users``; ``messages``
    counts each message id once per window and country, through a
    deduplicated branch of the same stream.  Both branches meet in one
    streaming aggregation without a watermark, so a message however late
    still lands in its window.  Each micro-batch stores only the counts it
    changed.  Read the table through :func:`read_hourly_counts`.
    """
    spark = stream.sparkSession
    batches.create_keyed_table(spark, table, HOURLY_SCHEMA, root)
    window_start = F.window("publish_time", "1 hour").start
    elements = S.user_elements(stream, keep=("message_id", "publish_time"))
    per_element = elements.select(
        window_start.alias("window_start"), "country", F.lit(1).alias("u"), F.lit(0).alias("m")
    )
    unique = S.user_elements(stream.dropDuplicates(["message_id"]), keep=("message_id", "publish_time"))
    per_message = unique.select(
        window_start.alias("window_start"), "message_id", "country"
    ).dropDuplicates(["message_id", "country"]).select(
        "window_start", "country", F.lit(0).alias("u"), F.lit(1).alias("m")
    )
    counts = per_element.unionByName(per_message).groupBy("window_start", "country").agg(
        F.sum("u").cast("bigint").alias("users"), F.sum("m").cast("bigint").alias("messages")
    )

    return keep_current(counts, table, HOURLY_KEYS, root, checkpoint, trigger, merge_every)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The hourly counts kept by :func:`hourly_country_counts`."""
    return batches.read_keyed(spark, table, HOURLY_KEYS)


def signup_slots(stream: DataFrame, table: str, root: str, checkpoint: str,
                 trigger: dict[str, Any] = AVAILABLE_NOW, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep, per username and half hour, the first and last signup and their number.

    That is all that :func:`read_signup_bursts` needs.  A message names a
    username once at most and redeliveries are dropped by message id.  There
    is no watermark: a signup that arrives late changes its half hour, and so
    lengthens a burst or joins two.  Each micro-batch stores only the half
    hours it changed.
    """
    batches.create_keyed_table(stream.sparkSession, table, SLOTS_SCHEMA, root)
    unique = stream.dropDuplicates(["message_id"])
    elements = S.user_elements(unique, keep=("message_id", "publish_time"), last_per_username=True)
    signups = elements.where(F.col("login_username").isNotNull()).select(
        "login_username", F.unix_micros("publish_time").alias("at")
    )
    slots = event_slots(signups, ["login_username"], "at", BURST_REACH)
    return keep_current(slots, table, SLOTS_KEYS, root, checkpoint, trigger, merge_every)


def read_signup_bursts(spark: SparkSession, table: str) -> DataFrame:
    """The bursts of two or more signups as of the last micro-batch of :func:`signup_slots`."""
    slots = batches.read_keyed(spark, table, SLOTS_KEYS)
    return chains_of_slots(slots, ["login_username"], BURST_REACH).where(F.col("events") >= 2).select(
        "login_username",
        F.timestamp_micros("first_at").alias("started"),
        F.timestamp_micros("last_at").alias("ended"),
        F.col("events").alias("signups"),
    )


def welcome_offers(stream: DataFrame, known: DataFrame, table: str, location: str, checkpoint: str,
                   trigger: dict[str, Any] = AVAILABLE_NOW) -> StreamingQuery:
    """Append one offer per email address, when it first arrives, unless ``known`` has the address.

    ``known`` has a column ``email``.  Addresses differ neither by case nor by
    white space around them.  Those seen so far live in the query's state
    store, so redeliveries and restarts add no second offer, and a row once
    written stays.  An address is first made unique within each of
    ``EMAIL_SHARES`` shares of the messages, so that one that signs up all
    the time doesn't send all its rows to one task.  Only addresses new to the
    stream are looked up in ``known``.
    """
    offer = ["login_username", "first_name", "last_name", "country", "publish_time"]
    offers = S.user_elements(stream, keep=("message_id", "publish_time")).select(
        M.email_address(F.col("email")).alias("email"), *offer,
        F.pmod(F.xxhash64("message_id"), F.lit(EMAIL_SHARES)).alias("share"),
    )
    per_share = offers.where(F.col("email") != "").dropDuplicates(["email", "share"])
    first = per_share.select("email", *offer).dropDuplicates(["email"])
    addresses = known.select(M.email_address(F.col("email")).alias("email")).distinct()
    return sinks.stream_to_table(first.join(addresses, "email", "left_anti"), table, checkpoint, location, OFFERS_SCHEMA, trigger=trigger)
