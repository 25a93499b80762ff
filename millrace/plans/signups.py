"""Signup-message jobs, each runnable over a folder of input tables.

Every function takes ``(spark, folder)``, reads ``signup_messages`` (and
``site_users`` where the existing users table matters) from that folder,
writes under a fresh run folder of the session's checkpoint root, and returns
the job's result as a DataFrame.  Streaming jobs read the message table as a
stream, run until everything available is processed, and return their
target read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from millrace import sinks, sources
from millrace.functions import messages as M
from millrace.functions.timeparts import utc_date, utc_instant
from millrace.operators import signups as S
from millrace.operators.credentials import without_credentials
from millrace.operators.graph import linked_components
from millrace.operators.history import change_versions
from millrace.operators.joins import cogroup_by_key
from millrace.operators.profile import column_profile, json_paths
from millrace.operators.trips import ranked
from millrace.session import checkpoint_root, run_folder, table_name
from millrace.sinks import batches, compaction, erasure
from millrace.streaming import signups as stream_jobs

USER_COLUMNS = list(M.USER_COLUMNS)
ELEMENT_KEEP = ("message_id", "publish_time")
# log2 of the HLL sketch's bucket count: 14 gives about 0.8% standard error.
HLL_LG_CONFIG_K = 14


def _elements(spark: SparkSession, folder: str) -> DataFrame:
    return S.user_elements(sources.signup_messages(spark, folder), keep=ELEMENT_KEEP)


def _named_elements(spark: SparkSession, folder: str) -> DataFrame:
    return _elements(spark, folder).where(F.col("login_username").isNotNull())


def _users_table_from(df: DataFrame, job: str) -> tuple[str, str]:
    """A new users table holding ``df``'s rows; returns (name, run folder)."""
    spark = df.sparkSession
    run = run_folder(spark, job)
    name = table_name("users")
    sinks.append_creating(df.select(*USER_COLUMNS), name, M.USERS_SCHEMA, os.path.join(run, "users"))
    return name, run


def run_stream(query) -> None:
    """Wait for a stream started with an available-now trigger to finish."""
    query.awaitTermination()


def signup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message table into a new users table; return the table."""
    run = run_folder(spark, "signup_ingest")
    name = table_name("users")
    query = stream_jobs.ingest_users(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "users"), os.path.join(run, "checkpoint"),
    )
    run_stream(query)
    return spark.table(name)


def signup_ingest_json_channel(spark: SparkSession, folder: str, file_format: str = "json") -> DataFrame:
    """Publish every delivered message to a channel and stream it from there into a new users table.

    ``file_format`` is the channel's format; the users are the same in every one.
    """
    run, name = run_folder(spark, "signup_channel_ingest"), table_name("users")
    channel = os.path.join(run, "channel")
    sinks.publish(sources.signup_messages(spark, folder), channel, file_format)
    run_stream(stream_jobs.ingest_users(
        sources.stream_channel(spark, channel, file_format=file_format), name,
        os.path.join(run, "users"), os.path.join(run, "checkpoint"),
    ))
    return spark.table(name)


def signup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the users rows from the whole message table in one batch run."""
    users = S.decode_users(sources.signup_messages(spark, folder))
    name, _ = _users_table_from(users, "signup_backfill")
    return spark.table(name)


def signup_ingest_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Stream into a users table, stopping at the first invalid message.

    Returns the table as the stopped stream left it: only rows of
    micro-batches committed before the failing one.
    """
    run = run_folder(spark, "signup_ingest_fail_fast")
    name = table_name("users")
    query = stream_jobs.ingest_users_fail_fast(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "users"), os.path.join(run, "checkpoint"),
    )
    try:
        run_stream(query)
    except StreamingQueryException as failure:
        if "invalid signup message" not in str(failure):
            raise
    if not sinks.table_exists(spark, name):
        sinks.create_table_if_missing(spark, name, M.USERS_SCHEMA, os.path.join(run, "users"))
    return spark.table(name)


def signup_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream users into a table once per message id, whatever the redeliveries."""
    run = run_folder(spark, "signup_dedup_ingest")
    name = table_name("users")
    query = stream_jobs.ingest_users_deduplicated(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "users"), os.path.join(run, "checkpoint"),
    )
    run_stream(query)
    return spark.table(name)


def signup_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter table: every invalid delivered message with its reason.

    Valid messages keep flowing into the users table in the same job.
    """
    run = run_folder(spark, "signup_quarantine")
    users, dead = table_name("users"), table_name("dead_letters")
    query = stream_jobs.ingest_with_dead_letters(
        sources.stream_signup_messages(spark, folder), users, dead, run,
    )
    run_stream(query)
    return batches.read_loads(spark, dead)


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every delivered payload to a channel; return the channel's values."""
    channel = os.path.join(run_folder(spark, "message_publish"), "channel")
    sinks.publish(sources.signup_messages(spark, folder), channel)
    return sources.read_channel(spark, channel).select(F.col("payload").alias("value"))


def signup_users_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream decoded users into a folder partitioned by UTC publish date."""
    run = run_folder(spark, "signup_users_folder")
    name = table_name("signup_users")
    query = stream_jobs.users_folder(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "users"), os.path.join(run, "checkpoint"),
    )
    run_stream(query)
    return spark.table(name).select(*stream_jobs.USERS_FOLDER_COLUMNS)


def merge_users_folder(spark: SparkSession, table: str, location: str, root: str) -> DataFrame:
    """Merge the small files of a dated users folder; return rows and files before and after per publish date.

    ``table`` and ``location`` are those of the stream that writes the folder.
    Read the rows through :func:`millrace.sinks.compaction.read_merged`.
    """
    before = compaction.file_report(spark, table, location, root, "publish_date").select("publish_date", F.col("files").alias("files_before"))
    checkpoint_root(spark)
    before = before.checkpoint()
    compaction.merge_small_files(spark, table, location, root, "publish_date")
    after = compaction.file_report(spark, table, location, root, "publish_date")
    return after.join(before, "publish_date").select("publish_date", "rows", "files_before", F.col("files").alias("files_after"))


def message_archive_once(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each message id once, partitioned by UTC publish date."""
    run = run_folder(spark, "message_archive_once")
    name = table_name("message_archive")
    query = stream_jobs.archive_once(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "archive"), os.path.join(run, "checkpoint"),
    )
    run_stream(query)
    return spark.table(name).select("message_id", "publish_time", "payload", "publish_date")


def message_replay_from_archive(spark: SparkSession, folder: str,
                                start: str = "2023-01-20 00:00:00") -> DataFrame:
    """Replay archived messages published at or after ``start`` (UTC) into users rows.

    The archive (one row per message id) is built from the message stream
    first; replay reads the archive, not the live channel.
    """
    run = run_folder(spark, "message_replay_from_archive")
    archive = table_name("message_archive")
    run_stream(stream_jobs.archive_once(
        sources.stream_signup_messages(spark, folder), archive,
        os.path.join(run, "archive"), os.path.join(run, "archive_checkpoint"),
    ))
    return replay_archive(spark, archive, start)


def replay_archive(spark: SparkSession, archive: str, start: str) -> DataFrame:
    """A new users table from the messages of an archive table published at or after ``start`` (UTC)."""
    replayed = spark.table(archive).where(F.col("publish_time") >= utc_instant(start))
    name, _ = _users_table_from(S.decode_users(replayed), "replay_archive")
    return spark.table(name)


def archive_without_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the message archive without passwords, salts and password hashes, to share and replay it.

    ``cleaned`` says how many of a message's users lost a credential.  Invalid
    messages keep their id and time only.
    """
    once = sources.signup_messages(spark, folder).dropDuplicates(["message_id"])
    name = copy_without_credentials(once, os.path.join(run_folder(spark, "archive_without_credentials"), "archive"))
    return spark.table(name).select("message_id", "publish_time", "payload", "cleaned")


def copy_without_credentials(messages: DataFrame, location: str) -> str:
    """Write messages without credentials to a new archive that :func:`replay_archive` reads; return its name."""
    name = table_name("shared_archive")
    by_date = without_credentials(messages).withColumn("publish_date", utc_date(F.col("publish_time")))
    sinks.append_creating(
        by_date.hint("rebalance", "publish_date"), name, f"{stream_jobs.ARCHIVE_SCHEMA}, cleaned BIGINT", location, partition_by=("publish_date",),
    )
    return name


def users_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append streamed signups to a users table already holding site_users' rows."""
    run, name = run_folder(spark, "users_table_append"), table_name("users")
    batches.create_loads_table(sources.site_users(spark, folder), name, M.USERS_SCHEMA, os.path.join(run, "users"))
    run_stream(stream_jobs.append_to_existing(
        sources.stream_signup_messages(spark, folder), name, os.path.join(run, "checkpoint"),
    ))
    return batches.read_loads(spark, name)


def users_insert_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append decoded rows to the users table only where no identical row exists."""
    name, _ = _users_table_from(sources.site_users(spark, folder), "users_insert_new_rows")
    insert_new_rows(S.decode_users(sources.signup_messages(spark, folder)), name)
    return spark.table(name)


def insert_new_rows(rows: DataFrame, name: str) -> None:
    """Append each distinct row of ``rows`` not already in the table (NULL equals NULL).

    EXCEPT compares whole rows NULL-safely.  Both sides are made distinct
    first, which partial aggregation does on every task, so rows repeated
    many times (repeated appends) never pile up in one task of the anti join
    that follows.  Running the same load again appends nothing.
    """
    spark = rows.sparkSession
    current = spark.table(name)
    new_rows = sinks.by_name(rows, current.columns).distinct().subtract(current.distinct())
    # Materialise before appending: the new rows are computed from the target.
    checkpoint_root(spark)
    new_rows = new_rows.checkpoint()
    sinks.append_to_table(new_rows, name)


def site_users_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the users table's rows by its distinct rows, atomically."""
    name, run = _users_table_from(sources.site_users(spark, folder), "site_users_dedup")
    sinks.replace_table(spark.table(name).distinct(), name, os.path.join(run, "versions"))
    return spark.table(name)


def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per username from its most recent signup element."""
    elements = S.user_elements(sources.signup_messages(spark, folder), keep=ELEMENT_KEEP)
    return S.latest_per_username(elements)


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each username's latest signup into the de-duplicated users table."""
    name, run = _users_table_from(sources.site_users(spark, folder).distinct(), "users_upsert")
    latest = users_latest(spark, folder).select(*USER_COLUMNS)
    sinks.upsert_table(latest, name, ["login_username"], os.path.join(run, "versions"))
    return spark.table(name)


def users_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Users rows that the delivered messages and the users table hold unequally often.

    Both sides are counted in one grouping of whole rows (NULL equals NULL),
    so a row repeated many times is summed on every task first.
    """
    delivered = S.decode_users(sources.signup_messages(spark, folder))
    stored = sources.site_users(spark, folder).select(*USER_COLUMNS)
    sides = delivered.select("*", F.lit(1).alias("m"), F.lit(0).alias("t")).unionByName(
        stored.select("*", F.lit(0).alias("m"), F.lit(1).alias("t"))
    )
    return sides.groupBy(*USER_COLUMNS).agg(
        F.sum("m").alias("in_messages"), F.sum("t").alias("in_table")
    ).where(F.col("in_messages") != F.col("in_table"))


def user_erasure(spark: SparkSession, folder: str, username: str = "qa_signup_bot") -> DataFrame:
    """Erase one person from the users table and the message archive; return the archive afterwards.

    ``erased`` says how many of a message's users were removed.  Everybody
    else's rows and data stay as they were.
    """
    users, _ = _users_table_from(sources.site_users(spark, folder), "user_erasure")
    archive = table_name("message_archive")
    once = sources.signup_messages(spark, folder).dropDuplicates(["message_id"])
    sinks.append_creating(
        once.withColumn("publish_date", utc_date(F.col("publish_time"))), archive, stream_jobs.ARCHIVE_SCHEMA,
        os.path.join(run_folder(spark, "user_erasure"), "archive"), partition_by=("publish_date",),
    )
    erasure.erase_from_users(spark, users, username)
    erased = erasure.erase_from_archive(spark, archive, username)
    return spark.table(archive).join(erased, "message_id", "left").select(
        "message_id", "publish_time", "payload", F.coalesce("erased", F.lit(0)).cast("bigint").alias("erased")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, and those new since the last table, per country, gender and birth decade.

    Counts the users table after each username's latest signup is merged in.
    Countries differ neither by case nor by white space around them; a birth
    year that is not four digits gives a NULL decade.
    """
    year = F.col("dob").substr(1, 4)
    segment = ["country", "gender", "birth_decade"]
    customers = users_upsert(spark, folder).where(F.col("login_username").isNotNull()).select(
        F.lower(M.trimmed(F.col("country"))).alias("country"),
        "gender",
        F.when(year.rlike(r"^[0-9]{4}\z"), F.floor(year.try_cast("int") / 10) * 10).cast("int").alias("birth_decade"),
        "login_username",
    ).distinct()
    known = sources.site_users(spark, folder).select("login_username").distinct().withColumn("known", F.lit(True))
    return customers.join(known, "login_username", "left").groupBy(*segment).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("known").isNull()).alias("new_customers"),
    )


def users_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a one-row-per-username table current from the signup stream."""
    run = run_folder(spark, "users_latest_stream")
    name = table_name("users_latest")
    run_stream(stream_jobs.latest_users(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    ))
    return stream_jobs.read_latest_users(spark, name)


def signup_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames that signed up again and again in quick succession, one row per burst, from the stream."""
    run = run_folder(spark, "signup_bursts")
    name = table_name("signup_slots")
    run_stream(stream_jobs.signup_slots(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    ))
    return stream_jobs.read_signup_bursts(spark, name)


def users_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each username's attributes, one per change."""
    elements = S.user_elements(
        sources.signup_messages(spark, folder), keep=ELEMENT_KEEP
    ).where(F.col("login_username").isNotNull()).dropDuplicates(["message_id", "position"])
    return change_versions(
        elements, "login_username", ["publish_time", "message_id", "position"],
        USER_COLUMNS[1:], "publish_time",
    ).select("login_username", "version", *USER_COLUMNS[1:], "valid_from", "valid_to", "is_current")


def signup_counts_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Users and distinct messages per country per UTC publish hour, from the stream."""
    run = run_folder(spark, "signup_counts_hourly_stream")
    name = table_name("hourly_signups")
    run_stream(stream_jobs.hourly_country_counts(
        sources.stream_signup_messages(spark, folder), name,
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    ))
    return stream_jobs.read_hourly_counts(spark, name)


def cogroup_signups_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per username: emails from streamed signups and from the users table."""
    incoming = S.decode_users(sources.signup_messages(spark, folder))
    existing = sources.site_users(spark, folder)
    def side(df: DataFrame) -> DataFrame:
        return df.where(F.col("login_username").isNotNull()).select(
            "login_username", F.col("email").alias("value")
        )
    return cogroup_by_key("login_username", incoming=side(incoming), existing=side(existing))


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which JSON paths and value types the user elements of valid messages carry."""
    classified = S.classify_messages(sources.signup_messages(spark, folder))
    elements = classified.where(F.col("reason").isNull()).select(F.explode("users").alias("element"))
    return json_paths(elements).groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("elements"))


def users_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per users column: rows, NULLs, blanks and distinct values of the decoded rows."""
    return column_profile(S.decode_users(sources.signup_messages(spark, folder)), USER_COLUMNS)


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster usernames that share an email address, directly or through a chain."""
    rows = S.decode_users(sources.signup_messages(spark, folder)).select("login_username", "email").unionByName(
        sources.site_users(spark, folder).select("login_username", "email")
    )
    return identity_clusters(rows.where(F.col("login_username").isNotNull()))


def identity_clusters(rows: DataFrame) -> DataFrame:
    """``cluster_id`` and ``cluster_size`` of every username in rows of ``login_username`` and ``email``."""
    email = M.email_address(F.col("email"))
    links = rows.select(F.col("login_username").alias("node"), email.alias("via")).where(
        F.col("via").isNotNull() & (F.col("via") != "")
    )
    nodes = rows.select(F.col("login_username").alias("node"))
    return linked_components(nodes, links).select(
        F.col("node").alias("login_username"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def new_usernames_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC publish day: first-time usernames (not already in the users table),
    returning usernames and elements."""
    elements = _named_elements(spark, folder).withColumn("day", utc_date(F.col("publish_time")))
    per_user_day = elements.groupBy("login_username", "day").agg(F.count(F.lit(1)).alias("n"))
    first_day = per_user_day.groupBy("login_username").agg(F.min("day").alias("first_day"))
    known = sources.site_users(spark, folder).where(F.col("login_username").isNotNull()).select(
        "login_username").distinct().withColumn("known", F.lit(True))
    labelled = per_user_day.join(first_day, "login_username").join(known, "login_username", "left")
    is_new = (F.col("day") == F.col("first_day")) & F.col("known").isNull()
    return labelled.groupBy("day").agg(
        F.sum(F.when(is_new, 1).otherwise(0)).cast("bigint").alias("new_users"),
        F.sum(F.when(is_new, 0).otherwise(1)).cast("bigint").alias("returning_users"),
        F.sum("n").cast("bigint").alias("elements"),
    )


def distinct_signups_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct usernames per UTC publish day.

    A DataSketches HLL sketch per day (2^14 buckets, about 0.8% standard
    error) is built on every task and merged, so no (day, username) pairs
    are shuffled.  Small days stay in the sketch's exact coupon lists.
    """
    elements = _named_elements(spark, folder)
    sketch = F.hll_sketch_agg("login_username", HLL_LG_CONFIG_K)
    return elements.groupBy(utc_date(F.col("publish_time")).alias("day")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("elements"),
    )


def username_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames found in two or more distinct messages, with counts and time span."""
    elements = _named_elements(spark, folder)
    return elements.groupBy("login_username").agg(
        F.count_distinct("message_id").alias("messages"),
        F.count(F.lit(1)).alias("elements"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.count_distinct("email").alias("emails"),
    ).where(F.col("messages") >= 2)


def top_signup_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` usernames found in the most distinct messages."""
    per_user = _named_elements(spark, folder).groupBy("login_username").agg(
        F.count_distinct("message_id").alias("messages")
    )
    order = [F.col("messages").desc(), F.col("login_username").asc()]
    return ranked(per_user, order, k).select("rank", "login_username", "messages")


def signup_reject_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC publish day and reason: how many delivered messages were invalid.

    An ingestion-quality report over the same validation the stream applies;
    redeliveries of an invalid message count again, as each was delivered.
    """
    rejected = S.rejected_messages(sources.signup_messages(spark, folder))
    return rejected.groupBy(utc_date(F.col("publish_time")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
