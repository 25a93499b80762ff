"""Erase one person from stored messages and from a users table, in place.

Tables are overwritten where they lie, so that no old copy stays readable.
Spark replaces only the partitions that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import messages as M
from millrace.operators.signups import classify_messages
from millrace.session import run_folder
from millrace.sinks import by_name
from millrace.sinks.batches import overwrite_partition


def erased_payload(username: str) -> Column:
    """A valid message's text without the elements of ``results`` that name the user.

    Needs the column ``users`` of ``classify_messages``.  The other elements
    are taken from the text itself, so that numbers keep all their digits.
    """
    text = M.payload_text(F.col("payload"))
    elements = F.from_json(text, "results array<string>")["results"]
    others = F.filter(elements, lambda _, i: ~_names(F.get("users", i), username))
    checked = F.when(F.size(elements) == F.size("users"), others).otherwise(F.raise_error(F.lit("results can't be told apart")))
    results = F.concat(F.lit('"results":['), F.array_join(checked, ","), F.lit("]}"))
    root = F.map_filter(F.variant_get(F.parse_json(text), "$", "map<string,variant>"), lambda key, _: key != "results")
    rest = F.to_json(root)
    return F.concat(F.when(F.size(root) == 0, "{").otherwise(F.concat(F.substr(rest, F.lit(1), F.length(rest) - 1), F.lit(","))), results).cast("binary")


def _names(element: Column, username: str) -> Column:
    return M.user_leaf(element, "$.login.username").eqNullSafe(F.lit(username))


def messages_naming(messages: DataFrame, username: str) -> DataFrame:
    """The messages that erasing a user changes, with ``erased`` and the new payload.

    ``erased`` counts the elements removed from a valid message.  An invalid
    message that holds the name anywhere has a null payload: it must go.
    """
    classified = classify_messages(messages)
    erased = F.size(F.filter("users", lambda element: _names(element, username)))
    counted = classified.withColumn("erased", F.when(F.col("reason").isNull(), erased).otherwise(0).cast("long"))
    invalid = F.col("reason").isNotNull() & F.contains("payload", F.lit(username.encode()))
    return counted.where((F.col("erased") > 0) | invalid).select(
        *[F.when(F.col("erased") > 0, erased_payload(username)).alias(c) if c == "payload" else c for c in messages.columns], "erased"
    )


def overwrite_in_place(rows: DataFrame, name: str) -> None:
    """Replace a table's rows, or only those partitions that ``rows`` has, by ``rows``.

    The rows may come from the table itself: they are written to a folder of
    this run first, which is emptied afterwards.  Should the overwriting itself
    be cut off, that folder still holds them all.
    """
    spark = rows.sparkSession
    columns = spark.table(name).columns
    staged = run_folder(spark, "overwrite_in_place")
    by_name(rows, columns).write.parquet(staged)
    own = spark.newSession()  # keeps the setting to itself
    own.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    own.read.schema(rows.select(*columns).schema).parquet(staged).write.insertInto(name, overwrite=True)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staged)
    spark.catalog.refreshTable(name)


def erase_from_users(spark: SparkSession, name: str, username: str) -> None:
    """Delete a username's rows from a users table; all others stay, repeated ones too."""
    table = spark.table(name)
    if table.where(F.col("login_username") == username).limit(1).count():
        overwrite_in_place(table.where(~F.col("login_username").eqNullSafe(F.lit(username))), name)


def erase_from_archive(spark: SparkSession, name: str, username: str, partition: str = "publish_date") -> DataFrame:
    """Erase a user from an archive with one row per ``message_id``; return ``message_id`` and ``erased`` of what changed.

    Valid messages lose the user's elements, even if none remain, and keep
    everything else.  Invalid ones that hold the name are deleted.  Partitions
    without such messages are not rewritten, and a second run changes nothing.
    The archive must be a batch table: a streaming file sink keeps a log of its
    own files and must not be overwritten.
    """
    archive = spark.table(name)
    edits_folder, counts_folder = run_folder(spark, "erased_messages"), run_folder(spark, "erased_counts")
    named = messages_naming(archive, username).select("message_id", partition, "erased", F.col("payload").alias("new_payload"))
    named.write.parquet(edits_folder)
    edits = spark.read.schema(named.schema).parquet(edits_folder)
    days = edits.select(partition).distinct()
    changed = archive.join(F.broadcast(days), partition, "left_semi")  # a row per day
    edited = changed.join(edits.drop(partition).withColumn("named", F.lit(True)), "message_id", "left").where(
        F.col("named").isNull() | F.col("new_payload").isNotNull()
    )
    kept = edited.select(*[F.coalesce("new_payload", "payload").alias("payload") if c == "payload" else c for c in archive.columns])
    emptied = days.join(kept.select(partition).distinct(), partition, "left_anti").collect()
    overwrite_in_place(kept, name)
    for day, in emptied:
        overwrite_partition(spark.createDataFrame([], archive.drop(partition).schema), name, partition, f"'{day}'")
    edits.where("erased > 0").select("message_id", "erased").write.parquet(counts_folder)
    spark.createDataFrame([], edits.schema).write.mode("overwrite").parquet(edits_folder)
    spark.catalog.refreshTable(name)
    return spark.read.schema("message_id BIGINT, erased BIGINT").parquet(counts_folder)
