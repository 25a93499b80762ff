"""Readers: input tables, landed text files and message channels (batch and stream)."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import accept_repeated_keys

# Delivered broker rows, as stored in a message channel folder.
MESSAGE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, payload BINARY"
# Landed trip lines: one row per physical line of a landed text file.
LINE_SCHEMA = "source_file STRING, line_no INT, line STRING"


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip lines (``source_file``, ``line_no``, ``line``)."""
    return read_table(spark, folder, "trip_lines")


def signup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered signup messages (``message_id``, ``publish_time``, ``payload``)."""
    accept_repeated_keys(spark)
    return read_table(spark, folder, "signup_messages")


def site_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rows already present in the flat users table."""
    return read_table(spark, folder, "site_users")


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup: ``location_id``, ``borough``, ``zone``, ``service_zone``."""
    return read_table(spark, folder, "taxi_zones")


def stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` in ``folder`` as a stream of its rows.

    A one-file table is named through a glob that matches only that file, as
    a file stream source watches folders; the declared schema is required.
    """
    glob = f"{name[:-1]}[{name[-1]}].parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, glob))


def stream_signup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered signup messages in ``folder`` as a stream."""
    accept_repeated_keys(spark)
    return stream_table(spark, folder, "signup_messages", MESSAGE_SCHEMA)


def stream_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed trip lines in ``folder`` as a stream."""
    return stream_table(spark, folder, "trip_lines", LINE_SCHEMA)


def _below(path: str) -> Column:
    """The name of the file being read, from the folder ``path`` downwards."""
    plain = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path).rstrip("/") + "/"
    # A plus sign is itself in a file's address, not a space.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(name, F.instr(name, plain) + F.lit(len(plain)))


def read_landed_files(spark: SparkSession, path: str, short_names: bool = False) -> DataFrame:
    """Read landed text files as (``source_file``, ``line_no``, ``line``).

    ``source_file`` is the file's full address, or with ``short_names`` its
    name from the folder ``path`` downwards.  Files in folders below ``path``
    are read too.  Lines end at '\\n' only, so a carriage return stays part of
    its line; bytes that are not UTF-8 become U+FFFD.
    Line numbers are exact per file without ever putting a file in one task:
    each file split counts its lines, a running sum over the (few) splits of a
    file gives each split's first line number, and every line adds its offset
    inside the split.  Line 1 of each file is its header.
    """
    raw = (
        spark.read.options(lineSep="\n", recursiveFileLookup=True)
        .text(path)
        .select(
            F.make_valid_utf8("value").alias("line"),
            (_below(path) if short_names else F.col("_metadata.file_path")).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    splits = raw.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id")
    )
    in_file = Window.partitionBy("source_file").orderBy("block_start")
    splits = splits.withColumn(
        "first_line_no", F.sum("lines").over(in_file) - F.col("lines") + 1
    )
    return raw.join(splits, ["source_file", "block_start"]).select(
        "source_file",
        (F.col("first_line_no") + F.col("row_id") - F.col("first_row_id")).cast("int").alias("line_no"),
        "line",
    )


def delimited_scan(spark: SparkSession, path: str, n_fields: int = 19) -> DataFrame:
    """Read comma-separated files positionally, skipping each file's header.

    Columns are named ``f0`` .. ``f{n_fields-1}``, all STRING; quotes carry no
    meaning, missing fields are NULL and extra fields are ignored.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(n_fields))
    return (
        spark.read.schema(schema)
        .options(header=True, quote="", escape="", mode="PERMISSIVE", lineSep="\n")
        .csv(path)
    )


def read_channel(spark: SparkSession, channel: str | None, file_format: str = "parquet",
                 options: dict[str, str] | None = None, schema: str | None = MESSAGE_SCHEMA) -> DataFrame:
    """All messages published to a channel, as a batch; see :func:`stream_channel`."""
    accept_repeated_keys(spark)
    reader = spark.read.format(file_format).options(**options or {})
    return (reader.schema(schema) if schema else reader).load(channel)


def stream_channel(spark: SparkSession, channel: str | None, max_files_per_trigger: int | None = None,
                   file_format: str = "parquet", options: dict[str, str] | None = None,
                   schema: str | None = MESSAGE_SCHEMA) -> DataFrame:
    """Messages published to a channel, as a stream with a declared schema.

    ``options`` go to the reader as they are.  Formats that have columns of
    their own and refuse a declared schema take ``schema=None``, and no
    ``channel`` where an option names it; their columns must then be renamed
    to ``message_id``, ``publish_time`` and ``payload``.

    The stream's checkpoint records which files were read, so a restarted
    query continues with files published after the last processed batch.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream.format(file_format).options(**options or {})
    if schema:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(channel)


def stream_landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trip lines as a stream over a landing folder of Parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)
