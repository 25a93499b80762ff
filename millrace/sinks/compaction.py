"""Merge the small files of a folder that a stream keeps writing to, beside the stream.

The stream's folder and its log stay as they are.  Merged rows go to files of
their own, and a small table, the manifest, lists these files and the stream's
files that they replace.  A new manifest takes the old one's place at once, so
readers (:func:`read_merged`) see the old files or the new ones, and a merge
that is cut off has changed nothing.  Files that the stream adds later are in
no manifest and are read from its folder.

Replaced files stay on disk, for readers that still use them and for the
stream's own log.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import run_folder
from millrace.sinks import create_table_if_missing, replace_table, table_exists

#: No two files of a partition stay below this size together.
SMALL_BYTES = 128 << 20
#: Merged files are about this large; many tiny ones take far less room once they are one.
MERGED_BYTES = 512 << 20
MANIFEST_SCHEMA = "path STRING, merged BOOLEAN"
FILE = "_metadata.file_path"


def _path(address: str) -> str:
    """A file's path as readers take it; Spark spells the address of one file in more than one way."""
    return unquote(re.sub(r"^(\w+):///", r"\1:/", address))


def _manifest_name(table: str) -> str:
    return f"{table}_merged_files"


def _manifest(spark: SparkSession, table: str) -> dict[str, bool]:
    """Files made by merges (true) and files of the stream that these replace (false)."""
    name = _manifest_name(table)
    if not table_exists(spark, name):
        return {}
    spark.catalog.refreshTable(name)
    return {row.path: row.merged for row in spark.table(name).collect()}


def _read(spark: SparkSession, paths: list[str], base: str, schema) -> DataFrame:
    """Rows of these files, with the partition values that their folders below ``base`` name, and each row's file."""
    if not paths:
        return spark.createDataFrame([], schema).withColumns({"_file": F.lit(""), "_bytes": F.lit(0).cast("long")})
    rows = spark.read.schema(schema).option("basePath", base).parquet(*paths)
    return rows.select(*schema.names, F.col(FILE).alias("_file"), F.col("_metadata.file_size").alias("_bytes"))


def _rows(spark: SparkSession, table: str, location: str, root: str) -> DataFrame:
    """All rows of the stream's table and, as ``_file`` and ``_bytes``, the file that each is read from."""
    manifest = _manifest(spark, table)  # before the stream's files: a later merge would only replace some of these
    spark.catalog.refreshTable(table)
    stream = spark.table(table)
    live = [path for path in map(_path, stream.inputFiles()) if path not in manifest]
    merged = [path for path, is_merged in manifest.items() if is_merged]
    return _read(spark, live, location, stream.schema).union(_read(spark, merged, os.path.join(root, "merged"), stream.schema))


def read_merged(spark: SparkSession, table: str, location: str, root: str) -> DataFrame:
    """The rows of a stream's table through the manifest that :func:`merge_small_files` keeps under ``root``."""
    return _rows(spark, table, location, root).drop("_file", "_bytes")


def _files(rows: DataFrame, partition: str) -> DataFrame:
    """One row per file: its partition, size and number of rows; only the files' footers are read."""
    return rows.groupBy(partition, "_file").agg(F.first("_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def _to_merge(files: DataFrame, partition: str, small_bytes: int, merged_bytes: int) -> DataFrame:
    """Small files of partitions whose two smallest are too small together: ``_file`` and the ``part`` it goes to."""
    by_size = Window.partitionBy(partition).orderBy("bytes", "_file")
    ranked = files.select(
        "_file", "bytes", (F.sum("bytes").over(by_size) - F.col("bytes")).alias("before"),
        F.min(F.struct(F.col("bytes"), F.col("_file"))).over(Window.partitionBy(partition)).alias("least"),
        (F.col("bytes") + F.lead("bytes").over(by_size)).alias("with_next"), partition,
    )
    due = F.max(F.when(F.col("least._file") == F.col("_file"), F.col("with_next") < small_bytes)).over(Window.partitionBy(partition))
    return ranked.withColumn("due", due).where(F.col("due") & (F.col("bytes") < small_bytes)).select(
        "_file", F.floor(F.col("before") / merged_bytes).cast("int").alias("part")
    )


def merge_small_files(spark: SparkSession, table: str, location: str, root: str, partition: str,
                      small_bytes: int = SMALL_BYTES, merged_bytes: int = MERGED_BYTES) -> None:
    """Merge files within each partition until no two of them are below ``small_bytes`` together.

    ``table`` is the stream's table at ``location``.  Merged files and
    manifests go below ``root``, always the same for one table.  One merge at a
    time may run; the stream and readers go on meanwhile.  If there is nothing
    to merge, nothing is written.
    """
    manifest = _manifest_name(table)
    create_table_if_missing(spark, manifest, MANIFEST_SCHEMA, os.path.join(root, "no_files"))
    while True:
        rows = _rows(spark, table, location, root)
        plan_folder = run_folder(spark, "files_to_merge")
        plan = _to_merge(_files(rows, partition), partition, small_bytes, merged_bytes)
        plan.write.parquet(plan_folder)
        plan = spark.read.schema(plan.schema).parquet(plan_folder)
        chosen = {_path(row._file) for row in plan.select("_file").collect()}
        if not chosen:
            return
        known = _manifest(spark, table)
        merged_root = os.path.join(root, "merged")
        schema = spark.table(table).schema
        old = _read(spark, [path for path in chosen if path not in known], location, schema).union(
            _read(spark, [path for path in chosen if path in known], merged_root, schema)
        )
        target = os.path.join(merged_root, f"run={os.path.basename(plan_folder)}")
        dealt = old.join(plan, "_file").drop("_file", "_bytes").repartition(partition, "part")
        dealt.write.partitionBy(partition, "part").parquet(target)
        new = map(_path, spark.read.parquet(target).inputFiles())
        listed = {path: merged for path, merged in known.items() if path not in chosen}
        listed |= {path: False for path in chosen if path not in known} | dict.fromkeys(new, True)
        replace_table(spark.createDataFrame(list(listed.items()), MANIFEST_SCHEMA), manifest, os.path.join(root, "manifests"))


def file_report(spark: SparkSession, table: str, location: str, root: str, partition: str) -> DataFrame:
    """Per partition: its ``rows`` and the ``files`` that hold them."""
    return _files(_rows(spark, table, location, root), partition).groupBy(partition).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")
    )
