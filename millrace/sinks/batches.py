"""Tables that a stream fills one micro-batch at a time, each exactly once.

Every micro-batch owns one partition of its table.  A stream that stops
between writing a batch and committing it writes the same batch again after
its restart, which replaces that partition: nothing is lost or doubled, and
no other row is touched.  A stream keeps its checkpoint folder for life, and
no other stream may use that folder.

Tables that hold one row per key take changed rows the same way.  The newest
change of each key counts on reading, so a batch costs its own size, however
large the table is.  :func:`merge_changes` folds older changes in.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sinks import by_name, create_table_if_missing, replace_table

# Partition column of tables that streams append to.
LOAD = "load"
# Partition column of a keyed table's changes; rows of the table keep it too.
BATCH = "batch_id"


def overwrite_partition(rows: DataFrame, name: str, column: str, value: str) -> None:
    """Replace one partition, given as an SQL literal, by ``rows``, which lack its column."""
    spark = rows.sparkSession
    columns = [c for c in spark.table(name).columns if c != column]
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {value}) SELECT * FROM {{rows}}",
        rows=by_name(rows, columns),
    )


def create_loads_table(rows: DataFrame, name: str, schema: str, location: str) -> None:
    """Create a table for :func:`append_batch` that holds ``rows`` to begin with."""
    spark = rows.sparkSession
    create_table_if_missing(spark, name, f"{schema}, {LOAD} STRING", location, partition_by=(LOAD,))
    overwrite_partition(rows, name, LOAD, "'initial'")


def append_batch(batch: DataFrame, name: str, batch_id: int, checkpoint: str) -> None:
    """Add one micro-batch of the stream with this ``checkpoint`` folder to a table."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    overwrite_partition(batch, name, LOAD, f"'{stream}-{batch_id}'")


def read_loads(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table that :func:`append_batch` fills."""
    spark.catalog.refreshTable(name)
    return spark.table(name).drop(LOAD)


def create_keyed_table(spark: SparkSession, name: str, schema: str, root: str) -> None:
    """Create a table that holds one row per key, and the table of its changes."""
    declared = f"{schema}, {BATCH} BIGINT"
    create_table_if_missing(spark, name, declared, f"{root}/initial")
    create_table_if_missing(spark, f"{name}_changes", declared, f"{root}/changes", partition_by=(BATCH,))


def write_changes(batch: DataFrame, name: str, batch_id: int) -> None:
    """Store the new rows of the keys that a micro-batch changed."""
    overwrite_partition(batch, f"{name}_changes", BATCH, str(batch_id))


def _newest_rows(spark: SparkSession, name: str, keys: list[str], before: int | None = None) -> DataFrame:
    for table in (name, f"{name}_changes"):
        spark.catalog.refreshTable(table)
    merged, changes = spark.table(name), spark.table(f"{name}_changes")
    last_merged = merged.agg(F.max(BATCH)).first()[0]
    if last_merged is not None:
        changes = changes.where(F.col(BATCH) > last_merged)
    if before is not None:
        changes = changes.where(F.col(BATCH) < before)
    values = [c for c in merged.columns if c not in keys]
    newest = merged.unionByName(changes).groupBy(*keys).agg(
        F.max_by(F.struct(*values), BATCH).alias("_row")
    )
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in merged.columns])


def read_keyed(spark: SparkSession, name: str, keys: list[str]) -> DataFrame:
    """The current row of every key."""
    return _newest_rows(spark, name, keys).drop(BATCH)


def merge_changes(spark: SparkSession, name: str, keys: list[str], root: str, before: int) -> None:
    """Fold the changes of all batches below ``before`` into the table.

    The merged rows are written beside the old ones, then the table switches
    to them at once.  The stream itself calls this between two batches, so no
    unfinished batch is ever folded in.
    """
    replace_table(_newest_rows(spark, name, keys, before), name, root)
