"""Writers: catalog tables, JSON text folders and message channels.

Tables are Parquet tables in the session catalog with an explicit location.
Batch writes go through Spark's file commit protocol, so a lost executor only
re-runs its tasks and never leaves half-written output visible.  Tables are
replaced by writing a new snapshot folder and repointing the table at it,
which readers see as one atomic switch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.session import checkpoint_root


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_if_missing(
    spark: SparkSession,
    name: str,
    schema: str | StructType,
    location: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create a Parquet table with the declared schema unless it exists."""
    if table_exists(spark, name):
        return
    empty = spark.createDataFrame([], _schema(spark, schema))
    writer = empty.write.format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def by_name(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` from ``df`` by name, refusing missing or extra columns.

    ``DataFrame.to`` and positional inserts would silently drop, fill or swap
    columns; a users record listing postcode before country must still land
    postcode in the postcode column.
    """
    have, want = set(df.columns), set(columns)
    if have != want:
        raise ValueError(
            f"columns do not match the table: missing {sorted(want - have)}, extra {sorted(have - want)}"
        )
    return df.select(*columns)


def append_to_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    spark = df.sparkSession
    columns = spark.table(name).columns
    by_name(df, columns).write.insertInto(name)


def append_creating(df: DataFrame, name: str, schema: str | StructType, location: str,
                    partition_by: tuple[str, ...] = ()) -> None:
    """Create the table from the declared schema if needed, then append by name."""
    spark = df.sparkSession
    create_table_if_missing(spark, name, schema, location, partition_by)
    declared = _schema(spark, schema)
    typed = by_name(df, declared.fieldNames()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )
    append_to_table(typed, name)


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Replace a table's rows atomically with the rows of ``df``.

    The rows are written to a new snapshot folder under ``root`` first (the
    new rows may be computed from the table itself), and only then is the
    table repointed at that folder.  Readers see the old rows or the new
    rows, never a mix.  Returns the new snapshot folder.
    """
    spark = df.sparkSession
    snapshot = os.path.join(root, f"snapshot-{uuid.uuid4().hex}")
    columns = spark.table(name).columns
    by_name(df, columns).write.mode("errorifexists").parquet(snapshot)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
    spark.catalog.refreshTable(name)
    return snapshot


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row as text lines into the folder ``path``."""
    df.write.mode("errorifexists").json(path)


def publish(df: DataFrame, channel: str | None, file_format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append delivered rows to an append-only message channel, by default a folder.

    Payload bytes are written unchanged (as Base64 text in JSON lines);
    publishing the same rows again adds them again, as a broker would deliver
    them twice.  ``options`` go to the writer as they are and may name the
    channel in place of ``channel``.
    """
    # Text formats would otherwise cut times to milliseconds.
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    df.write.mode("append").format(file_format).options(**times | (options or {})).save(channel)


def stream_to_table(stream: DataFrame, name: str, checkpoint: str, location: str,
                    schema: str | StructType, partition_by: tuple[str, ...] = (),
                    trigger: dict | None = None) -> StreamingQuery:
    """Start appending a stream to a table, creating it from the schema if needed.

    Exactly-once: the file sink's log and the checkpoint together commit
    each micro-batch once, including after a restart.  The table must only
    ever be written by this stream; its readers follow the sink log.
    """
    spark = stream.sparkSession
    declared = _schema(spark, schema)
    typed = by_name(stream, declared.fieldNames()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", location)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).toTable(name)


def upsert_table(rows: DataFrame, name: str, keys: list[str], root: str) -> None:
    """Merge ``rows`` into a table by key: matching rows replaced, new keys added.

    Keys compare NULL-safely.  The merged rows are written as a new snapshot
    and the table is switched over atomically (see :func:`replace_table`);
    re-running the same merge gives the same table.  The incoming rows are
    computed once, though both their keys and their values are needed.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.checkpoint()
    current = spark.table(name)
    incoming = rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(incoming[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = current.join(incoming, cond, "left_anti")
    replace_table(kept.unionByName(by_name(rows, current.columns)), name, root)
