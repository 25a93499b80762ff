"""Write intermediate rows once and go on from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.session import run_folder


def written_out(rows: DataFrame) -> DataFrame:
    """``rows``, from Parquet files in the session's shared folder.

    Like a checkpoint this cuts the lineage and survives lost executors;
    compressed columns take less room, and readers skip those they don't need.
    """
    path = run_folder(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
