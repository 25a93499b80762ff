"""Keys that stand for a document's id and text in joins, so that texts need not move."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = "struct<a:bigint,b:bigint>"


def row_key() -> Column:
    """Equal for rows with the same ``doc_id`` and ``text``; two hashes, as one would give some texts of a large corpus the same key."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b"))
