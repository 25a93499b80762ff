"""Versioned history (slowly changing dimension, type 2) of keyed attributes.

Versions need each observation's predecessor in its key's time order.  A
window partitioned by the key would sort a key's every observation in one
task, and one key (a test or bot account) may hold a large share of all
rows.  Instead the observations are range-partitioned on (key, order):
Spark samples the sort keys and cuts the ordered sequence into partitions of
even size, splitting a hot key over as many tasks as it needs.  Neighbours
are then found inside each range partition, and the first row of a partition
takes its predecessor from the previous partition's last row, carried over
in a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

PID = "_range_part"


def _range_partitioned(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *sort_cols).withColumn(PID, F.spark_partition_id())


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of
    the same ``key`` in ``order`` (NULL for a key's first row), plus
    ``prefix + 'exists'``.  Keys must not be NULL.

    Every partition holds a contiguous, evenly sized slice of the global
    (key, order) sequence, so no task holds more than its share of rows
    however the keys are skewed.  The carry table has one row per range
    partition, a size bounded by the partition count, and is broadcast.
    """
    sort_cols = [key, *order]
    carried = [key, *cols]
    # Written out once: the partition numbers must be the same in all uses below.
    checkpoint_root(df.sparkSession)
    ranged = _range_partitioned(df, sort_cols).checkpoint()
    in_part = Window.partitionBy(PID).orderBy(*sort_cols)
    local = ranged.select(
        "*",
        F.row_number().over(in_part).alias("_rn"),
        *[F.lag(c).over(in_part).alias(f"_lag_{c}") for c in carried],
    )
    last = ranged.groupBy(PID).agg(
        F.max_by(F.struct(*carried), F.struct(*sort_cols)).alias("_last")
    )
    carry = last.select(PID, F.lag("_last").over(Window.orderBy(PID)).alias("_carry"))
    joined = local.join(F.broadcast(carry), PID, "left")
    prev = {c: F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")) for c in carried}
    same_key = prev[key].isNotNull() & (prev[key] == F.col(key))
    out = joined.select(
        *df.columns,
        PID,
        same_key.alias(prefix + "exists"),
        *[F.when(same_key, prev[c]).alias(prefix + c) for c in cols],
    )
    return out


def change_versions(events: DataFrame, key: str, order: list[str], attributes: list[str],
                    time_column: str) -> DataFrame:
    """One row per version of each key's attributes.

    ``events`` holds observations of ``attributes`` for a non-NULL ``key``,
    ordered by ``order`` (a total order within the key).  An observation
    opens a new version when it is the key's first or any attribute differs
    from the previous observation (NULL equal to NULL).  Each version carries
    ``version`` (1, 2, ...), ``valid_from`` (its first observation's
    ``time_column``), ``valid_to`` (the next version's ``valid_from``, NULL for
    the current one) and ``is_current``.

    Version numbers and ``valid_to`` come from per-(range partition, key)
    counts and first times, combined across a key's partitions by a window
    over that small table, so a hot key is never gathered in one task.
    """
    with_prev = with_previous(events, key, order, attributes)
    changed = ~F.col("prev_exists")
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = with_prev.where(changed).select(PID, key, *order, *attributes, F.col(time_column).alias("valid_from"))
    in_slice = Window.partitionBy(PID, key).orderBy(*order)
    local = starts.select(
        "*",
        F.row_number().over(in_slice).alias("_local_no"),
        F.lead("valid_from").over(in_slice).alias("_local_next"),
    )
    slices = starts.groupBy(PID, key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("valid_from", F.struct(*order)).alias("_first_from"),
    )
    across = Window.partitionBy(key).orderBy(PID)
    slices = slices.select(
        PID, key,
        (F.sum("_n").over(across) - F.col("_n")).alias("_offset"),
        F.lead("_first_from").over(across).alias("_next_slice_from"),
    )
    versions = local.join(slices, [PID, key]).select(
        key,
        (F.col("_offset") + F.col("_local_no")).cast("int").alias("version"),
        *attributes,
        "valid_from",
        F.coalesce(F.col("_local_next"), F.col("_next_slice_from")).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())
