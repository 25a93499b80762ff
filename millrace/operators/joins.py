"""Join and co-group operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup_by_key(key: str, **tagged: DataFrame) -> DataFrame:
    """Co-group inputs on an equal key: one row per key found in any input.

    Each input is a DataFrame with columns ``key`` and ``value``; the result
    has ``key`` plus one ARRAY column per tag holding that key's values from
    that input (NULLs and repeats kept, empty when the input lacks the key).
    Equal (key, value) pairs are counted before the shuffle and expanded after
    it, so a hot key with many repeated values moves one row per distinct
    value rather than one row per input row.
    """
    tags = list(tagged)
    parts = []
    for tag in tags:
        df = tagged[tag].select(F.col(key), F.col("value"))
        parts.append(df.select(key, F.lit(tag).alias("_tag"), F.struct(F.col("value").alias("v")).alias("_value")))
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    counted = unioned.groupBy(key, "_tag", "_value").agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.array_repeat(F.col("_value"), F.col("_n").cast("int"))
    aggs = [
        F.flatten(F.collect_list(F.when(F.col("_tag") == tag, repeated))).alias(tag)
        for tag in tags
    ]
    grouped = counted.groupBy(key).agg(*aggs)
    return grouped.select(key, *[F.transform(F.col(tag), lambda s: s["v"]).alias(tag) for tag in tags])


def first_of_each(cogrouped: DataFrame, key: str, tags: list[str]) -> DataFrame:
    """Flatten a co-group to one value per tag: each array's first element.

    Raises (through ``raise_error``) when a tag's array is empty, as taking
    the first element of an empty list would.
    """
    return cogrouped.select(
        key,
        *[
            F.when(F.size(tag) > 0, F.col(tag)[0])
            .otherwise(F.raise_error(F.concat(F.lit(f"no '{tag}' value for key "), F.col(key).cast("string"))))
            .alias(tag)
            for tag in tags
        ],
    )
