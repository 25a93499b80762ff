"""Connected components over a bipartite graph of entities and shared attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def linked_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node of its connected component.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``via``
    (an attribute such as an e-mail address): two nodes sharing a ``via``
    value are connected, and chains of shared values connect further.

    Each round moves labels node -> via -> node with two grouped minimums, so
    a ``via`` value shared by a very large share of all nodes is reduced on
    every task before its shuffle, then lets every node take its label's
    label (pointer jumping), which halves long chains each round.  Rounds
    repeat until no label changes.  Labels are
    checkpointed to the session's reliable checkpoint folder every round
    (one row per node), which bounds lineage and survives lost executors.

    Returns ``node``, ``component`` (least node, binary order) and ``size``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    # Materialised once: every round reads the links twice.
    links = links.select("node", "via").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    moved = 1
    while moved:
        # Written out before the next join: Spark splits a hot join key only
        # where neither side is still being aggregated.
        via_label = links.join(labels, "node").groupBy("via").agg(F.min("label").alias("via_label")).checkpoint()
        offered = links.join(via_label, "via").groupBy("node").agg(F.min("via_label").alias("offer"))
        offered_labels = labels.join(offered, "node", "left").select(
            "node",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        # Pointer jumping: every label is itself a node of the same component,
        # so a node may take its label's label too.  Long chains then shrink
        # by half each round instead of by one link.
        parents = offered_labels.select(F.col("node").alias("_parent"), F.col("label").alias("_parent_label"))
        updated = offered_labels.join(parents, F.col("label") == F.col("_parent"), "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label"),
            "_old",
        ).select("node", "label", (F.col("label") < F.col("_old")).alias("_moved"))
        updated = updated.checkpoint()
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.select("node", "label")
    # Written out for the same reason: one component may hold most nodes.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
