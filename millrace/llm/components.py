"""Connected components of a graph whose hubs may hold a large share of all links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def least_reachable(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the least node that it can reach.

    ``links`` has the columns ``a`` and ``b``, read in both directions.
    Alternating star contraction: in one half of a round every node hands its
    larger neighbours to its least one, in the other half its smaller ones.
    The links thus turn into stars around the components' least nodes, in a
    number of rounds that grows with the logarithm of the graph's size.  Nodes
    never gather their neighbours: the minimum is a grouped sum of sorts, and
    it is written out before the join, so that Spark can split a hub's links.
    Nodes that reach no lower node are left out: each is its own component.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).checkpoint()
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a").select("a", "least")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = small.union(least.select("a", "least")).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
