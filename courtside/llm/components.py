"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    A component is named by its smallest node.  Each round first hangs every
    node's larger neighbours, then its smaller ones, onto the smallest node
    among them.  The rounds grow with the logarithm of a component's size.
    Neither links nor components leave the executors.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("_least"))
        low = links.join(least, "a")
        links = (low.select("a", F.col("_least").alias("b"))
                 .union(low.where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))).distinct())
        links = materialize(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
