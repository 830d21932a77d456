"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _towards_least(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``least``, the smallest of a node's others and itself; one exchange serves both uses."""
    dealt = links.repartition("node")
    least = dealt.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    return dealt.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable, itself included.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node it knows. This ends with one star for each component, after
    few rounds also for long chains. Links are written after each round. They
    may repeat, point both ways or to themselves.
    """
    links = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    alone, links = links.where("node = other"), links.where("node <> other")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            found = links.union(links.select("other", "other")).union(alone.select("node", "other")).toDF("node", "component")
            return found.groupBy("node").agg(F.min("component").alias("component"))
        before = state
        both = links.union(links.select("other", "node"))
        larger = _towards_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))
        smaller = _towards_least(larger).select(F.explode(hung).alias("l")).select("l.*").where("node <> other")
        links = written(smaller.distinct(), "links")
