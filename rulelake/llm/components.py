"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulelake.llm.storage import discard, saved


def _hooked(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node.

    ``links`` run from the larger node ``a`` to the smaller ``b``. With
    ``both_ways`` only larger neighbours are tied anew, else only smaller ones.
    """
    around = links
    if both_ways:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    if both_ways:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select("b", "m").union(least.select("a", "m")).toDF("a", "b")
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Alternates between tying each node's larger and its smaller neighbours to
    the smallest one until only stars remain; the rounds grow with the
    logarithm of the longest chain. Links may repeat, run either way or join
    a node to itself; links with a null end are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    itself = links.where("a = b").select("a", "b")
    now = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                "components")
    before, after = None, state(now)
    while before != after:
        earlier, now = now, saved(_hooked(_hooked(now, both_ways=True), both_ways=False), "components")
        discard(earlier)
        before, after = after, state(now)
    return (now.union(now.select("b", "b")).union(itself).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("component")))
