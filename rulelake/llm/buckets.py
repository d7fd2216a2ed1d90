"""Links between the members of buckets, whatever the size of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulelake.llm.components import connected_components
from rulelake.llm.storage import discard, saved


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """The different pairs (a, b) of two nodes each, the larger one first."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def shared_buckets(members: DataFrame, name: str) -> DataFrame:
    """``members`` (node, bucket) of the buckets that have several, with ``centre``, the smallest node of the bucket, and its size."""
    bucket = Window.partitionBy("bucket")
    counted = members.withColumns({"centre": F.min("node").over(bucket), "size": F.count("*").over(bucket)})
    return saved(counted.where("size > 1").select("bucket", "node", "centre", "size"), name)


def likely_pairs(members: DataFrame, marks: DataFrame, likely: str) -> DataFrame:
    """The different pairs (a, b) of nodes that share a bucket and meet ``likely``, as described in ``settled_links``.

    Takes time in proportion to the squares of the buckets' sizes.
    """
    marked = members.select("bucket", "node").join(marks, "node")
    pairs = marked.alias("x").join(marked.alias("y"), "bucket").where("x.node > y.node").where(likely)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def settled_links(shared: DataFrame, links: DataFrame, similar: Callable[[DataFrame], DataFrame],
                  marks: DataFrame, likely: str, name: str) -> DataFrame:
    """``links`` and as many more as connect all similar members of each bucket.

    ``shared`` comes from ``shared_buckets`` and is deleted, ``links`` has a
    and b, and ``similar`` keeps those of the pairs (a, b) that are alike. Each
    bucket is first compared with one member, which connects large families of
    copies; then all its members that are not yet connected are compared with
    each other. ``marks`` has a row for each node, and ``likely`` is a
    condition on two of them, x and y, that holds for all similar pairs and
    rules out most others.
    """
    def mixed(links: DataFrame) -> DataFrame:
        groups = connected_components(links).toDF("node", "grp")
        found = saved(shared.join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node")), name)
        several = found.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
        left = saved(found.join(several, "bucket", "left_semi").select("bucket", "node", "grp", "centre"), name)
        discard(found)
        return left

    def with_more(links: DataFrame, pairs: DataFrame, source: DataFrame) -> DataFrame:
        """``links`` and those of the pairs that are alike; ``source``, which the pairs are made from, is deleted."""
        compared = saved(ordered_pairs(pairs), name)
        discard(source)
        more = saved(links.union(similar(compared)), name)
        discard(compared)
        return more

    left = mixed(links)
    x, y = (marks.select(F.col("node").alias(end), F.struct(*[c for c in marks.columns if c != "node"]).alias(mark))
            for end, mark in (("node", "x"), ("centre", "y")))
    tied = left.where("node != centre").join(x, "node").join(y, "centre").where(likely)
    links = with_more(links, tied.select(F.col("node").alias("a"), F.col("centre").alias("b")), left)
    left = mixed(links)
    discard(shared)
    marked = left.select("bucket", "node", "grp").join(marks, "node")
    pairs = marked.alias("x").join(marked.alias("y"), "bucket").where("x.grp < y.grp").where(likely)
    return with_more(links, pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), left)
