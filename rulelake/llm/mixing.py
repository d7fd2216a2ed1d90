"""Mixing document sources to target shares by systematic sampling.

Every document of a source is expected equally often: the source's target over
its size. Documents are put in order of size, their expected copies are summed
up in that order from one random offset, and a document is taken once for each
whole number that the sum passes. Neighbours in that order are of one size, so
the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulelake.llm.storage import saved
from rulelake.llm.words import WORD


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int, most: int) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row for each source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``percent`` in a hundred of all sizes by them. No target exceeds
    ``most`` times its source's size; what is left over goes to the others by
    weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit, everything = most * F.col("source_size"), Window.partitionBy()
    # From the source that fills up first: what the sources before it leave, for each unit of weight.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum(limit).over(before), F.lit(0)))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = weighed.withColumn("level", level).withColumn("free", F.when(limit / F.col("weight") > F.col("level"), F.col("level")))
    shared = F.first("free", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (levels.withColumn("shared", shared)
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.coalesce(F.col("weight") * F.col("shared"), limit.cast("double"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, most: int = 2,
                seed: int = 1) -> DataFrame:
    """Decide how often the mix takes each document.

    Takes doc_id, source and ``size`` (words) and keeps all other columns;
    adds source_size, target (its source's) and copies, 0 to ``most``. The
    same rows and seed give the same copies. A null source is a source; rows
    that repeat are separate documents. A source without words has target 0.
    Columns named like the added ones are replaced.
    """
    added = ("source_size", "target", "copies", "place", "shard", "before")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    placed = saved(docs.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
                   .withColumn("place", F.monotonically_increasing_id())
                   .withColumn("shard", F.shiftright("place", 33)), "mixing")
    # A row for each source and file partition: hot sources are spread over many partitions.
    runs = placed.groupBy("source", "shard").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words"))
    runs = saved(runs.withColumn("before", F.sum("n").over(Window.partitionBy("source").orderBy("shard")) - F.col("n")), "mixing")
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, percent, most)
    runs = saved(runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                 .select("r.source", "shard", "first", "before", "source_size", "target"), "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    at = F.col("before") + F.col("place") - F.col("first")
    return (placed.alias("p").join(runs.alias("r"), (F.col("p.shard") == F.col("r.shard"))
                                   & F.col("p.source").eqNullSafe(F.col("r.source")))
            .select("p.*", "source_size", "target",
                    (F.floor(rate * (at + 1) + offset) - F.floor(rate * at + offset)).alias("copies"))
            .drop("place", "shard"))


def word_count(text: str = "text"):
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
