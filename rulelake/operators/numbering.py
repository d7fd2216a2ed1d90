"""Consecutive numbers for rows in order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, block: Column, name: str) -> DataFrame:
    """Add ``name``: each row's place among those of its ``group``, from 0 on.

    ``rows`` are stored and have a ``place``, given by
    ``monotonically_increasing_id`` when they were written; the rows of one
    group and ``block`` stood one after another, and blocks follow each other
    by their value. A number is the place within the block plus the rows of all
    earlier blocks, of which there are few.
    """
    placed = rows.withColumn("_block", block)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(group, "_block").agg(F.min("place").alias("_first"), F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                      (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of"))
    return (placed.join(shifts, same).withColumn(name, F.col("place") + F.col("_shift"))
            .drop("_block", "_group", "_of", "_shift", "place"))


def writing_task() -> Column:
    """The task that wrote a row, from its ``place``: the block of rows that were sorted before they were stored."""
    return F.shiftright("place", 33)
