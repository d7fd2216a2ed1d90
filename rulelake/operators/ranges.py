"""Decision tables kept as data, of any size: checked for overlaps and gaps, and looked up without a broadcast.

A table's rows have a group (say, a number of months) and a range of whole
numbers, with its start included and its end excluded; a null end is open.

Everything here sorts ranges and values together and lets each row see what
came before it in its group. The sorted rows lie in blocks, one for each task;
a row sees those of its block through a window, and from all earlier blocks
only their last row. So even a group that holds most rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulelake.operators.numbering import writing_task
from rulelake.sources.tables import stored

# Stands for the end of an open range.
OPEN = (1 << 63) - 1


def with_earlier(rows: DataFrame, group: str, order: list[Column], last: dict[str, Column] | None = None,
                 sums: dict[str, Column] | None = None) -> DataFrame:
    """Add what came before each row in its ``group``, in the given order.

    ``last`` names columns that get the latest earlier value that is not null,
    and ``sums`` those that get the sum of all earlier values.
    """
    last, sums = last or {}, sums or {}
    inputs = {f"_{name}": value for name, value in (last | sums).items()}
    placed = stored(rows.withColumns(inputs).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_place", F.monotonically_increasing_id()), "sorted-ranges")
    placed = placed.withColumnRenamed("_place", "place").withColumn("_block", writing_task())
    inside = Window.partitionBy(group, "_block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(group, "_block").agg(
        *[F.max_by(F.col(f"_{n}"), F.when(F.col(f"_{n}").isNotNull(), F.col("place"))).alias(n) for n in last],
        *[F.sum(f"_{n}").alias(n) for n in sums])
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                            *[F.last(n, ignorenulls=True).over(before).alias(f"_c_{n}") for n in last],
                            *[F.sum(n).over(before).alias(f"_c_{n}") for n in sums])
    joined = placed.join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
    found = {n: F.coalesce(F.last(f"_{n}", ignorenulls=True).over(inside), F.col(f"_c_{n}")) for n in last}
    found |= {n: F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0)) + F.coalesce(f"_c_{n}", F.lit(0)) for n in sums}
    return joined.withColumns(found).select(*rows.columns, *found)


def _not_empty(start: str, end: str) -> Column:
    return F.col(end).isNull() | (F.col(end) > F.col(start))


def refuse_overlaps(table: DataFrame, group: str, start: str, end: str) -> None:
    """Fail, naming two rows, if a whole number lies in the ranges of two rows of one group."""
    rows = table.where(_not_empty(start, end)).withColumn("_row", F.struct(*table.columns))
    beside = with_earlier(rows, group, [F.col(start)], last={"previous": F.col("_row")})
    clash = beside.where(F.col(f"previous.{end}").isNull() & F.col("previous").isNotNull()
                         | (F.col(f"previous.{end}") > F.col(start))).select("previous", "_row").first()
    if clash:
        raise ValueError(f"decision table rows overlap: {clash['previous'].asDict()} and {clash['_row'].asDict()}")


def lookup_ranges(df: DataFrame, table: DataFrame, group: str, value: str, start: str, end: str,
                  outputs: list[str]) -> DataFrame:
    """Give each row of ``df`` the ``outputs`` of the table row whose range holds its ``value``; null if none does.

    Rows and table must both have ``group``. A table with overlapping rows is
    refused. Rows of ``df`` are kept whatever they hold.
    """
    refuse_overlaps(table, group, start, end)
    entries = table.where(_not_empty(start, end)).select(
        group, F.col(start).alias("_at"), F.lit(0).alias("_kind"),
        F.struct(F.col(end).alias("_end"), *[F.col(o).alias(f"_{o}") for o in outputs]).alias("_entry"))
    asked = df.select(group, F.col(value).alias("_at"), F.lit(1).alias("_kind"), F.struct(*df.columns).alias("_row"))
    both = asked.unionByName(entries, allowMissingColumns=True)
    # The row's own content comes last in the order, so that many rows with one value are spread over tasks.
    order = [F.col("_at"), F.col("_kind"), F.xxhash64("_row")]
    found = with_earlier(both, group, order, last={"entry": F.col("_entry")}).where("_kind = 1")
    fits = F.col("_at").isNotNull() & (F.col("entry._end").isNull() | (F.col("_at") < F.col("entry._end")))
    return found.select("_row.*", *[F.when(fits, F.col(f"entry._{o}")).alias(o) for o in outputs])


def audit_ranges(table: DataFrame, key: str, group: str, start: str, end: str) -> DataFrame:
    """Overlaps and gaps of a decision table, one row for each of its rows.

    Returns ``key``, is_empty (the range holds no whole number), overlaps (how
    many other rows share a number with it) and gap_to: if no row of the group
    holds the number at which this one ends but a later one follows, where that
    one starts.
    """
    rows = table.select(key, group, F.col(start).cast("long").alias("start"), F.col(end).cast("long").alias("end"),
                        (~_not_empty(start, end)).alias("is_empty"))
    full = rows.where("not is_empty").withColumn("end", F.coalesce("end", F.lit(OPEN)))
    # At one number ends come before starts, so that ranges that only touch do not overlap.
    events = full.select(key, group, F.explode(F.array(
        F.struct(F.col("end").alias("at"), F.lit(0).alias("opens")),
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opens")))).alias("event")).select(key, group, "event.*")
    swept = stored(with_earlier(events, group, [F.col("at"), F.col("opens"), F.col(key)], last={"last_at": F.col("at")},
                                sums={"opened": F.col("opens"), "closed": 1 - F.col("opens")}), "swept-ranges")
    # Rows that start before this one ends, less those that end before it starts, less itself.
    counts = swept.groupBy(key).agg((F.sum(F.when(F.col("opens") == 0, F.col("opened")))
                                     - F.sum(F.when(F.col("opens") == 1, F.col("closed"))) - 1).alias("overlaps"))
    gaps = swept.where("opens = 1 and opened = closed and last_at < at").select(
        F.col(group).alias("_group"), F.col("last_at").alias("_from"), F.col("at").alias("gap_to"))
    return (rows.join(counts, key, "left")
            .join(gaps, F.col(group).eqNullSafe(F.col("_group")) & ~F.col("is_empty") & (F.col("end") == F.col("_from")), "left")
            .select(key, "is_empty", F.coalesce("overlaps", F.lit(0)).alias("overlaps"), "gap_to"))
