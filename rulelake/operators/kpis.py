"""Decision KPIs and the tables behind the approval charts.

Every job here is a single aggregation with partial (map-side) aggregation:
per partition only one buffer per group leaves the task, so the shuffle is
as small as the number of groups, not the number of decisions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approval_kpis(decisions: DataFrame, by: Sequence[str] = (), min_rate: float = 0.05) -> DataFrame:
    """Total decisions, approvals and approvals above ``min_rate`` per group."""
    approved = F.col("approved")
    return decisions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(approved).alias("approved"),
        F.count_if(approved & (F.col("yearly_interest_rate") > F.lit(min_rate))).alias("approved_above_5pct"),
    )


def filter_decisions(decisions: DataFrame, approved: bool = True, min_rate: float | None = 0.05) -> DataFrame:
    """Approved (or refused) decisions, optionally only those whose yearly
    interest rate is strictly above ``min_rate``."""
    cond = F.col("approved") == F.lit(approved)
    if min_rate is not None:
        cond = cond & (F.col("yearly_interest_rate") > F.lit(min_rate))
    return decisions.where(cond)


def batch_metrics(count: int, started_ms: int, finished_ms: int) -> dict:
    """Count, elapsed milliseconds and whole decisions per second of a run
    that took ``count`` decisions between the two instants."""
    elapsed = max(0, int(finished_ms) - int(started_ms))
    return {"decisions": count, "elapsed_ms": elapsed,
            "decisions_per_second": (count * 1000 // elapsed) if elapsed else None}


def default_kpis() -> dict[str, Column]:
    """The standard decision KPIs."""
    return {
        "decisions": F.count(F.lit(1)).cast("double"),
        "valid": F.count_if(F.col("valid_data")).cast("double"),
        "approved": F.count_if(F.col("approved")).cast("double"),
        "approval_rate": (F.count_if(F.col("approved")) / F.count(F.lit(1))).cast("double"),
        "mean_insurance_rate": F.avg(F.when(F.col("approved"), F.col("insurance_rate"))).cast("double"),
    }


def kpi_table(decisions: DataFrame, kpis: Mapping[str, Column] | None = None, by: str = "batch_id",
              set_name: str = "decision_set") -> DataFrame:
    """Named KPIs per decision set as a long table ``(set, kpi, value)``."""
    kpis = dict(kpis or default_kpis())
    wide = decisions.groupBy(F.col(by).alias(set_name)).agg(*[c.alias(k) for k, c in kpis.items()])
    return wide.unpivot(set_name, list(kpis), "kpi", "value")


def approval_distribution(decisions: DataFrame) -> DataFrame:
    """Decisions and their share per approval outcome."""
    counts = decisions.groupBy("approved").agg(F.count(F.lit(1)).alias("decisions"))
    return counts.withColumn("share", F.col("decisions") / F.sum("decisions").over(Window.partitionBy()))


def approval_by_score(decisions: DataFrame, score_col: str = "credit_score") -> DataFrame:
    """Decisions per approval outcome and credit score."""
    return (decisions.groupBy("approved", F.col(score_col).alias("credit_score"))
            .agg(F.count(F.lit(1)).alias("decisions")))


def approval_grid(decisions: DataFrame, grids: Mapping[str, tuple[str, float]] | None = None,
                  y: tuple[str, float] = ("credit_score", 50)) -> DataFrame:
    """Approval rate per cell of each ``x by y`` grid.

    ``grids`` maps a grid name to ``(column, width)``.  All grids are filled
    in one pass: each decision contributes one cell per grid, and one
    aggregation counts all cells.
    """
    grids = grids or {"income": ("yearly_income", 20_000), "amount": ("amount", 100_000)}
    y_col, y_width = y
    cells = F.array(*[
        F.struct(F.lit(name).alias("grid"), F.floor(F.col(c) / F.lit(w)).cast("bigint").alias("x_bin"))
        for name, (c, w) in grids.items()
    ])
    exploded = (decisions
                .select(F.explode(cells).alias("cell"),
                        F.floor(F.col(y_col) / F.lit(y_width)).cast("bigint").alias("y_bin"), "approved")
                .where(F.col("cell.x_bin").isNotNull() & F.col("y_bin").isNotNull()))
    return (exploded.groupBy(F.col("cell.grid").alias("grid"), F.col("cell.x_bin").alias("x_bin"), "y_bin")
            .agg(F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("approved")).alias("approved"))
            .withColumn("approval_rate", F.col("approved") / F.col("decisions")))


def amount_histogram(requests: DataFrame, bins: int = 20, col: str = "amount") -> DataFrame:
    """Requests per equal-width bin between the smallest and largest value.

    Equal values are counted first, and bounds and bins come from those counts; the largest value falls in the
    last bin, and when all values are equal every row is bin 1.
    """
    values = (requests.groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("v").isNotNull()))
    bounds = values.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = hi - lo
    bin_ = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) * F.lit(bins) / width) + 1, F.lit(bins))).cast("int")
    counted = values.withColumn("bin", bin_).groupBy("bin").agg(F.sum("n").alias("requests"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width / F.lit(bins)).alias("lower"),
        (lo + F.col("bin") * width / F.lit(bins)).alias("upper"),
        "requests",
    )


def failure_summary(checked: DataFrame, checks: Sequence[str], by: str = "channel") -> DataFrame:
    """Requests and failures per group and check, zero counts included.

    ``checked`` has one boolean ``<check>_ok`` column per check.  One
    aggregation counts every check; the result is unpivoted to one row per
    group and check.
    """
    aggs = [F.count(F.lit(1)).alias("requests")]
    aggs += [F.count_if(~F.col(f"{c}_ok")).alias(c) for c in checks]
    wide = checked.groupBy(by).agg(*aggs)
    long = wide.unpivot([by, "requests"], list(checks), "check_name", "failures")
    return long.select(by, "check_name", "requests", "failures",
                       (F.col("failures") / F.col("requests")).alias("failure_rate"))
