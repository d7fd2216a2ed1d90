"""Synthetic request sets for load tests and demos.

Fields are uniform over fixed ranges and computed from an integer hash of
``(seed, id, field)``, so the same ``n`` and ``seed`` always give the same
requests, on any number of executors, and the rows are produced in parallel
by ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Uniform ranges of the generated fields, upper bounds excluded.
RANGES = {
    "credit_score": (300, 850),
    "yearly_income": (0, 400_000),
    "amount": (0, 1_500_000),
    "months": (0, 360),
    "birth_year": (1899, 2019),
    "start_year": (2018, 2023),
    "month": (1, 13),
    "day": (1, 29),
}
# Constant borrower identity of generated requests.
FIRST_NAME, LAST_NAME, SSN, ZIP = "John", "Doe", "471-78-1234", "12345"


def _uniform(seed: int, field: str, lo: int, hi: int) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return (F.pmod(h, F.lit(hi - lo)) + F.lit(lo)).cast("int")


def _unit(seed: int, field: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def generate_requests(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` requests with ``request_id`` 0..n-1 and uniform fields."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    u = {k: _uniform(seed, k, *v) for k, v in RANGES.items()}
    return base.select(
        F.col("id").alias("request_id"),
        F.lit(FIRST_NAME).alias("first_name"), F.lit(LAST_NAME).alias("last_name"),
        F.make_date(u["birth_year"], u["month"], u["day"]).alias("birth_date"),
        F.lit(SSN).alias("ssn"), F.lit(ZIP).alias("zip_code"),
        u["credit_score"].alias("credit_score"), u["yearly_income"].alias("yearly_income"),
        u["amount"].alias("amount"),
        F.make_date(u["start_year"], _uniform(seed, "start_month", 1, 13), _uniform(seed, "start_day", 1, 29))
        .cast("timestamp").alias("start_date"),
        u["months"].alias("months"),
        (F.lit(1.0) + _unit(seed, "loan_to_value")).alias("loan_to_value"),
    )
