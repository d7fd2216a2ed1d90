"""The odd tables (nulls, repeated rows, repeated keys) keep the same laws."""

import os

import pytest
from pyspark.sql import functions as F

from rulelake.plans import loans, runs


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_one_decision_per_request(spark, odd):
    df = loans.decide_loans(spark, odd)
    ids = spark.read.parquet(f"{odd}/applications.parquet").select("request_id").distinct().count()
    stats = df.agg(F.count("*").alias("n"), F.countDistinct("request_id").alias("k"),
                   F.count_if(F.col("approved") & ~F.col("valid_data")).alias("bad")).first()
    assert stats.n == stats.k == ids and stats.bad == 0


def test_every_request_line_is_decided_or_set_aside(spark, odd):
    lines = spark.read.parquet(f"{odd}/request_lines.parquet")
    supported = lines.where(F.lower("file_name").endswith(".csv") | F.lower("file_name").endswith(".json")).count()
    decided = runs.loan_decision_run(spark, odd).count()
    failed = runs.split_failures(spark, odd).count()
    assert decided + failed == supported
