"""Jobs store no more than they need, and parse what they read once."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from rulelake.plans import runs
from rulelake.session import checkpoint_root
from rulelake.sources import requests_io


def folders(spark, job: str) -> set[str]:
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/rulelake/{job}/*"))


def share_of_text(spark, path: str) -> float:
    """Bytes of the files at ``path`` for each character of text in them."""
    stored = sum(os.path.getsize(file) for file in glob.glob(f"{path}/part-*"))
    return stored / spark.read.text(path).agg(F.sum(F.length("value"))).first()[0]


def test_decisions_of_request_files_are_compressed(spark, tmp_path):
    lines = [("a.csv", k, k, f"Al, Orr, 1990-01-01T00:00:00Z, 123-45-6789, 12345, {600 + k}, 90000, 50000, 2020-01-01T00:00:00Z, 48, 0.5")
             for k in range(200)]
    spark.createDataFrame(lines, "file_name string, line_no int, line_id long, line string").coalesce(1).write.parquet(
        f"{tmp_path}/request_lines.parquet")
    assert runs.loan_decision_run(spark, str(tmp_path), f"{tmp_path}/out").count() == 200
    assert share_of_text(spark, f"{tmp_path}/out/decisions.json") < 0.2


def test_json_lines_are_parsed_once_for_all_fields(spark):
    lines = spark.createDataFrame([("{}",)], "line string").withColumn("format", F.lit("json"))
    plan = requests_io.typed_requests(requests_io.parse_request_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
