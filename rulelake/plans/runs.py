"""File-based decision runs: request files in, decision files out."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rulelake.functions.features import ssn_parts
from rulelake.operators import kpis
from rulelake.operators.intake import with_sent_fields
from rulelake.operators.policy import DEFAULT_AS_OF, apply_loan_policy
from rulelake.plans.loans import POLICY_INPUTS, load_current_requests
from rulelake.session import ensure_utc, fresh_dir
from rulelake.sources import requests_io
from rulelake.sources.decisions_io import read_decisions_csv as read_csv_files
from rulelake.sources.decisions_io import read_decisions_json as read_json_files
from rulelake.sources.decisions_io import save_decisions, write_decisions_csv, write_decisions_json
from rulelake.sources.tables import read_table
from rulelake.sources.tables import stored as stored_table

RUN_COLUMNS = ["file_name", "line_no", "valid_data", "approved", "insurance_required", "monthly_repayment",
               "insurance_rate", "messages"]


def loan_decision_run(spark: SparkSession, data_dir: str, out: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Read request files (CSV or JSON lines), decide every readable request,
    write the decisions and the run report, and return one row per decided line.

    Writes decisions.parquet, decisions.json, unreadable lines, rejected files
    and a report below ``out`` (a new folder by default); ``mode="overwrite"``
    replaces those of an earlier run. The report's counts are observed while
    the decisions are written, so nothing is decided or counted twice.
    """
    ensure_utc(spark)
    out = out or fresh_dir(spark, "loan-decision-run")
    lines = read_table(spark, data_dir, "request_lines")
    # Spark ML fails in a session that has ever been read from with an Observation, so the counts are taken in another.
    counting = spark.newSession()
    ensure_utc(counting)
    seen, counts = Observation(), Observation()
    parsed = requests_io.parse_request_lines(read_table(counting, data_dir, "request_lines")).observe(
        seen, F.count_if(F.col("reason").isNotNull()).alias("unreadable_lines"))
    decided = apply_loan_policy(requests_io.readable(parsed), DEFAULT_AS_OF, observation=counts)
    started = int(time.time() * 1000)
    decided.write.mode(mode).parquet(out + "/decisions.parquet")
    finished = int(time.time() * 1000)
    # Decision files are written from the stored run table, so the policy runs once.
    stored = spark.read.schema(decided.schema).parquet(out + "/decisions.parquet")
    save_decisions(stored.withColumn("request_id", F.xxhash64("file_name", "line_no")), out + "/decisions.json", mode=mode)
    requests_io.split_failures(lines)[1].write.mode(mode).json(out + "/unreadable-lines")
    requests_io.rejected_files(lines).write.mode(mode).json(out + "/rejected-files")
    found = counts.get
    report = {**seen.get, **kpis.batch_metrics(found["decisions"], started, finished), "total": found["decisions"],
              "approved": found["approved"], "approved_above_5pct": found["approved_above_5pct"]}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode(mode).text(out + "/report")
    return stored.select(*RUN_COLUMNS[:-1], F.array_join("messages", "; ").alias("messages"))


ROUND_TRIP_COLUMNS = ["format", "first_name", "last_name", "birth_date", "ssn_area", "ssn_group", "ssn_serial", "zip_code",
                      "credit_score", "yearly_income", "amount", "start_date", "months", "loan_to_value",
                      "bankruptcy_filed_on", "spouse_income"]


def write_requests_round_trip(spark: SparkSession, data_dir: str, out: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Write the current requests as CSV and as JSON lines, and read both back from the files.

    Requests that CSV cannot hold are written to ``out``/set-aside instead.
    """
    ensure_utc(spark)
    out = out or fresh_dir(spark, "request-files")
    requests = stored_table(load_current_requests(spark, data_dir, ["start_date", "spouse"]), "current-requests")
    back = []
    for fmt in ("csv", "json"):
        unfit = requests_io.write_requests(requests, f"{out}/requests.{fmt}", fmt, mode=mode)
        if fmt == "csv":
            requests_io.request_json_lines(unfit).write.mode(mode).text(f"{out}/set-aside")
        back.append(requests_io.read_requests(spark, f"{out}/requests.{fmt}", fmt))
    return back[0].unionByName(back[1]).select(*ROUND_TRIP_COLUMNS)


def read_request_file(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Every line of a request file (``fmt`` is csv or json) as a typed request with its line number."""
    ensure_utc(spark)
    lines = requests_io.read_request_files(spark, path).withColumn("format", F.lit(fmt))
    typed = requests_io.typed_requests(requests_io.parse_request_lines(lines))
    return typed.select("format", "line_no", "readable", *ROUND_TRIP_COLUMNS[1:-2])


def split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines that cannot be read, with the reason."""
    lines = read_table(spark, data_dir, "request_lines")
    return requests_io.split_failures(lines)[1]


def read_decisions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide current requests, store them in the 17-field decision CSV and
    reload the typed decisions with their message lists."""
    ensure_utc(spark)
    path = fresh_dir(spark, "decisions-csv") + "/decisions.csv"
    reqs = load_current_requests(spark, data_dir, ["start_date"])
    raw = reqs.withColumns({f"raw_{c}": F.col(c) for c in POLICY_INPUTS if c != "bankruptcy"} |
                           {"raw_start_date": F.col("start_date")})
    decided = apply_loan_policy(raw, DEFAULT_AS_OF)
    # The file carries the request as given (numbers not defaulted), names trimmed.
    as_given = decided.withColumns({c: F.col(f"raw_{c}") for c in ["birth_date", "ssn", "zip_code", "credit_score",
                                                                   "yearly_income", "amount", "months",
                                                                   "loan_to_value", "start_date"]})
    write_decisions_csv(as_given, path)
    return read_csv_files(spark, path)


def stored_decisions(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Decision JSON files as typed rows, with trimmed names and the parts of the SSN.

    ``multiline`` reads pretty-printed files.
    """
    stored = read_json_files(spark, path, multiline)
    ssn = ssn_parts(F.col("ssn"))
    return stored.select(
        F.trim("first_name").alias("first_name"), F.trim("last_name").alias("last_name"), "birth_date",
        *[ssn[part].alias(f"ssn_{part}") for part in ("area", "group", "serial")], "zip_code", "credit_score",
        "yearly_income", "amount", "start_date", "months", "loan_to_value",
        F.col("bankruptcy.filed_on").alias("bankruptcy_filed_on"), F.col("spouse.yearly_income").alias("spouse_income"),
        "valid_data", "approved", "yearly_interest_rate", "monthly_repayment", "insurance_required", "insurance_rate",
        "messages", "fired_rules")


def read_decisions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide current requests, store them as JSON lines with their traces and reload them from the files alone."""
    path = fresh_dir(spark, "decisions-json") + "/decisions.json"
    requests = with_sent_fields(load_current_requests(spark, data_dir, ["start_date", "spouse"]))
    write_decisions_json(apply_loan_policy(requests, DEFAULT_AS_OF), path)
    return stored_decisions(spark, path)
