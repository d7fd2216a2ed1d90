"""Request files: written and read back, and numbered alike however they are cut."""

import datetime as dt
import json
from pathlib import Path

import pytest

from rulelake.plans import models, runs
from rulelake.plans.loans import load_current_requests
from rulelake.sources import requests_io

SCHEMA = ("first_name string, last_name string, birth_date date, ssn string, zip_code string, credit_score int, "
          "yearly_income int, amount int, start_date timestamp, months int, loan_to_value double, "
          "bankruptcy struct<filed_on:date,chapter:int,reason:string>, "
          "spouse struct<first_name:string,last_name:string,ssn:string,yearly_income:int,credit_score:int>")
START = dt.datetime(2024, 2, 1)


@pytest.fixture
def requests(spark):
    # Made-up borrowers with odd spellings, missing values and text that CSV cannot hold.
    return spark.createDataFrame([
        (" Ann ", "Lee", dt.date(1980, 1, 2), "123-45-6789", "12345 ", 700, 50_000, 9_000, START, 12, 1.25,
         (dt.date(2020, 6, 1), 7, "a, b"), ("Bo", "Lee", "1", 40_000, 650)),
        ("", None, None, None, "", None, None, 5, START, 0, None, None, None),
        ("Ann, B", "Lee", dt.date(1880, 1, 2), " 12", "1", 1, 2, 3, START, 4, 1e-7, None, None),
        ("Ann", "Lee\nRoy", dt.date(1980, 1, 2), "1\r2", "1", 1, 2, 3, START, 4, 0.1, None, None)], SCHEMA)


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


COLUMNS = ["first_name", "last_name", "birth_date", "ssn_area", "ssn_group", "ssn_serial", "zip_code", "credit_score", "amount",
           "start_date", "loan_to_value", "bankruptcy_filed_on", "spouse_income"]


def test_json_keeps_everything(spark, requests, tmp_path):
    assert requests_io.write_requests(requests, str(tmp_path / "r"), "json").count() == 0
    got = _rows(requests_io.read_requests(spark, str(tmp_path / "r"), "json"), COLUMNS)
    assert got == sorted([
        ("Ann", "Lee", dt.date(1980, 1, 2), "123", "45", "6789", "12345 ", 700, 9_000, START, 1.25, dt.date(2020, 6, 1), 40_000),
        ("", None, None, None, None, None, "", None, 5, START, None, None, None),
        ("Ann, B", "Lee", dt.date(1880, 1, 2), " 12", "", "", "1", 1, 3, START, 1e-7, None, None),
        ("Ann", "Lee\nRoy", dt.date(1980, 1, 2), "1\r2", "", "", "1", 1, 3, START, 0.1, None, None)], key=str)


def test_csv_sets_aside_what_it_cannot_hold(spark, requests, tmp_path):
    unfit = requests_io.write_requests(requests, str(tmp_path / "r"), "csv")
    assert sorted(r.first_name for r in unfit.collect()) == ["Ann", "Ann, B"]
    assert _rows(requests_io.read_requests(spark, str(tmp_path / "r"), "csv"), COLUMNS) == sorted([
        ("Ann", "Lee", dt.date(1980, 1, 2), "123", "45", "6789", "12345 ", 700, 9_000, START, 1.25, None, None),
        (None, None, None, None, None, None, None, None, 5, START, None, None, None)], key=str)


@pytest.mark.parametrize("count, per_file, files", [(0, 10, 1), (9, 10, 1), (25, 10, 2), (40, 10, 4)])
def test_number_of_files(spark, requests, tmp_path, count, per_file, files):
    many = requests.limit(1).crossJoin(spark.range(count).select())
    for fmt in ("csv", "json"):
        requests_io.write_requests(many, str(tmp_path / fmt), fmt, per_file)
        assert len(list((tmp_path / fmt).glob("part-*"))) == files
        assert requests_io.read_requests(spark, str(tmp_path / fmt), fmt).count() == count


def test_old_output_is_replaced_only_on_request(spark, requests, tmp_path):
    for mode in ("errorifexists", "overwrite"):
        requests_io.write_requests(requests, str(tmp_path / "r"), "json", mode=mode)
    assert spark.read.text(str(tmp_path / "r")).count() == 4
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        requests_io.write_requests(requests, str(tmp_path / "r"), "json")


def test_round_trip_of_the_tables(spark, sf0001):
    got = runs.write_requests_round_trip(spark, sf0001)
    current = load_current_requests(spark, sf0001, ["start_date", "spouse"]).collect()
    for fmt in ("csv", "json"):
        rows = got.where(got["format"] == fmt).collect()
        assert len(rows) == len(current)
        for name in ("credit_score", "amount", "start_date", "months", "loan_to_value", "birth_date"):
            assert sorted(map(str, (r[name] for r in rows))) == sorted(map(str, (r[name] for r in current)))


@pytest.mark.parametrize("block", [1, 3, 7, 20, 1000])
def test_lines_have_the_same_numbers_in_any_cut(spark, tmp_path, block):
    text = b"one\ntwo\r\n\r\n\rfour and more\r\rx\n" + "é日\n".encode() + b"\n\n" + b"long " * 30 + b"\nlast"
    (tmp_path / "a.csv").write_bytes(text)
    (tmp_path / "b.csv").write_bytes(b"only\n")
    want = text.decode().replace("\r\n", "\n").replace("\r", "\n").split("\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        numbered = requests_io.read_request_files(spark, str(tmp_path))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = numbered.collect()
    assert [r.line for r in sorted(got, key=lambda r: r.line_no) if r.file_name.endswith("a.csv")] == want
    assert sorted(r.line_no for r in got if r.file_name.endswith("a.csv")) == list(range(1, len(want) + 1))
    assert [(r.line_no, r.line) for r in got if r.file_name.endswith("b.csv")] == [(1, "only")]


def test_bad_lines_keep_their_number(spark, tmp_path):
    # Made-up request lines, one of them deliberately broken.
    good = "Ann, , 1980-01-01T08:00:00Z, 123-45-6789, 12345, 700, 50000, 10000, 2024-02-01T00:00:00Z, 12, 1.2"
    (tmp_path / "r.csv").write_text(f"{good}\n\n{good.replace('700', 'n/a')}\n{good}\n")
    got = runs.read_request_file(spark, str(tmp_path), "csv").orderBy("line_no").collect()
    assert [(r.line_no, r.readable, r.first_name, r.last_name, r.ssn_serial, r.amount) for r in got] == [
        (1, True, "Ann", None, "6789", 10_000), (2, False, None, None, None, None), (3, False, None, None, None, None),
        (4, True, "Ann", None, "6789", 10_000)]


def test_run_report_counts_once_observed(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    got = runs.loan_decision_run(spark, sf0001, out)
    count = got.count()
    again = runs.loan_decision_run(spark, sf0001, out, mode="overwrite")
    assert again.count() == count
    report = json.loads(next(Path(out, "report").glob("part-*")).read_text())
    assert report["decisions"] == report["total"] == count
    assert report["approved"] == again.where("approved").count()
    assert report["unreadable_lines"] == runs.split_failures(spark, sf0001).count()


def test_models_train_after_a_run(spark, sf0001):
    """The live counts of a run leave nothing behind that Spark ML cannot serialise."""
    runs.loan_decision_run(spark, sf0001)
    assert models.credit_risk_model(spark, sf0001).count() > 0
