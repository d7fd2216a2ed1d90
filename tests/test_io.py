"""Readers and writers: round trips and odd lines."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from rulelake.operators.policy import apply_loan_policy
from rulelake.sources import requests_io

AS_OF = dt.date(2018, 4, 30)


def _decided(spark):
    rows = [(1, "John", "Doe", dt.date(1979, 7, 25), "471-78-1234", "12345", 666, 710, 972414, 1, 1.2,
             dt.datetime(2017, 7, 31)),
            (2, "Ann", None, None, None, "1", None, None, 5, 0, None, None)]
    df = spark.createDataFrame(rows, "request_id long, first_name string, last_name string, birth_date date, "
                                     "ssn string, zip_code string, credit_score int, yearly_income int, amount int, "
                                     "months int, loan_to_value double, start_date timestamp")
    return apply_loan_policy(df, AS_OF)


def test_request_lines_readable_and_not(spark):
    # Made-up request lines for the test, including deliberately broken ones.
    lines = [
        ("a.csv", 1, "Ann, Lee, 1980-01-01T08:00:00Z, 123-45-6789, 12345, 700, 50000, 10000, "
                     "2024-02-01T00:00:00Z, 12, 1.2"),
        ("a.csv", 2, "Ann, Lee, 1980-01-01T08:00:00Z, 123-45-6789, 12345, n/a, 50000, 10000, "
                     "2024-02-01T00:00:00Z, 12, 1.2"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "Ann, Lee, 1980-01-01T08:00:00Z, 123-45-6789, 1234"),
        ("b.json", 1, '{"request":{"borrower":{"firstName":"Bo","lastName":"Ng","yearlyIncome":1,'
                      '"zipCode":"12345","creditScore":600,"spouse":null,"ssn":{"areaNumber":"123",'
                      '"groupCode":"45","serialNumber":"6789"}},"loan":{"numberOfMonthlyPayments":12,'
                      '"startDate":1706745600000,"amount":100,"loanToValue":1.0}}}'),
        ("b.json", 2, '{"request":{"borrower":{"firstName":"Bo"'),
        ("c.txt", 1, "anything"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    good, bad = requests_io.split_failures(df)
    assert sorted((r.file_name, r.line_no) for r in good.collect()) == [("a.csv", 1), ("b.json", 1)]
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4),
                                                                       ("b.json", 2)]
    j = good.where("file_name = 'b.json'").first()
    assert j.ssn == "123-45-6789" and j.months == 12 and j.birth_date is None
    assert [r.file_name for r in requests_io.rejected_files(df).collect()] == ["c.txt"]


def test_read_request_files(spark, tmp_path):
    f = tmp_path / "r.csv"
    f.write_bytes(b"line one\r\nline two\r\n")
    got = requests_io.read_request_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(1, "line one"), (2, "line two")]
    assert got[0].file_name.endswith("r.csv")
