"""Report texts and category codes of made-up rows."""

import datetime as dt

import pytest

from rulelake.operators import enrich
from rulelake.operators.reports import render_reports

SCHEMA = ("first_name string, last_name string, birth_date date, ssn string, zip_code string, yearly_income int, credit_score int, "
          "bankruptcy struct<filed_on:date,chapter:int,reason:string>, amount int, months int, start_date timestamp, "
          "loan_to_value double, valid_data boolean, approved boolean, yearly_interest_rate double, monthly_repayment double, "
          "insurance_required boolean, insurance_rate double, messages array<string>")


def test_sections_without_content_are_left_out(spark):
    start = dt.datetime(2024, 2, 1)
    rows = [("Ann", "Lee", dt.date(1980, 12, 31), "123-45-6789", "12345", 50_000, 700, (dt.date(2020, 1, 5), 7, "illness"), 12_500, 36,
             start, 1.075, True, True, 0.055, 1234.5, True, 0.02, [" Fine", "Approved"]),
            ("Bo", None, None, None, None, 0, 0, None, 0, 0, start, 0.0, False, False, 0.0, 0.0, False, 0.0, [])]
    first, second = render_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert first.borrower_text.split("\n   - ") == [
        "Borrower Ann Lee, born Dec 31, 1980, SSN 123456789", "Zip code 12345", "Yearly income 50,000", "Credit score 700",
        "Bankruptcy on Jan 5, 2020 for illness, chapter 7"]
    assert first.loan_text == "Loan of 12,500 over 36 monthly payments, starting Feb 1, 2024, loan to value 107.5%"
    assert first.report_text.split("\n   - ") == [
        "Valid data: yes. Approved: yes", "Yearly interest rate 0.055", "Monthly repayment 1,234.50", "Insurance rate 2%",
        "Messages: Fine; Approved"]
    assert second.borrower_text == "Borrower Bo unknown, born unknown, SSN unknown"
    assert second.report_text == "Valid data: no. Approved: no"


def test_missing_template_reads_as_its_key(spark):
    rows = [("A", "B", None, None, None, 0, 0, None, 0, 0, None, 0.0, True, True, 0.0, 0.0, False, 0.0, [])]
    got = render_reports(spark.createDataFrame(rows, SCHEMA), {"report": "%s/%s"}).first()
    assert (got.borrower_text, got.loan_text, got.report_text) == ("borrower", "loan", "yes/yes")


@pytest.mark.parametrize("map_labels", [0, 2_000])
def test_category_codes(spark, monkeypatch, map_labels):
    monkeypatch.setattr(enrich, "MAP_LABELS", map_labels)
    rows = [(1, " Own", "b"), (2, "rent", None), (3, "OWN ", "a"), (4, None, "b"), (5, "free", "B")]
    got = enrich.encode_categories(spark.createDataFrame(rows, "id int, housing string, job string"), ["housing", "job"])
    assert sorted((r.id, r.housing_code, r.job_code) for r in got.collect()) == [
        (1, 1, 1), (2, 2, None), (3, 1, 0), (4, None, 1), (5, 0, 1)]
