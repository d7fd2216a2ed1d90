"""Known answers of the loan policy and its building blocks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rulelake.functions.features import monthly_repayment, ssn_parts, term_years, whole_years
from rulelake.operators.policy import (LoanPolicy, apply_loan_policy, decide_loans, rule_catalog_rows)
from rulelake.operators.small_loans import apply_scorecard

AS_OF = dt.date(2018, 4, 30)

# birth, credit, income, amount, months, valid, monthly repayment, grade, debt text, approved
KNOWN = [
    ("2008-01-08", 338, 372885, 84082, 5, True, 17048.33040179011, "D", "0.55", False),
    ("1976-09-01", 491, 77427, 1067564, 12, False, 0.0, None, None, False),
    ("1990-03-13", 735, 398408, 938482, 20, True, 49215.01844902912, "C", "1.48", False),
    ("2002-01-09", 409, 146240, 37022, 29, True, 1366.260776729312, "B", None, True),
    ("1901-08-06", 397, 24580, 384851, 30, True, 13759.851669513548, "E", "6.72", False),
    ("2005-11-18", 444, 381991, 233721, 26, True, 9556.075582302909, "D", None, False),
    ("1972-07-24", 451, 285214, 78413, 29, True, 2893.7552343383813, "C", None, True),
    ("2018-12-26", 437, 127861, 620000, 12, False, 0.0, None, None, False),
    ("1908-12-18", 347, 228724, 269551, 0, True, math.inf, "D", "∞", False),
    ("1977-02-27", 832, 165616, 41676, 18, True, 2417.4528415252357, "A", None, True),
    ("1979-07-25", 666, 710, 972414, 1, True, 976870.8974999817, "D", "16,510.49", False),
    ("1997-06-08", 657, 44708, 12444, 9, True, 1414.5459672014656, "B", "0.38", False),
    ("1909-08-01", 836, 148223, 50244, 12, True, 4312.7834040530915, "B", None, True),
    ("2018-08-22", 599, 53700, 1393490, 12, False, 0.0, None, None, False),
]


def _requests(spark):
    rows = [(i, "John", "Doe", dt.date.fromisoformat(b), "471-78-1234", "12345", c, inc, amt, m, 1.14, None)
            for i, (b, c, inc, amt, m, *_rest) in enumerate(KNOWN)]
    return spark.createDataFrame(rows, "request_id long, first_name string, last_name string, birth_date date, "
                                       "ssn string, zip_code string, credit_score int, yearly_income int, "
                                       "amount int, months int, loan_to_value double, bankruptcy_date date")


def test_known_decisions(spark):
    out = {r.request_id: r for r in decide_loans(_requests(spark), AS_OF).collect()}
    for i, (_, _, _, _, _, valid, repay, grade, debt, approved) in enumerate(KNOWN):
        r = out[i]
        assert r.valid_data is valid, i
        assert r.approved is approved, i
        assert r.grade == grade, i
        if math.isinf(repay):
            assert math.isinf(r.monthly_repayment)
        else:
            assert r.monthly_repayment == pytest.approx(repay, rel=1e-9), i
        debt_msgs = [m for m in r.messages if m.startswith("Too big Debt/Income ratio: ")]
        assert debt_msgs == ([f"Too big Debt/Income ratio: {debt}"] if debt else []), i
        if valid:
            assert r.yearly_interest_rate == pytest.approx(0.055)
        if approved:
            assert r.insurance_required and r.insurance_rate == pytest.approx(0.02)
        else:
            assert not r.insurance_required and r.insurance_rate == 0.0


def test_first_row_fires_fifteen_rules(spark):
    r = decide_loans(_requests(spark), AS_OF).where("request_id = 0").first()
    assert len(r.fired_rules) == 15
    assert "computation.rate 4" in r.fired_rules and "eligibility.grade 11" in r.fired_rules
    assert "computation.salary2score 8" in r.fired_rules and "eligibility.checkIncome" in r.fired_rules
    assert r.messages == [" The loan amount is under the maximum authorized", "Risky loan",
                          "Too big Debt/Income ratio: 0.55", "We are sorry. Your loan has not been approved"]


def test_invalid_messages_in_order(spark):
    rows = [(1, "A", "", dt.date(2030, 1, 1), "12-3", "1", 500, 1000, 2_000_000, 12, 1.0, None)]
    df = spark.createDataFrame(rows, "request_id long, first_name string, last_name string, birth_date date, "
                                     "ssn string, zip_code string, credit_score int, yearly_income int, amount int, "
                                     "months int, loan_to_value double, bankruptcy_date date")
    r = decide_loans(df, AS_OF).first()
    assert not r.valid_data and not r.approved and r.grade is None
    assert r.messages == ["The borrower's SSN should be formatted with 3-2-4 digits",
                          "The borrower's Zip Code should have 5 digits", "The borrower's age is not valid.",
                          "The loan cannot exceed 1000000"]
    assert len(r.fired_rules) == 7


def test_catalog_has_75_rules():
    rows = rule_catalog_rows(LoanPolicy())
    assert len(rows) == 75
    assert len({r for r, _, _ in rows}) == 75
    tasks = [t for _, _, t in rows]
    assert (tasks.count("validation"), tasks.count("computation"), tasks.count("eligibility"),
            tasks.count("insurance")) == (7, 39, 15, 14)
    names = dict((r, n) for r, n, _ in rows)
    assert names["computation.rate 23"] == "computation.rate_22"
    assert names["insurance.unvalidated action rule"] == "insurance.unvalidated_action_rule"


def test_ssn_parts(spark):
    cases = {"123121234": ("123", "12", "1234"), "123-121234": ("123", "12", "1234"),
             "456-8-9138": ("456", "8", "9138"), "1222": ("122", "2", ""), "123--456": ("123", "-4", "56")}
    df = spark.createDataFrame([(k,) for k in cases], "ssn string").select("ssn", ssn_parts(F.col("ssn")).alias("p"))
    for r in df.collect():
        assert (r.p.area, r.p.group, r.p.serial) == cases[r.ssn]


def test_whole_years_and_terms(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 27)), (dt.date(2000, 2, 29),
                                dt.date(2021, 2, 28)), (dt.date(2018, 12, 26), dt.date(2018, 4, 30))], "b date, e date")
    assert [r.a for r in df.select(whole_years(F.col("b"), F.col("e")).alias("a")).collect()] == [20, 21, -1]
    m = spark.createDataFrame([(0,), (5,), (61,), (164,)], "m int")
    assert [r.y for r in m.select(term_years(F.col("m")).alias("y")).collect()] == [0, 1, 6, 14]
    z = spark.createDataFrame([(1200, 12, 0.0), (1000, 0, 0.05)], "a int, m int, r double")
    got = [r.p for r in z.select(monthly_repayment(F.col("a"), F.col("m"), F.col("r")).alias("p")).collect()]
    assert got[0] == 100.0 and math.isinf(got[1])


def test_scorecard_examples(spark):
    df = spark.createDataFrame([(1, 816, 1, 1, 1, 0), (2, 802, 1, 1, 1, 1), (3, None, 1, None, 0, 0)],
                               "loan_id long, credit_score int, proof_of_income int, existing_customer int, "
                               "loan_secured int, guarantor int")
    got = {r.loan_id: r for r in apply_scorecard(df).collect()}
    assert got[1].fraud_risk == pytest.approx(0.93) and got[1].flags == 3
    assert got[2].fraud_risk == 1.0
    assert got[3].fraud_risk is None and got[3].flags == 1


def test_bankruptcy_scores(spark):
    rows = [(1, "Ann", "Lee", dt.date(1980, 1, 1), "123-45-6789", "12345", 700, 60000, 10000, 12, 1.0,
             dt.date(2017, 6, 1)),
            (2, "Ann", "Lee", dt.date(1980, 1, 1), "123-45-6789", "12345", 700, 60000, 10000, 12, 1.0, None)]
    df = spark.createDataFrame(rows, "request_id long, first_name string, last_name string, birth_date date, "
                                     "ssn string, zip_code string, credit_score int, yearly_income int, amount int, "
                                     "months int, loan_to_value double, bankruptcy_date date")
    got = {r.request_id: r for r in apply_loan_policy(df, AS_OF).collect()}
    assert got[1].score == 700 + 150 - 200 and "computation.bankruptcyScore 1" in got[1].fired_rules
    assert got[2].score == 700 + 20 + 150 and "computation.neverBankruptcy" in got[2].fired_rules
