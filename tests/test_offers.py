"""Counter offers, repayment forecasts and covering requests against plain Python and the policy itself."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rulelake.operators.offers import counter_offers, forecast_repayments
from rulelake.operators.policy import LoanPolicy, apply_loan_policy
from rulelake.plans import loans, offers


def test_offers_are_approved_and_the_next_amount_is_not(spark, sf0001):
    requests = loans.load_current_requests(spark, sf0001)
    found = offers.counter_offer_run(spark, sf0001).cache()
    refused = loans.decided(spark, sf0001).where("not approved")
    assert found.count() == refused.count() and found.join(refused, "request_id", "left_anti").isEmpty()
    made = found.where("offered_amount is not null")
    assert made.count() > 20 and made.where("offered_amount >= requested_amount or offered_amount < 1").isEmpty()
    steps = found.select("request_id", "requested_amount", "offered_amount", "grade", "monthly_repayment", F.explode(F.array(
        F.col("offered_amount"), F.coalesce("offered_amount", F.lit(0)) + 1)).alias("tried")).where("tried is not null")
    tried = apply_loan_policy(requests.drop("amount").join(steps.withColumnsRenamed(
        {"grade": "offered_grade", "monthly_repayment": "offered_repayment"}), "request_id").withColumn("amount", F.col("tried")))
    wrong = tried.where((F.col("approved") != F.coalesce(F.col("tried") == F.col("offered_amount"), F.lit(False)))
                        & (F.col("tried") < F.greatest("requested_amount", F.lit(2))))
    assert wrong.isEmpty()
    assert tried.where("tried = offered_amount and (grade != offered_grade or monthly_repayment != offered_repayment)").isEmpty()


def test_offers_equal_a_search_over_all_amounts(spark):
    # Borrowers and identity numbers are made up for this test.
    rows = [(i, "Test", "123-45-6789", "12345", credit, income, amount, months, 0.6) for i, (credit, income, amount, months) in enumerate([
        (700, 900, 3000, 12), (700, 1, 3000, 12), (700, 0, 3000, 12), (100, 900, 3000, 12), (700, 900, 3000, 0),
        (700, -5, 50, -12), (700, 2000, 2500, 1), (700, 900, 1, 0), (300, 200_000, 2900, 1)])]
    requests = spark.createDataFrame(rows, "request_id long, last_name string, ssn string, zip_code string, credit_score int, "
                                           "yearly_income int, amount int, months int, loan_to_value double")
    policy = LoanPolicy(max_amount=2500, repayment_splits=(5000, 15_000, 25_000))
    every = requests.withColumnRenamed("amount", "most").select("*", F.explode(F.sequence(F.lit(1), "most")).alias("amount"))
    best = defaultdict(lambda: None)
    refused = {r.request_id for r in apply_loan_policy(requests, policy=policy).where("not approved").collect()}
    for row in apply_loan_policy(every, policy=policy).where("approved").orderBy("amount").collect():
        best[row.request_id] = row.amount
    found = {r.request_id: r.offered_amount for r in counter_offers(requests, policy=policy).collect()}
    assert found == {i: best[i] for i in refused} and sum(x is not None for x in found.values()) >= 3


def test_forecast_equals_instalments_one_by_one(spark):
    def repayment(amount, months, rate):
        return amount / months if rate == 0 else amount * rate / 12 / (1 - (1 + rate / 12) ** -months)

    terms = [("2024-01-31", 1000, 3, 0.06), ("2024-01-02", 500, 3, 0.06), ("2024-02-29", 700, 2, 0.05), ("2024-12-01", 90, 3, 0.0)]
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for start, amount, months, rate in terms:
        balance, month = amount, dt.date.fromisoformat(start).replace(day=1)
        for _ in range(months):
            month = (month + dt.timedelta(days=32)).replace(day=1)
            interest = balance * rate / 12
            principal = repayment(amount, months, rate) - interest
            want[month] = [a + b for a, b in zip(want[month], (1, balance, interest, principal))]
            balance -= principal
    rows = [(dt.datetime.fromisoformat(s), a, m, repayment(a, m, r), r) for s, a, m, r in terms]
    rows += [(dt.datetime(2024, 1, 1), 10, 0, float("inf"), 0.05), (None, 10, 5, 2.0, 0.05)]
    given = spark.createDataFrame(rows, "start_date timestamp, amount int, months int, monthly_repayment double, yearly_interest_rate double")
    found = {r.month: list(r)[1:] for r in forecast_repayments(given).collect()}
    assert found.keys() == want.keys()
    assert all(found[m] == pytest.approx(want[m]) for m in want)


def test_forecast_repays_every_approved_loan(spark, sf0001):
    lent = loans.decided(spark, sf0001, ["start_date"]).where("approved and months > 0 and start_date is not null")
    repaid = offers.repayment_forecast_run(spark, sf0001).agg(F.sum("principal")).first()[0]
    assert repaid == pytest.approx(lent.agg(F.sum("amount")).first()[0])
