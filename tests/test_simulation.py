"""What-if runs of the policy, stored decisions and recommendations."""

import json

from pyspark.sql import functions as F

from rulelake.operators.policy import LoanPolicy
from rulelake.operators.simulation import replay_decisions, simulate_limits
from rulelake.plans import loans, models, runs


def test_simulated_limits_equal_policies_with_those_limits(spark, sf0001):
    found = {(r.debt_limit_pct, r.min_credit): r for r in
             simulate_limits(loans.decided(spark, sf0001), [25, 35], [200, 600]).collect()}
    before = loans.decided(spark, sf0001).where("approved").select("request_id", "amount")
    for (debt, credit), row in found.items():
        policy = LoanPolicy(max_debt_ratio=debt / 100, min_credit_score=credit)
        now = loans.decided(spark, sf0001, policy=policy).where("approved").select("request_id", "amount")
        assert (row.approved, row.approved_amount) == now.agg(F.count("*"), F.sum("amount")).first()
        assert row.gained == now.join(before, "request_id", "left_anti").count()
        assert row.lost == before.join(now, "request_id", "left_anti").count()


def test_simulation_without_requests_still_lists_every_pair(spark, sf0001):
    rows = simulate_limits(loans.decided(spark, sf0001).where("request_id is null"), [35], [200, 600]).collect()
    assert sorted(map(tuple, rows)) == [(35, 200, 0, 0, 0, 0, 0), (35, 600, 0, 0, 0, 0, 0)]


def test_replay_names_the_outcome(spark):
    # Borrower and identity number are made up for this test.
    borrower = {"firstName": "Ada", "lastName": "Test", "SSN": "123-45-6789", "birth": 0, "yearlyIncome": 100_000,
                "zipCode": "12345", "creditScore": 700, "latestBankruptcy": None}
    loan = {"numberOfMonthlyPayments": 120, "startDate": 1_704_067_200_000, "amount": 50_000, "loanToValue": 0.6}
    inputs = json.dumps({"borrower": borrower, "loan": loan})
    unborn = json.dumps({"borrower": borrower | {"birth": 1_704_067_200_000}, "loan": loan})

    def report(approved):
        return json.dumps({"report": {"validData": True, "approved": approved}})

    noon = "2024-01-05T12:00:00.000Z"
    events = spark.createDataFrame([
        ("same", noon, ("ruleset", "/d/r"), inputs, report(True)), ("changed", noon, None, inputs, report(False)),
        ("unrecorded", noon, None, inputs, None), ("cut", noon, None, inputs[:-9], report(True)),
        ("untimed", "soon", None, inputs, report(True)),
        # Born on 1 January in UTC, while the event's own date is still 31 December in UTC.
        ("too early", "2024-01-01T01:00:00.000+02:00", None, unborn, report(True)),
    ], "id string, timestamp string, source struct<type string, id string>, input_parameters string, output_parameters string")
    found = {r.id: r for r in replay_decisions(events).collect()}
    assert {k: r.outcome for k, r in found.items()} == {
        "same": "same", "changed": "changed", "unrecorded": "unrecorded", "cut": "unreadable", "untimed": "unreadable",
        "too early": "changed"}
    assert found["same"].ruleset_path == "/d/r" and found["cut"].replayed_valid is None
    assert found["too early"].replayed_valid is False


def test_stored_decisions_equal_the_decisions_also_pretty_printed(spark, sf0001, tmp_path):
    stored = runs.read_decisions_json(spark, sf0001)
    report = ["valid_data", "approved", "yearly_interest_rate", "monthly_repayment", "insurance_required",
              "insurance_rate", "messages", "fired_rules"]
    decided = loans.decide_loans(spark, sf0001).select(*report)
    assert stored.select(*report).exceptAll(decided).isEmpty() and stored.count() == decided.count()
    given = loans.load_current_requests(spark, sf0001, ["start_date"]).select("credit_score", "zip_code", "birth_date", "start_date")
    assert stored.select(*given.columns).exceptAll(given).isEmpty()
    lines = [line for path in stored.inputFiles() for line in spark.read.text(path).limit(3).toPandas()["value"]]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    (tmp_path / "pretty").mkdir()
    for at, line in enumerate(lines):
        (tmp_path / "pretty" / f"{at}.json").write_text(json.dumps(json.loads(line), indent=2))
    one = runs.stored_decisions(spark, str(tmp_path / "lines.json"))
    many = runs.stored_decisions(spark, str(tmp_path / "pretty"), multiline=True)
    assert one.count() == len(lines) and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_recommendations_are_eligible_and_ranked(spark, sf0001):
    ranked = models.product_recommendation_run(spark, sf0001).toPandas()
    offers = spark.read.parquet(f"{sf0001}/product_offers.parquet").groupBy("client_id").agg(
        F.max("client_age").alias("age"), F.max("client_income").alias("income"))
    products = spark.read.parquet(f"{sf0001}/offer_products.parquet")
    eligible = offers.join(products, (F.col("age") >= F.col("min_age")) & (F.col("income") >= F.col("min_income")))
    assert set(zip(ranked.client_id, ranked.product_id)) == {
        (r.client_id, r.product_id) for r in eligible.select("client_id", "product_id").collect()}
    order = ranked.sort_values(["client_id", "propensity_score", "product_id"], ascending=[True, False, True])
    assert (order.groupby("client_id").cumcount() + 1 == order["rank"]).all()
