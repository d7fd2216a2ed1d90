"""What-if runs of the loan policy: other limits, and requests recorded in events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulelake.operators.events import event_time
from rulelake.operators.policy import LoanPolicy, apply_loan_policy

RECORDED_INPUT = """borrower struct<firstName string, lastName string, SSN string, birth long, yearlyIncome int,
    zipCode string, creditScore int, latestBankruptcy struct<date long, chapter int, reason string>>,
    loan struct<numberOfMonthlyPayments int, startDate long, amount int, loanToValue double>, unreadable string"""
RECORDED_OUTPUT = "report struct<validData boolean, approved boolean>"


def simulate_limits(decided: DataFrame, debt_limits: Sequence[int], credit_limits: Sequence[int],
                    policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """Approvals under every pair of a debt limit (percent of the income) and a smallest credit score.

    ``decided`` was decided with ``policy``, whose own approvals are the
    baseline. Both limits only take part in the approval, so each request is
    decided once: it is reduced to the limits that it passes, and requests
    that pass the same ones are counted together.
    """
    def passed(limits: Sequence[int], fails) -> Column:
        return F.filter(F.array(*map(F.lit, limits)), lambda limit: ~F.coalesce(fails(limit), F.lit(False)))

    cells = decided.groupBy(
        passed(debt_limits, lambda pct: F.col("yearly_repayment") > pct / 100 * F.col("yearly_income")).alias("debt"),
        passed(credit_limits, lambda least: F.col("credit_score") < least).alias("credit"),
        F.coalesce(F.col("valid_data") & F.col("grade").isin(*policy.approved_grades), F.lit(False)).alias("graded"),
        F.col("approved").alias("before"),
    ).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    grid = F.array(*[F.struct(F.lit(d).alias("debt_limit_pct"), F.lit(c).alias("min_credit"))
                     for d in debt_limits for c in credit_limits])
    now = F.col("graded") & F.array_contains("debt", F.col("debt_limit_pct")) & F.array_contains(
        "credit", F.col("min_credit"))

    def total(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0))

    counted = cells.select("*", F.explode(grid).alias("pair")).select("*", "pair.*").groupBy("debt_limit_pct", "min_credit").agg(
        F.sum("n").alias("decisions"), total(now).alias("approved"), total(now, "amount").alias("approved_amount"),
        total(now & ~F.col("before")).alias("gained"), total(~now & F.col("before")).alias("lost"))
    pairs = decided.sparkSession.range(1).select(F.explode(grid).alias("pair")).select("pair.*")
    return pairs.join(counted, ["debt_limit_pct", "min_credit"], "left").fillna(0)


def replay_decisions(events: DataFrame, policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """Decide the inputs recorded in ``events`` again, as on the day of the event, and compare the outcomes.

    ``outcome`` is ``unreadable`` (the inputs or the time cannot be read),
    ``unrecorded`` (the event has no outcome), ``same`` or ``changed``.
    """
    given = F.from_json("input_parameters", RECORDED_INPUT, {"columnNameOfCorruptRecord": "unreadable"})
    report = F.from_json("output_parameters", RECORDED_OUTPUT)["report"]
    read = events.select("id", F.col("source.id").alias("ruleset_path"), F.to_date(event_time(F.col("timestamp"))).alias("as_of"),
                         given.alias("given"), report["validData"].alias("recorded_valid"),
                         report["approved"].alias("recorded_approved"))
    borrower, loan = F.col("given.borrower"), F.col("given.loan")
    bankruptcy = borrower["latestBankruptcy"]
    requests = read.select(
        "id", "ruleset_path", "recorded_valid", "recorded_approved", "as_of",
        F.coalesce(F.col("given.unreadable").isNull() & borrower.isNotNull() & loan.isNotNull() & F.col("as_of").isNotNull(),
                   F.lit(False)).alias("readable"),
        borrower["firstName"].alias("first_name"), borrower["lastName"].alias("last_name"), borrower["SSN"].alias("ssn"),
        F.to_date(F.timestamp_millis(borrower["birth"])).alias("birth_date"), borrower["zipCode"].alias("zip_code"),
        borrower["creditScore"].alias("credit_score"), borrower["yearlyIncome"].alias("yearly_income"),
        loan["amount"].alias("amount"), loan["numberOfMonthlyPayments"].alias("months"),
        loan["loanToValue"].alias("loan_to_value"),
        F.when(bankruptcy.isNotNull(), F.struct(F.to_date(F.timestamp_millis(bankruptcy["date"])).alias("filed_on")))
        .alias("bankruptcy"))
    decided = apply_loan_policy(requests, F.col("as_of"), policy)
    same = (F.col("recorded_valid") == F.col("valid_data")) & (F.col("recorded_approved") == F.col("approved"))
    outcome = (F.when(~F.col("readable"), "unreadable")
               .when(F.col("recorded_valid").isNull() | F.col("recorded_approved").isNull(), "unrecorded")
               .when(same, "same").otherwise("changed"))
    return decided.select("id", "ruleset_path", "recorded_valid", "recorded_approved", *[
        F.when(F.col("readable"), F.col(c)).alias(f"replayed_{name}")
        for c, name in (("valid_data", "valid"), ("approved", "approved"), ("grade", "grade"))], outcome.alias("outcome"))
