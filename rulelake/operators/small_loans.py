"""The small-loan policy and the small-loan scoring jobs.

Small loans carry their own rate, so the policy is the amount, credit and
debt rules of the loan policy applied to ``credit_score, income, amount,
duration, rate`` rows, written with the same rule framework.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulelake.functions.features import monthly_repayment, ratio_text, safe_ratio, term_years
from rulelake.functions.rules import Rule, Task, apply_flow
from rulelake.operators.policy import MSG_AMOUNT_TOO_HIGH, MSG_DEBT

SMALL_LOAN_INPUTS = ("credit_score", "income", "amount", "duration", "rate")
MSG_MISSING = "Some loan data is missing"
MSG_LOW_CREDIT = "The credit score is too low"
MSG_APPROVED = "The loan is approved"
MSG_REFUSED = "The loan is not approved"


def collapse_repeats(df: DataFrame, key: str = "loan_id") -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    A hash aggregation on the key: repeats are merged map-side before the
    shuffle, so only one row per key and partition moves.
    """
    return df.dropDuplicates([key])


def small_loan_repayment(df: DataFrame) -> DataFrame:
    """Adds ``years``, ``monthly`` and ``yearly`` (null when an input is null)."""
    monthly = monthly_repayment(F.col("amount"), F.col("duration"), F.col("rate"))
    return df.withColumns({
        "years": term_years(F.col("duration")),
        "monthly": monthly,
        "yearly": monthly * F.lit(12.0),
    })


def small_loan_tasks(max_amount: int = 1_000_000, min_credit: int = 200, max_debt_ratio: float = 0.35) -> list[Task]:
    missing = F.lit(False)
    for c in SMALL_LOAN_INPUTS:
        missing = missing | F.col(c).isNull()
    ratio = safe_ratio(F.col("yearly_repayment"), F.col("income"))
    return [
        Task("validation", [
            Rule("validation.checkInputs", missing, then={"rejected": True}, message=F.lit(MSG_MISSING)),
            Rule("validation.checkAmount", F.col("amount") > F.lit(max_amount), then={"rejected": True},
                 message=F.lit(MSG_AMOUNT_TOO_HIGH)),
        ]),
        Task("eligibility", [
            Rule("eligibility.checkCreditScore", F.col("credit_score") < F.lit(min_credit),
                 then={"rejected": True}, message=F.lit(MSG_LOW_CREDIT)),
            Rule("eligibility.checkIncome", F.col("yearly_repayment") > F.lit(max_debt_ratio) * F.col("income"),
                 then={"rejected": True}, message=F.concat(F.lit(MSG_DEBT), ratio_text(ratio))),
            Rule("eligibility.approval", ~F.col("rejected"), then={"approved": True}),
        ]),
    ]


def decide_small_loans(df: DataFrame) -> DataFrame:
    """Approval, yearly repayment, messages and fired rules for each small loan.

    A loan is approved unless its amount is above 1,000,000, its credit score
    below 200, its yearly repayment above 35% of income, or an input is
    missing.  One message per failed rule.
    """
    base = df.withColumns({
        "yearly_repayment": monthly_repayment(F.col("amount"), F.col("duration"), F.col("rate")) * F.lit(12.0),
        "rejected": F.lit(False),
        "approved": F.lit(False),
    })
    out = apply_flow(base, small_loan_tasks(), messages_col="messages", fired_col="fired_rules", tasks_col=None)
    return out.withColumn("rules_fired", F.size("fired_rules"))


def small_loan_json(decided: DataFrame, inputs: list[str] | None = None) -> Column:
    """``{"input": ..., "output": ...}`` JSON text of each small-loan decision."""
    inputs = inputs or ["name", *SMALL_LOAN_INPUTS]
    return F.to_json(F.struct(
        F.struct(*[F.col(c) for c in inputs if c in decided.columns]).alias("input"),
        F.struct("approved", "yearly_repayment", "messages", "rules_fired").alias("output")),
        {"ignoreNullFields": "false"})


def affordability_ratios(df: DataFrame) -> DataFrame:
    """``amount_on_income`` and ``repayment_on_income``; null when income is 0
    or null, or when a needed input is null."""
    income = F.col("income").cast("double")
    usable = income.isNotNull() & (income != 0)
    yearly = monthly_repayment(F.col("amount"), F.col("duration"), F.col("rate")) * F.lit(12.0)
    return df.withColumns({
        "amount_on_income": F.when(usable, F.col("amount").cast("double") / income),
        "repayment_on_income": F.when(usable, yearly / income),
    })


def apply_scorecard(df: DataFrame, score_col: str = "credit_score",
                    flags: tuple[str, ...] = ("proof_of_income", "existing_customer", "loan_secured", "guarantor"),
                    score_weight: float = 1.0, flag_weight: float = 100.0, scale: float = 1200.0,
                    cap: float = 1.0) -> DataFrame:
    """Capped weighted sum: ``min(cap, (w * score + flag_weight * flags) / scale)``.

    A flag counts when it equals 1 (null counts 0); a null score gives a null
    result.
    """
    count = F.lit(0)
    for f in flags:
        count = count + F.when(F.col(f) == 1, 1).otherwise(0)
    raw = (F.lit(score_weight) * F.col(score_col) + F.lit(flag_weight) * count) / F.lit(scale)
    risk = F.when(F.col(score_col).isNotNull(), F.least(raw, F.lit(cap)))
    return df.withColumns({"flags": count.cast("int"), "fraud_risk": risk})
