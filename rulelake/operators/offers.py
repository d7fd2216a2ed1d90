"""What the loan policy could still lend, and what approved loans will bring in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulelake.functions.features import monthly_repayment
from rulelake.operators.policy import DEFAULT_AS_OF, LoanPolicy, apply_loan_policy


def _approved_at(amount: Column, policy: LoanPolicy) -> Column:
    """Whether a request that is valid and passes the credit limit is approved for ``amount``."""
    repayment = monthly_repayment(amount, F.col("months"), F.col("yearly_interest_rate")) * 12.0
    band = sum((F.when(repayment >= split, 1).otherwise(0) for split in policy.repayment_splits), F.lit(0))
    column = sum((F.when(F.col("score") < split, 1).otherwise(0) for split in policy.score_splits), F.lit(0))
    grade = F.array(*map(F.lit, policy.grade_grid))[band * (len(policy.score_splits) + 1) + column]
    return (grade.isin(*policy.approved_grades) & (amount <= policy.max_amount)
            & ~(repayment > policy.max_debt_ratio * F.col("yearly_income")))


def counter_offers(requests: DataFrame, as_of: dt.date = DEFAULT_AS_OF, policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """The largest whole amount below the requested one that the policy approves, for every refused request.

    Returns request_id, requested_amount, offered_amount, and the grade and
    monthly_repayment at that amount; the last three are null where no amount
    of at least 1 is approved.

    Of all the policy reads, only the repayment depends on the amount, in
    proportion to it. So each request is decided for an amount of 1, and the
    approval can only change next to the amounts at which the repayment
    reaches one of the policy's limits. Those few are tried, and the offer is
    decided by the policy itself.
    """
    inputs = [c for c in requests.columns if c != "requested_amount"]
    refused = (apply_loan_policy(requests.withColumn("requested_amount", F.col("amount")), as_of, policy)
               .where(~F.col("approved")).select(*inputs, "requested_amount"))
    smallest = apply_loan_policy(refused.withColumn("amount", F.lit(1)), as_of, policy)
    limits = [F.lit(float(split)) for split in policy.repayment_splits] + [policy.max_debt_ratio * F.col("yearly_income")]
    reached = [F.floor(F.try_divide(limit, F.col("yearly_repayment"))) for limit in limits]
    # Rounding moves a limit by less than 1.
    tried = F.array(F.col("requested_amount") - 1, F.lit(policy.max_amount), *[at + step for at in reached for step in (-1, 0, 1)])
    offer = F.array_max(F.filter(tried, lambda amount: (amount >= 1) & (amount < F.col("requested_amount"))
                                 & _approved_at(amount, policy)))
    possible = F.col("valid_data") & ~F.col("credit_rejected")
    offered = smallest.withColumn("offered_amount", F.when(possible, offer).cast("int"))
    decided = apply_loan_policy(offered.select(*inputs, "requested_amount", "offered_amount")
                                .withColumn("amount", F.coalesce("offered_amount", F.lit(0))), as_of, policy)
    return decided.select("request_id", "requested_amount", "offered_amount", *[
        F.when(F.col("offered_amount").isNotNull(), F.col(c)).alias(c) for c in ("grade", "monthly_repayment")])


def forecast_repayments(loans: DataFrame) -> DataFrame:
    """Instalments due in each calendar month: month, loans, balance, interest and principal.

    ``loans`` has start_date, months, amount, monthly_repayment and
    yearly_interest_rate. The first instalment is due in the month after the
    start. ``balance`` is what these loans owe before it. Loans without
    positive months or without a start have no instalments.

    Loans that share their first month, term and rate are repaid in the same
    proportions, so they are added up before their months are listed: the rows
    to list depend on the number of terms and rates, not of loans.
    """
    alike = (loans.where((F.col("months") > 0) & F.col("start_date").isNotNull())
             .groupBy(F.trunc("start_date", "month").alias("start"), "months", (F.col("yearly_interest_rate") / 12).alias("rate"))
             .agg(F.count("*").alias("loans"), F.sum("monthly_repayment").alias("repayment")))
    due = alike.select("*", F.explode(F.sequence(F.lit(1), F.col("months"))).alias("k"))
    left = F.col("months") - F.col("k") + 1
    # The balance is the present value of the instalments that are left.
    worth = F.when(F.col("rate") == 0, left.cast("double")).otherwise((1 - F.pow(1 + F.col("rate"), -left)) / F.col("rate"))
    due = due.withColumn("balance", F.col("repayment") * worth).withColumn("interest", F.col("balance") * F.col("rate"))
    return due.groupBy(F.add_months("start", F.col("k")).alias("month")).agg(
        F.sum("loans").alias("loans"), F.sum("balance").alias("balance"), F.sum("interest").alias("interest"),
        F.sum(F.col("repayment") - F.col("interest")).alias("principal"))
