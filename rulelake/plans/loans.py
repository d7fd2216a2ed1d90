"""Loan decision jobs over the ``applications`` table of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  They all start
from the current request set (latest copy per request id) and the loan
policy; only the columns a job needs are read from Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulelake.functions.features import ratio_text, safe_ratio
from rulelake.functions.rules import apply_flow
from rulelake.operators import kpis
from rulelake.operators.intake import current_requests
from rulelake.operators.policy import (DECISION_COLUMNS, DEFAULT_AS_OF, GRADE_MESSAGES, MSG_APPROVED, MSG_DEBT,
                                       MSG_REFUSED, VALIDATION_CHECKS, LoanPolicy, _init_columns, apply_loan_policy,
                                       check_columns, loan_inputs, validation_task)
from rulelake.session import ensure_utc
from rulelake.sources.tables import read_table

# Request columns the loan policy reads.
POLICY_INPUTS = ["first_name", "last_name", "birth_date", "ssn", "zip_code", "credit_score", "yearly_income",
                 "amount", "months", "loan_to_value", "bankruptcy"]


def load_current_requests(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Current requests with the policy inputs and any ``extra`` columns."""
    ensure_utc(spark)
    apps = read_table(spark, data_dir, "applications")
    return current_requests(apps, columns=POLICY_INPUTS + list(extra or []))


def decided(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
            as_of: dt.date = DEFAULT_AS_OF, policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """Current requests with the full policy result (see ``apply_loan_policy``)."""
    return apply_loan_policy(load_current_requests(spark, data_dir, extra), as_of, policy)


def decide_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one decision per current request."""
    return decided(spark, data_dir).select("request_id", *DECISION_COLUMNS)


def validate_requests(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every failed validation check and its message, per current request."""
    requests = load_current_requests(spark, data_dir)
    return validation_result(requests, as_of)


def validation_result(requests: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """``request_id, valid, failed, messages`` from the validation task alone."""
    checks = check_columns(policy)
    df = _init_columns(loan_inputs(requests, as_of))
    df = df.withColumns({f"{c}_ok": checks[c] for c in VALIDATION_CHECKS})
    df = apply_flow(df, [validation_task(policy)], messages_col="messages", fired_col=None, tasks_col=None)
    failed = F.array_compact(F.array(*[F.when(~F.col(f"{c}_ok"), F.lit(c)) for c in VALIDATION_CHECKS]))
    return df.select("request_id", F.col("valid_data").alias("valid"), failed.alias("failed"), "messages")


def price_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-table row, yearly rate and repayments of valid requests."""
    return (decided(spark, data_dir).where(F.col("valid_data"))
            .select("request_id", "rate_row", "yearly_interest_rate", "monthly_repayment", "yearly_repayment"))


def score_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band and corporate score of valid borrowers."""
    return decided(spark, data_dir).where(F.col("valid_data")).select("request_id", "income_band", "score")


def grade_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-grid row, grade and risk message of valid loans."""
    messages = F.create_map(*[x for g, m in GRADE_MESSAGES.items() for x in (F.lit(g), F.lit(m))])
    return (decided(spark, data_dir).where(F.col("valid_data"))
            .select("request_id", "grade_row", "grade", messages[F.col("grade")].alias("message")))


def eligibility_messages() -> F.Column:
    ratio = safe_ratio(F.col("yearly_repayment"), F.col("yearly_income"))
    return F.array_compact(F.array(
        F.when(F.col("debt_rejected"), F.concat(F.lit(MSG_DEBT), ratio_text(ratio))),
        F.when(F.col("approved"), F.lit(MSG_APPROVED)).otherwise(F.lit(MSG_REFUSED)),
    ))


def decide_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt and credit checks, approval and the eligibility messages of valid loans."""
    return (decided(spark, data_dir).where(F.col("valid_data"))
            .select("request_id", "debt_rejected", "credit_rejected", "approved",
                    eligibility_messages().alias("messages")))


def assign_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurance row, flag and rate of approved loans."""
    return (decided(spark, data_dir).where(F.col("approved"))
            .select("request_id", "insurance_row", "insurance_required", "insurance_rate"))


def approval_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions, approvals and approvals above a 5% rate per intake channel."""
    return kpis.approval_kpis(decided(spark, data_dir, ["channel"]), by=["channel"])


def filter_decisions(spark: SparkSession, data_dir: str, min_rate: float | None = 0.05) -> DataFrame:
    """Approved decisions with a yearly rate strictly above ``min_rate``."""
    return (kpis.filter_decisions(decided(spark, data_dir), approved=True, min_rate=min_rate)
            .select("request_id", "yearly_interest_rate", "monthly_repayment", "insurance_rate"))


def trace_decisions(spark: SparkSession, data_dir: str, level: str = "all") -> DataFrame:
    """Tasks entered and rules fired per decision; ``level`` is tasks, rules or all."""
    if level not in ("tasks", "rules", "all"):
        raise ValueError(f"level must be tasks, rules or all, not {level!r}")
    df = decided(spark, data_dir)
    tasks = F.col("tasks") if level in ("tasks", "all") else F.lit(None).cast("array<string>")
    rules = F.col("fired_rules") if level in ("rules", "all") else F.lit(None).cast("array<string>")
    return df.select("request_id", tasks.alias("tasks"), rules.alias("rules"))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decisions by request id."""
    first = load_current_requests(spark, data_dir).orderBy("request_id").limit(n)
    return apply_loan_policy(first, DEFAULT_AS_OF).select(
        "request_id", "last_name", "amount", "valid_data", "approved",
        F.array_join("messages", "; ").alias("messages")).orderBy("request_id")


def approval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and share per approval outcome."""
    return kpis.approval_distribution(decided(spark, data_dir))


def _decided_with_raw(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Decide requests while keeping the given values of ``columns`` as ``raw_<column>``
    (the policy reads nulls as 0; the charts group by the values as given)."""
    keep = requests.withColumns({f"raw_{c}": F.col(c) for c in columns})
    return apply_loan_policy(keep, DEFAULT_AS_OF)


def approval_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions per approval outcome and credit score as given in the request."""
    df = _decided_with_raw(load_current_requests(spark, data_dir), ["credit_score"])
    return kpis.approval_by_score(df, "raw_credit_score")


def approval_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate per income x score and amount x score cell."""
    df = _decided_with_raw(load_current_requests(spark, data_dir), ["credit_score", "yearly_income", "amount"])
    return kpis.approval_grid(df, {"income": ("raw_yearly_income", 20_000), "amount": ("raw_amount", 100_000)},
                              y=("raw_credit_score", 50))


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Current requests per equal-width amount bin."""
    reqs = current_requests(read_table(spark, data_dir, "applications"), columns=["amount"])
    return kpis.amount_histogram(reqs, bins, "amount")


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision KPIs per intake batch as (decision_set, kpi, value)."""
    return kpis.kpi_table(decided(spark, data_dir, ["batch_id"]), by="batch_id")


def validation_failure_summary(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Requests failing each validation check, per intake channel."""
    checks = check_columns(LoanPolicy())
    df = loan_inputs(load_current_requests(spark, data_dir, ["channel"]), as_of)
    df = df.select("channel", *[checks[c].alias(f"{c}_ok") for c in VALIDATION_CHECKS])
    return kpis.failure_summary(df, VALIDATION_CHECKS, by="channel")


# Expected result in DuckDB SQL over the same tables (used by the tests).
AMOUNT_HISTOGRAM_SQL = """
WITH cur AS (
  SELECT amount FROM (
    SELECT amount, row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC) AS rn FROM applications)
  WHERE rn = 1 AND amount IS NOT NULL),
b AS (SELECT CAST(min(amount) AS DOUBLE) AS lo, CAST(max(amount) AS DOUBLE) AS hi FROM cur)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 20 AS lower, lo + bin * (hi - lo) / 20 AS upper,
       count(*) AS requests
FROM (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((amount - lo) * 20 / (hi - lo)) + 1, 20) END AS bin, lo, hi
      FROM cur, b)
GROUP BY bin, lo, hi
"""
