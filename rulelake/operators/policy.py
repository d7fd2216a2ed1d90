"""The loan-approval policy.

A request runs through five tasks: ``initResult`` sets a valid, unapproved,
uninsured report; ``validation`` checks the borrower and the amount;
``computation`` (valid requests) scores the borrower, picks an interest rate
and computes the repayment; ``eligibility`` (valid requests) grades the loan,
checks debt and credit and decides; ``insurance`` (approved requests) sets the
insurance flag and rate.

Every rule is a Spark expression, so deciding is one narrow projection chain:
no shuffle, no Python, and Catalyst prunes what a query does not read.
The policy values live in :class:`LoanPolicy` and can be changed per run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulelake.functions.features import (date_lit, digits_only, monthly_repayment, ratio_text, safe_ratio,
                                         ssn_parts, term_years, whole_years)
from rulelake.functions.rules import (Band, DecisionTable, Rule, TableRow, Task, apply_flow, flow_catalog)

# Message texts of the policy, in the order they can appear in a report.
MSG_SSN = "The borrower's SSN should be formatted with 3-2-4 digits"
MSG_ZIP = "The borrower's Zip Code should have 5 digits"
MSG_AGE = "The borrower's age is not valid."
MSG_AMOUNT_TOO_HIGH = "The loan cannot exceed 1000000"
MSG_AMOUNT_OK = " The loan amount is under the maximum authorized"
MSG_DEBT = "Too big Debt/Income ratio: "
MSG_APPROVED = "Congratulations! Your loan has been approved"
MSG_REFUSED = "We are sorry. Your loan has not been approved"
# Grade letters and their risk messages, from lowest to highest risk.
GRADE_MESSAGES = {
    "A": "Very low risk loan",
    "B": "Low risk loan",
    "C": "Average risk loan",
    "D": "Risky loan",
    "E": "Very risky loan",
}

DEFAULT_AS_OF = dt.date(2024, 7, 1)

# Validation checks in report order, with their business rule names.
VALIDATION_CHECKS = ("ssn", "zip", "name", "age", "amount")


@dataclass(frozen=True)
class LoanPolicy:
    """Parameters of the loan policy."""

    max_amount: int = 1_000_000
    min_age: int = 0
    max_age: int = 150
    # Term bands in years (lower bounds) and loan-to-value splits of the rate table.
    year_band_starts: tuple[int, ...] = (0, 5, 9, 13, 18, 26)
    ltv_splits: tuple[float, ...] = (0.7, 0.8, 0.9)
    top_ltv_rate: float = 0.055
    # Income splits (dollars) and the points of each of the eight bands.
    income_splits: tuple[int, ...] = (10_000, 20_000, 30_000, 50_000, 80_000, 120_000, 200_000)
    income_points: tuple[int, ...] = (0, 30, 80, 120, 150, 200, 250, 300)
    no_bankruptcy_points: int = 20
    # Whole years since a bankruptcy and the points of each of the four bands.
    bankruptcy_splits: tuple[int, ...] = (2, 5, 10)
    bankruptcy_points: tuple[int, ...] = (-200, -120, -60, -20)
    # Grade grid: yearly repayment splits, score splits, grades read across then down.
    repayment_splits: tuple[int, ...] = (10_000, 30_000, 60_000)
    score_splits: tuple[int, ...] = (900, 600)
    grade_grid: tuple[str, ...] = ("A", "A", "B", "A", "B", "C", "B", "C", "D", "C", "D", "E")
    max_debt_ratio: float = 0.35
    min_credit_score: int = 200
    approved_grades: tuple[str, ...] = ("A", "B", "C")
    # Insurance: amount splits, rate per (grade index + amount band) step, floor.
    insured_grades: tuple[str, ...] = ("A", "B", "C")
    insurance_amount_splits: tuple[int, ...] = (100_000, 300_000, 600_000)
    insurance_step: float = 0.005
    min_insurance_rate: float = 0.02

    def rate(self, year_band: int, ltv_band: int) -> float:
        if ltv_band == len(self.ltv_splits) + 1:
            return self.top_ltv_rate
        return (400 + 30 * year_band + 30 * ltv_band) / 10000

    def year_bands(self) -> list[Band]:
        starts = self.year_band_starts
        return [Band(None if k == 0 else starts[k], starts[k + 1] if k + 1 < len(starts) else None)
                for k in range(len(starts))]

    def ltv_bands(self) -> list[Band]:
        return _split_bands(self.ltv_splits)

    def rate_rows(self) -> list[tuple[int, Band, Band, float]]:
        """(row, years band, loan-to-value band, rate) of the rate table."""
        out = []
        for b, years in enumerate(self.year_bands(), start=1):
            for c, ltv in enumerate(self.ltv_bands(), start=1):
                out.append(((b - 1) * len(self.ltv_bands()) + c, years, ltv, self.rate(b, c)))
        return out


def _split_bands(splits) -> list[Band]:
    edges = [None, *splits, None]
    return [Band(edges[k], edges[k + 1]) for k in range(len(edges) - 1)]


# ---------------------------------------------------------------------------
# Inputs


def loan_inputs(requests: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Normalise request columns for the policy.

    Names are trimmed; SSN and zip are kept as given; null numbers read as 0;
    the bankruptcy date comes from ``bankruptcy.filed_on`` when the request has
    a ``bankruptcy`` struct (or from ``bankruptcy_date``).  Adds the derived
    facts the rules read: ``age``, ``term_years``, ``bankruptcy_years`` and the
    SSN parts.
    """
    cols = set(requests.columns)
    if "bankruptcy" in cols:
        has_bk = F.col("bankruptcy").isNotNull()
        bk_date = F.col("bankruptcy.filed_on")
    elif "bankruptcy_date" in cols:
        has_bk = F.col("bankruptcy_date").isNotNull()
        bk_date = F.col("bankruptcy_date")
    else:
        has_bk = F.lit(False)
        bk_date = F.lit(None).cast("date")
    as_of_col = date_lit(as_of)
    birth = F.col("birth_date").cast("date") if "birth_date" in cols else F.lit(None).cast("date")
    out = requests.withColumns({
        "first_name": F.trim(F.col("first_name")) if "first_name" in cols else F.lit(None).cast("string"),
        "last_name": F.trim(F.col("last_name")),
        "credit_score": F.coalesce(F.col("credit_score"), F.lit(0)),
        "yearly_income": F.coalesce(F.col("yearly_income"), F.lit(0)),
        "amount": F.coalesce(F.col("amount"), F.lit(0)),
        "months": F.coalesce(F.col("months"), F.lit(0)),
        "loan_to_value": F.coalesce(F.col("loan_to_value").cast("double"), F.lit(0.0)),
        "has_bankruptcy": has_bk,
        "bankruptcy_date": bk_date.cast("date"),
        "birth_date": birth,
    })
    return out.withColumns({
        "age": whole_years(F.col("birth_date"), as_of_col),
        "term_years": term_years(F.col("months")),
        # A bankruptcy without a date counts as recent.
        "bankruptcy_years": F.when(F.col("has_bankruptcy"),
                                   F.coalesce(whole_years(F.col("bankruptcy_date"), as_of_col), F.lit(0))),
        "ssn_parts": ssn_parts(F.col("ssn")),
    })


# ---------------------------------------------------------------------------
# Checks (also used by the validation summary)


def check_columns(p: LoanPolicy = LoanPolicy()) -> dict[str, Column]:
    """Pass/fail of each validation check over :func:`loan_inputs` columns."""
    parts = F.col("ssn_parts")
    area_ok = digits_only(parts["area"])
    parts_ok = (F.coalesce(parts["area"].rlike(r"^[0-9]{3}\z") & parts["group"].rlike(r"^[0-9]{2}\z")
                           & parts["serial"].rlike(r"^[0-9]{4}\z"), F.lit(False)))
    return {
        "ssn_area": area_ok,
        "ssn": area_ok & parts_ok,
        "ssn_parts": parts_ok,
        "zip": F.coalesce(F.col("zip_code").rlike(r"^[0-9]{5}\z"), F.lit(False)),
        "name": F.coalesce(F.length(F.col("last_name")) > 0, F.lit(False)),
        "age": F.col("age").isNull() | F.col("age").between(p.min_age, p.max_age),
        "amount": F.col("amount") <= F.lit(p.max_amount),
    }


# ---------------------------------------------------------------------------
# Tasks


def _init_task() -> Task:
    return Task("initResult", [], None)


def _init_columns(df: DataFrame) -> DataFrame:
    flags = ["approved", "insurance_required", "debt_rejected", "credit_rejected"]
    numbers = ["insurance_rate", "yearly_interest_rate", "monthly_repayment", "yearly_repayment"]
    unset = ["score", "income_band", "rate_row", "grade_row", "insurance_row"]
    return df.withColumns({"valid_data": F.lit(True), "grade": F.lit(None).cast("string"), **dict.fromkeys(flags, F.lit(False)),
                           **dict.fromkeys(numbers, F.lit(0.0)), **dict.fromkeys(unset, F.lit(None).cast("int"))})


def validation_task(p: LoanPolicy = LoanPolicy()) -> Task:
    checks = check_columns(p)
    invalid = {"valid_data": False}
    return Task("validation", [
        Rule("validation.borrower.checkSSNareanumber", checks["ssn_area"], otherwise=invalid),
        Rule("validation.borrower.checkSSNdigits", checks["ssn_parts"], otherwise=invalid,
             else_message=F.lit(MSG_SSN)),
        Rule("validation.borrower.checkZipcode", checks["zip"], otherwise=invalid, else_message=F.lit(MSG_ZIP)),
        Rule("validation.borrower.checkName", checks["name"], otherwise=invalid),
        Rule("validation.borrower.checkAge", checks["age"], otherwise=invalid, else_message=F.lit(MSG_AGE)),
        Rule("validation.loan.checkAmount", checks["amount"], otherwise=invalid,
             message=F.lit(MSG_AMOUNT_OK), else_message=F.lit(MSG_AMOUNT_TOO_HIGH)),
        Rule("validation.test.checkTest"),
    ])


def income_table(p: LoanPolicy = LoanPolicy()) -> DecisionTable:
    rows = [TableRow({"yearly_income": band}, {"score": f"score + {points}"})
            for band, points in zip(_split_bands(p.income_splits), p.income_points)]
    return DecisionTable("computation.salary2score", rows, row_column="income_band")


def bankruptcy_table(p: LoanPolicy = LoanPolicy()) -> DecisionTable:
    rows = [TableRow({"has_bankruptcy": True, "bankruptcy_years": band}, {"score": f"score + {points}"})
            for band, points in zip(_split_bands(p.bankruptcy_splits), p.bankruptcy_points)]
    return DecisionTable("computation.bankruptcyScore", rows)


def rate_table(p: LoanPolicy = LoanPolicy()) -> DecisionTable:
    rows = [TableRow({"term_years": years, "loan_to_value": ltv}, {"yearly_interest_rate": rate})
            for _, years, ltv, rate in p.rate_rows()]
    return DecisionTable("computation.rate", rows, row_column="rate_row")


def computation_task(p: LoanPolicy = LoanPolicy()) -> Task:
    repayment = monthly_repayment(F.col("amount"), F.col("months"), F.col("yearly_interest_rate"))
    return Task("computation", [
        Rule("computation.initialCorporateScore", then={"score": F.col("credit_score")}),
        Rule("computation.neverBankruptcy", ~F.col("has_bankruptcy"),
             then={"score": F.col("score") + F.lit(p.no_bankruptcy_points)}),
        income_table(p),
        bankruptcy_table(p),
        rate_table(p),
        Rule("computation.repayment", then={"monthly_repayment": repayment,
                                            "yearly_repayment": repayment * F.lit(12.0)}),
    ], guard=F.col("valid_data"))


def grade_table(p: LoanPolicy = LoanPolicy()) -> DecisionTable:
    rows = []
    k = 0
    for repay in _split_bands(p.repayment_splits):
        for score in _score_bands(p.score_splits):
            grade = p.grade_grid[k]
            rows.append(TableRow({"yearly_repayment": repay, "score": score}, {"grade": f"'{grade}'"},
                                 message=f"'{GRADE_MESSAGES[grade]}'"))
            k += 1
    return DecisionTable("eligibility.grade", rows, row_column="grade_row")


def _score_bands(splits) -> list[Band]:
    """Descending score columns: >= first split, then each lower band."""
    edges = [None, *splits, None]
    return [Band(edges[k + 1], edges[k]) for k in range(len(edges) - 1)]


def eligibility_task(p: LoanPolicy = LoanPolicy()) -> Task:
    ratio = safe_ratio(F.col("yearly_repayment"), F.col("yearly_income"))
    return Task("eligibility", [
        grade_table(p),
        Rule("eligibility.checkIncome",
             F.col("yearly_repayment") > F.lit(p.max_debt_ratio) * F.col("yearly_income"),
             then={"debt_rejected": True}, message=F.concat(F.lit(MSG_DEBT), ratio_text(ratio))),
        Rule("eligibility.checkCreditScore", F.col("credit_score") < F.lit(p.min_credit_score),
             then={"credit_rejected": True}),
        Rule("eligibility.approval",
             F.col("grade").isin(*p.approved_grades) & ~F.col("debt_rejected") & ~F.col("credit_rejected"),
             then={"approved": True}, message=F.lit(MSG_APPROVED), else_message=F.lit(MSG_REFUSED)),
    ], guard=F.col("valid_data"))


def insurance_table(p: LoanPolicy = LoanPolicy()) -> DecisionTable:
    rows = []
    for g, grade in enumerate(p.insured_grades):
        for a, amount in enumerate(_split_bands(p.insurance_amount_splits), start=1):
            rows.append(TableRow({"grade": grade, "amount": amount},
                                 {"insurance_rate": round(p.insurance_step * (g + a), 6)}))
    return DecisionTable("insurance.insurance", rows, row_column="insurance_row")


def insurance_task(p: LoanPolicy = LoanPolicy()) -> Task:
    return Task("insurance", [
        insurance_table(p),
        Rule("insurance.defaultInsurance", then={
            "insurance_required": True,
            "insurance_rate": F.greatest(F.col("insurance_rate"), F.lit(p.min_insurance_rate)),
        }),
        Rule("insurance.unvalidated action rule"),
    ], guard=F.col("approved"))


def loan_tasks(p: LoanPolicy = LoanPolicy()) -> list[Task]:
    return [_init_task(), validation_task(p), computation_task(p), eligibility_task(p), insurance_task(p)]


def rule_catalog_rows(p: LoanPolicy = LoanPolicy()) -> list[tuple[str, str, str]]:
    """(rule, rule_name, task) of every policy rule: 75 with the default policy."""
    return flow_catalog(loan_tasks(p))


CATALOG_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType(), False),
    T.StructField("rule_name", T.StringType(), False),
    T.StructField("task", T.StringType(), False),
])


def rule_catalog(spark: SparkSession, p: LoanPolicy = LoanPolicy()) -> DataFrame:
    """The policy's rules as a small DataFrame (its size is fixed by the policy, not the data)."""
    return spark.createDataFrame(rule_catalog_rows(p), CATALOG_SCHEMA)


DECISION_COLUMNS = ["valid_data", "approved", "grade", "yearly_interest_rate", "monthly_repayment",
                    "insurance_required", "insurance_rate", "messages", "fired_rules"]


def apply_loan_policy(requests: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                      policy: LoanPolicy = LoanPolicy(), keep_inputs: bool = True,
                      observation: Observation | None = None) -> DataFrame:
    """Decide every request row; adds the report, trace and working columns.

    The result has one row per input row and the input columns (normalised by
    :func:`loan_inputs`) followed by the decision columns, ``tasks`` (tasks
    entered, in order) and the working values ``score``, ``income_band``,
    ``rate_row``, ``yearly_repayment``, ``grade_row``, ``debt_rejected``,
    ``credit_rejected`` and ``insurance_row``. ``observation`` receives the
    counts of :func:`observe_decisions` from the first action on the result.
    """
    df = _init_columns(loan_inputs(requests, as_of))
    out = apply_flow(df, loan_tasks(policy), messages_col="messages", fired_col="fired_rules",
                     tasks_col="tasks", sort_within_task=True)
    return observe_decisions(out, observation)


def observe_decisions(decisions: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Count decisions, valid requests, approvals and approvals above 5% as
    the rows stream past (``DataFrame.observe``), for run reports.

    The observation point also ends the policy's projection chain for the
    optimizer: a filter on a decision column (``approved``, say) is applied
    to the decided rows instead of being rewritten into the input scan with
    every rule inlined, which would grow the predicate with each rule that
    reads an earlier result.
    """
    return decisions.observe(
        observation or f"loan_decisions_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("valid_data")).alias("valid"),
        F.count_if(F.col("approved")).alias("approved"),
        F.count_if(F.col("approved") & (F.col("yearly_interest_rate") > F.lit(0.05))).alias("approved_above_5pct"),
    )


def decide_loans(requests: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                 policy: LoanPolicy = LoanPolicy(), key: str = "request_id") -> DataFrame:
    """One decision per request: key, validity, grade, rate, repayment,
    approval, insurance, messages and fired rules (grouped by task in flow
    order, sorted within a task)."""
    return apply_loan_policy(requests, as_of, policy).select(key, *DECISION_COLUMNS)
