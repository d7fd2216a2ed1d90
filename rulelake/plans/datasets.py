"""Small-loan, scoring and enrichment jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulelake.operators import enrich, small_loans
from rulelake.operators.intake import current_requests
from rulelake.operators.policy import DEFAULT_AS_OF
from rulelake.session import ensure_utc
from rulelake.sources.datasets_io import read_dataset
from rulelake.sources.tables import read_table

SMALL_LOAN_SQL = """
SELECT loan_id, approved, yearly_repayment, messages
FROM {view}
"""

CATEGORICAL = ["checking_status", "credit_history", "loan_purpose", "existing_savings", "employment_duration",
               "sex", "others_on_loan", "owns_property", "installment_plans", "housing", "job", "telephone",
               "foreign_worker"]
NUMERIC = ["loan_duration", "loan_amount", "installment_percent", "residence_duration", "age", "existing_credits",
           "dependents"]


def _small_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_loans.collapse_repeats(read_table(spark, data_dir, "small_loans"))


def small_loan_sql_run(spark: SparkSession, csv_path: str, schema=None, view: str = "small_loan_decisions",
                       sql: str = SMALL_LOAN_SQL) -> DataFrame:
    """Read a headed small-loan CSV export, decide each loan with the
    small-loan policy, register the decisions as a view and query it."""
    from rulelake.sources.schemas import SMALL_LOANS

    loans = small_loans.collapse_repeats(read_dataset(spark, csv_path, schema or SMALL_LOANS))
    small_loans.decide_small_loans(loans).createOrReplaceTempView(view)
    return spark.sql(sql.format(view=view))


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and yearly repayment over income per small loan."""
    return small_loans.affordability_ratios(_small_loans(spark, data_dir)).select(
        "loan_id", "amount_on_income", "repayment_on_income")


def repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term in years and monthly and yearly repayment per small loan."""
    return small_loans.small_loan_repayment(_small_loans(spark, data_dir)).select("loan_id", "years", "monthly",
                                                                                  "yearly")


def apply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-risk scorecard of small loans."""
    return small_loans.apply_scorecard(_small_loans(spark, data_dir)).select("loan_id", "flags", "fraud_risk")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit profiles with integer codes for every text label."""
    profiles = read_table(spark, data_dir, "credit_profiles")
    coded = enrich.encode_categories(profiles, CATEGORICAL)
    risk = F.when(F.col("risk") == "Risk", 1).when(F.col("risk") == "No Risk", 0).cast("int")
    return coded.select("profile_id", *[f"{c}_code" for c in CATEGORICAL], *NUMERIC, risk.alias("risk_code"))


def recommendation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client with every product, ready for eligibility rules."""
    return enrich.recommendation_candidates(read_table(spark, data_dir, "product_offers"),
                                            read_table(spark, data_dir, "offer_products"))


def normalize_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned SSN parts and flags of current borrowers."""
    reqs = current_requests(read_table(spark, data_dir, "applications"), columns=["ssn", "bankruptcy"])
    return enrich.normalize_borrowers(reqs).select(
        "request_id", "ssn_area", "ssn_group", "ssn_serial", "ssn_full", "ssn_length", "area_digits",
        "full_digits", "has_bankruptcy")


def date_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age, days to start, start month and end date of current requests."""
    ensure_utc(spark)
    reqs = current_requests(read_table(spark, data_dir, "applications"),
                            columns=["birth_date", "start_date", "months"])
    return enrich.date_features(reqs, as_of).select("request_id", "age", "days_to_start", "start_month",
                                                    "end_date")


# Expected results in DuckDB SQL over the same tables (used by the tests).

SMALL_LOAN_MONTHLY = """CASE WHEN amount IS NULL OR duration IS NULL OR rate IS NULL THEN NULL
            WHEN duration = 0 THEN 'Infinity'::DOUBLE
            WHEN rate = 0 THEN amount::DOUBLE / duration
            ELSE (rate / 12) * amount / (1 - pow(1 + rate / 12, -duration)) END"""

SCORECARD_SQL = """
SELECT loan_id, flags,
       CASE WHEN credit_score IS NOT NULL THEN least(1.0, (credit_score + 100.0 * flags) / 1200.0) END AS fraud_risk
FROM (SELECT DISTINCT loan_id, credit_score,
             CAST((CASE WHEN proof_of_income = 1 THEN 1 ELSE 0 END) + (CASE WHEN existing_customer = 1 THEN 1 ELSE 0 END)
                  + (CASE WHEN loan_secured = 1 THEN 1 ELSE 0 END) + (CASE WHEN guarantor = 1 THEN 1 ELSE 0 END)
                  AS INTEGER) AS flags
      FROM small_loans)
"""

SMALL_LOAN_REPAYMENT_SQL = f"""
SELECT loan_id, CAST(floor((duration + 11) / 12.0) AS INTEGER) AS years, m AS monthly, 12 * m AS yearly
FROM (SELECT DISTINCT loan_id, duration, {SMALL_LOAN_MONTHLY} AS m FROM small_loans)
"""

AFFORDABILITY_SQL = f"""
SELECT loan_id,
       CASE WHEN income IS NULL OR income = 0 THEN NULL ELSE amount::DOUBLE / income END AS amount_on_income,
       CASE WHEN income IS NULL OR income = 0 THEN NULL ELSE 12 * m / income END AS repayment_on_income
FROM (SELECT DISTINCT loan_id, income, amount, {SMALL_LOAN_MONTHLY} AS m FROM small_loans)
"""

CANDIDATES_SQL = """
SELECT c.client_id, p.product_id, c.client_age, c.client_income, p.product_family,
       false AS eligible, 0.0 AS propensity_score
FROM (SELECT client_id, max(client_age) AS client_age, max(client_income) AS client_income
      FROM product_offers GROUP BY client_id) AS c
CROSS JOIN offer_products AS p
"""
