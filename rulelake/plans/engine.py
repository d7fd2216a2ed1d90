"""Rule-engine jobs over current requests: caller-defined rules, decision
tables, guarded flows, user decision services and report rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulelake.functions.rules import Band, DecisionTable, Rule, TableRow, Task, apply_decision_table as run_table
from rulelake.functions.rules import apply_flow as run_flow
from rulelake.functions.rules import apply_rules as run_rules
from rulelake.operators import reports, services
from rulelake.operators.policy import LoanPolicy, loan_inputs, rate_table
from rulelake.plans.loans import decided, load_current_requests

def review_rules() -> list[Rule]:
    """Review rules a credit desk might add on top of the policy."""
    return [
        Rule("review.jumbo", F.col("amount") > F.lit(750_000), then={"review": True},
         message=F.lit("Jumbo loan: manual review")),
        Rule("review.highLtv", F.col("loan_to_value") > F.lit(0.9), then={"risk_points": F.col("risk_points") + 1},
         message=F.lit("High loan-to-value"), otherwise={"risk_points": F.col("risk_points")}),
        Rule("review.longTerm", F.col("term_years") >= F.lit(26), then={"risk_points": F.col("risk_points") + 1}),
        Rule("review.riskyProfile", F.col("risk_points") >= F.lit(2), then={"review": True},
         message=F.lit("Several risk factors: manual review")),
    ]


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered review rules over current requests: later rules see earlier results."""
    df = loan_inputs(load_current_requests(spark, data_dir)).withColumns(
        {"review": F.lit(False), "risk_points": F.lit(0)})
    out = run_rules(df, review_rules())
    return out.select("request_id", "review", "risk_points", "messages", "fired_rules")


def apply_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy's rate table on its own: chosen row and rate per request."""
    df = loan_inputs(load_current_requests(spark, data_dir)).withColumn("yearly_interest_rate", F.lit(None)
                                                                        .cast("double"))
    out = run_table(df, rate_table(LoanPolicy()), fired_col="fired_rules")
    return out.select("request_id", "rate_row", "yearly_interest_rate", "fired_rules")


def channel_table() -> DecisionTable:
    """Channel surcharge table: equality and range conditions."""
    return DecisionTable("pricing.channelSurcharge", [
    TableRow({"channel": "broker", "amount": Band(None, 200_000)}, {"surcharge": 0.004}),
    TableRow({"channel": "broker"}, {"surcharge": 0.002}),
    TableRow({"channel": "web"}, {"surcharge": 0.0}),
    TableRow({"amount": Band(0, None)}, {"surcharge": 0.001}),
    ], row_column="surcharge_row")


def apply_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """A two-task flow: screening for every request, pricing only for those
    that pass screening."""
    df = loan_inputs(load_current_requests(spark, data_dir, ["channel"])).withColumns(
        {"screened": F.lit(True), "surcharge": F.lit(0.0)})
    tasks = [
        Task("screening", [
            Rule("screening.amount", F.col("amount") <= F.lit(1_000_000), otherwise={"screened": False},
                 else_message=F.lit("Amount above the maximum")),
            Rule("screening.income", F.col("yearly_income") > F.lit(0), otherwise={"screened": False},
                 else_message=F.lit("No income")),
        ]),
        Task("pricing", [channel_table()], guard=F.col("screened")),
    ]
    out = run_flow(df, tasks)
    return out.select("request_id", "screened", "surcharge", "surcharge_row", "tasks", "messages", "fired_rules")


def apply_decision_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user decision function (amortization walk) run over decided requests,
    set up once per partition."""
    df = decided(spark, data_dir).select("request_id", "amount", "months", "yearly_interest_rate")
    return services.apply_decision_service(df, services.equity_service,
                                           "request_id bigint, half_equity_month bigint")


def render_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower, loan and report text of every decision."""
    df = decided(spark, data_dir, ["start_date"])
    return reports.render_reports(df).select("request_id", "borrower_text", "loan_text", "report_text")
