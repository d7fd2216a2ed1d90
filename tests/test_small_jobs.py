"""Lookups, codes, metering and charts on small made-up tables with expected values written out."""

import pandas as pd
from pyspark.sql import functions as F

from rulelake.functions.rules import DecisionTable, TableRow, apply_decision_table
from rulelake.operators import kpis
from rulelake.operators.enrich import encode_categories
from rulelake.operators.services import equity_service
from rulelake.plans import loans


def test_codes_follow_sorted_labels(spark):
    rows = spark.createDataFrame([("b ", "X"), ("B", None), ("a", "y"), (None, "x")], "p string, q string")
    found = encode_categories(rows, ["p", "q"]).select("p_code", "q_code").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 0), (1, None), (0, 1), (None, 0)], key=str)


def test_shares_and_bins(spark):
    rows = spark.createDataFrame([(True, 0), (False, 5), (False, 10), (False, 10)], "approved boolean, amount int")
    assert {r.approved: r.share for r in kpis.approval_distribution(rows).collect()} == {True: 0.25, False: 0.75}
    assert {r.bin: (r.lower, r.requests) for r in kpis.amount_histogram(rows, 2).collect()} == {1: (0.0, 1), 2: (5.0, 3)}


def test_preview_decides_only_what_it_shows(spark, sf0001):
    shown = loans.preview(spark, sf0001, 5).select("request_id", "approved").collect()
    everything = loans.decide_loans(spark, sf0001).select("request_id", "approved").orderBy("request_id").limit(5)
    assert shown == everything.collect()


def log(*metrics: str) -> str:
    return "".join(f'<Metric logTime="{m}</Metric>\n' for m in metrics)


def test_half_of_a_loan(spark):
    batch = pd.DataFrame({"request_id": [1, 2, 3, 4], "amount": [100, 100, 100, 0], "months": [10, 1200, 2, 12],
                          "yearly_interest_rate": [0.0, 0.0, 0.12, 0.1]})
    months = equity_service()(batch)["half_equity_month"]
    assert months[:3].tolist() == [5, 600, 2] and months.isna()[3]


def test_only_the_chosen_row_is_computed(spark):
    rows = spark.createDataFrame([(6.0, 0), (6.0, 2)], "a double, b int")
    table = DecisionTable("t", [TableRow({"b": 0}, {"q": F.lit(-1.0)}), TableRow({"b": 2}, {"q": F.col("a") / F.col("b")})])
    assert sorted(r.q for r in apply_decision_table(rows, table).collect()) == [-1.0, 3.0]
