"""Laws the jobs must keep on the real tables."""

from pyspark.sql import functions as F

from rulelake.operators.policy import decide_loans as decide
from rulelake.plans import loans
from rulelake.plans.loans import load_current_requests


def test_one_decision_per_request_and_approved_implies_valid(spark, sf001):
    df = loans.decide_loans(spark, sf001)
    stats = df.agg(F.count("*").alias("n"), F.countDistinct("request_id").alias("ids"),
                   F.count_if(F.col("approved") & ~F.col("valid_data")).alias("bad")).first()
    ids = spark.read.parquet(f"{sf001}/applications.parquet").select("request_id").distinct().count()
    assert stats.n == stats.ids == ids
    assert stats.bad == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    reqs = load_current_requests(spark, sf001)
    a = decide(reqs.repartition(1)).select("request_id", "messages", "fired_rules", "monthly_repayment")
    b = decide(reqs.repartition(13, "amount")).select("request_id", "messages", "fired_rules", "monthly_repayment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_filter_matches_kpis(spark, sf001):
    above = sum(r.approved_above_5pct for r in loans.approval_kpis(spark, sf001).collect())
    assert loans.filter_decisions(spark, sf001).count() == above
