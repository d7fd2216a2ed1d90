"""Physical plans: the policy is one narrow pass over the scan."""

from rulelake.plans import loans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decide_adds_no_exchange_beyond_the_dedup(spark, sf001):
    plan = _plan(loans.decide_loans(spark, sf001))
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(loans.decide_loans(spark, sf001))
    assert "notes" not in plan.split("ReadSchema:")[1].split("\n")[0]
