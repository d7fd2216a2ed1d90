"""Scoring jobs report how well their models rank held-out rows."""

import json

import pytest

from rulelake.plans import models
from rulelake.session import checkpoint_root


@pytest.mark.parametrize("job, folder, figure", [
    (models.credit_risk_model, "credit-risk", "holdout_auc"), (models.offer_acceptance_model, "offer-acceptance", "testing_auc")])
def test_area_under_the_curve_is_written(spark, sf001, job, folder, figure):
    job(spark, sf001)
    reports = [json.loads(r.value) for r in spark.read.text(f"{checkpoint_root(spark)}/rulelake/{folder}/*/report").collect()]
    assert reports and all(0.5 < r[figure] < 1 for r in reports)
