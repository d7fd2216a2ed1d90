"""Credit-risk and offer-acceptance scoring jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulelake.operators.enrich import recommendation_candidates
from rulelake.operators.models import holdout_auc, score_rows, train_and_score
from rulelake.plans.datasets import CATEGORICAL, NUMERIC
from rulelake.session import fresh_dir
from rulelake.sources.tables import read_table

OFFER_CATEGORICAL = ["product_family"]
OFFER_NUMERIC = ["client_age", "client_income", "client_retired", "client_gender", "age_margin", "income_margin"]


def _write_report(spark: SparkSession, job: str, **figures: float) -> None:
    """Write figures on a model as JSON text to a new folder below ``rulelake/<job>`` in ``spark.checkpoint.dir``."""
    spark.createDataFrame([(json.dumps(figures),)], "value string").coalesce(1).write.text(fresh_dir(spark, job) + "/report")


def credit_risk_scores(spark: SparkSession, data_dir: str):
    """Scored profiles and the hold-out AUC (hold-out: ``profile_id % 5 == 0``)."""
    profiles = read_table(spark, data_dir, "credit_profiles")
    label = F.when(F.col("risk") == "Risk", 1).when(F.col("risk") == "No Risk", 0)
    holdout = (F.col("profile_id") % 5) == 0
    scored, _ = train_and_score(profiles, ~holdout, label, CATEGORICAL, NUMERIC, model="logistic", reg=0.1)
    auc = holdout_auc(scored.where(holdout & F.col("label").isNotNull()))
    return scored, auc


def credit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each credit profile is a risk, learned on the non-hold-out rows.

    The area under the ROC curve over the hold-out is reported below
    ``rulelake/credit-risk`` in ``spark.checkpoint.dir``.
    """
    scored, auc = credit_risk_scores(spark, data_dir)
    _write_report(spark, "credit-risk", holdout_auc=auc)
    return scored.select("profile_id", F.col("score").alias("risk_probability"),
                         F.when(F.col("score") >= 0.5, F.lit("Risk")).otherwise(F.lit("No Risk"))
                         .alias("predicted_risk"))


def offer_scores(spark: SparkSession, data_dir: str):
    """Scored offers and the testing AUC (training rows: split ``training``)."""
    offers = read_table(spark, data_dir, "product_offers")
    products = read_table(spark, data_dir, "offer_products").select("product_id", "min_age", "min_income")
    df = offers.join(products, "product_id", "left").withColumns({
        "age_margin": F.col("client_age") - F.col("min_age"),
        "income_margin": F.col("client_income") - F.col("min_income"),
    })
    train = F.col("split") == "training"
    scored, _ = train_and_score(df, train, F.col("accepted"), OFFER_CATEGORICAL, OFFER_NUMERIC, model="logistic",
                                reg=0.3)
    testing = (F.col("split") == "testing")
    auc = holdout_auc(scored.where(testing & F.col("label").isNotNull()))
    return scored.where(testing), auc


def offer_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance probability of every testing offer, learned on the training offers.

    The area under the ROC curve over the labelled testing offers is reported
    below ``rulelake/offer-acceptance`` in ``spark.checkpoint.dir``.
    """
    scored, auc = offer_scores(spark, data_dir)
    _write_report(spark, "offer-acceptance", testing_auc=auc)
    return scored.select("offer_id", F.col("score").alias("acceptance_probability"))


RECOMMENDATION_NUMERIC = ["client_age", "client_income", "age_margin", "income_margin"]


def product_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products each client is eligible for, ranked by the learned chance that the client accepts them.

    Learns from the labelled training offers. The area under the ROC curve
    over the labelled testing offers of eligible pairs is written as JSON text
    below ``rulelake/product-recommendations`` in ``spark.checkpoint.dir``.
    """
    offers = read_table(spark, data_dir, "product_offers")
    limits = read_table(spark, data_dir, "offer_products")
    margins = {"age_margin": F.col("client_age") - F.col("min_age"), "income_margin": F.col("client_income") - F.col("min_income")}
    needs = limits.select("product_id", "min_age", "min_income")
    _, fitted = train_and_score(offers.join(needs, "product_id").withColumns(margins), F.col("split") == "training",
                                F.col("accepted"), OFFER_CATEGORICAL, RECOMMENDATION_NUMERIC, reg=0.3)
    pairs = recommendation_candidates(offers, limits).drop("propensity_score").join(needs, "product_id").withColumns(margins)
    eligible = pairs.where("age_margin >= 0 and income_margin >= 0")
    scored = score_rows(fitted, eligible, OFFER_CATEGORICAL, RECOMMENDATION_NUMERIC).select(
        "client_id", "product_id", F.col("score").alias("propensity_score"))
    tested = offers.where("split = 'testing' and accepted is not null").select(
        "client_id", "product_id", F.col("accepted").cast("double").alias("label")).join(scored, ["client_id", "product_id"])
    _write_report(spark, "product-recommendations", testing_auc=holdout_auc(tested, probability="propensity_score"))
    best_first = Window.partitionBy("client_id").orderBy(F.desc("propensity_score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best_first))
