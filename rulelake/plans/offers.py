"""Jobs on what could be lent and what has been lent, over the current requests of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulelake.operators.offers import counter_offers, forecast_repayments
from rulelake.plans.loans import decided, load_current_requests


def counter_offer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest amount that each refused request could still get."""
    return counter_offers(load_current_requests(spark, data_dir))


def repayment_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest, principal and open balance of all approved loans by calendar month."""
    return forecast_repayments(decided(spark, data_dir, ["start_date"]).where("approved"))
