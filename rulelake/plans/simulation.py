"""What-if jobs: the loan policy with other limits, and on past traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulelake.operators.events import one_copy_per_id
from rulelake.operators.simulation import replay_decisions, simulate_limits
from rulelake.plans.loans import decided
from rulelake.session import ensure_utc
from rulelake.sources.tables import read_table

DEBT_LIMITS = (25, 30, 35, 40, 45)
CREDIT_LIMITS = (200, 400, 500, 600, 700)


def policy_simulation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and lent amounts of the current requests under a grid of debt and credit limits."""
    return simulate_limits(decided(spark, data_dir), DEBT_LIMITS, CREDIT_LIMITS)


def recorded_decision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which recorded decisions today's policy would take differently."""
    ensure_utc(spark)
    events = read_table(spark, data_dir, "decision_events").select(
        "id", "timestamp", "source", "input_parameters", "output_parameters", "landed_at")
    return replay_decisions(one_copy_per_id(events))
