"""Running a user's own decision function over a table.

For logic that column expressions cannot state, a *factory* builds the
decision function once per task (loading a model, a table, a native
library...) and the function is then applied to Arrow batches of rows as
pandas DataFrames.  Work stays partitioned: no row passes through the
driver, and the setup cost is paid once per partition, not per row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Functions of this module are shipped to the workers by value, so they run
# wherever the workers find numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DecisionFunction = Callable[[pd.DataFrame], pd.DataFrame]


def apply_decision_service(df: DataFrame, factory: Callable[[], DecisionFunction],
                           schema: T.StructType | str) -> DataFrame:
    """Apply ``factory()``'s function to every batch of every partition.

    The function takes a pandas DataFrame of input rows and returns one with
    the ``schema`` columns (one output row per input row, or any number).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decide = factory()
        for batch in batches:
            yield decide(batch)

    return df.mapInPandas(run, schema)


def equity_service() -> DecisionFunction:
    """Example factory: month in which the borrower owns half of the loan.

    Solves the amortization formula for the month, vectorised over the batch:
    half is repaid once the interest factor has grown to half its final value
    plus a half. Loans without a term, an amount or a rate give null.
    """
    def decide(batch: pd.DataFrame) -> pd.DataFrame:
        amount = batch["amount"].astype("float64").to_numpy()
        months = batch["months"].astype("float64").to_numpy()
        rate = batch["yearly_interest_rate"].astype("float64").to_numpy() / 12.0
        ok = (months > 0) & (amount > 0) & np.isfinite(rate)
        with np.errstate(divide="ignore", invalid="ignore"):
            growth = np.log1p(rate)
            exact = np.where(rate > 0, (np.logaddexp(months * growth, 0.0) - np.log(2.0)) / growth, months / 2.0)
        # A month that is reached up to rounding counts as reached.
        half = np.where(ok, np.maximum(np.ceil(exact - 1e-9), 1.0), np.nan)
        return pd.DataFrame({"request_id": batch["request_id"].to_numpy(),
                             "half_equity_month": pd.array(half, dtype="Float64").astype("Int64")})

    return decide
