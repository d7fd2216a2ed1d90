"""Intake clean-up: from landed request rows to the current request set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_requests(applications: DataFrame, key: str = "request_id", version_col: str = "received_at",
                     columns: list[str] | None = None) -> DataFrame:
    """One row per request: the copy with the latest ``received_at``.

    Exact repeats (same key and arrival time) collapse into one; a corrected
    resubmission replaces the earlier one.  ``columns`` limits what is carried
    through the shuffle (the key and arrival time are always kept), so wide
    free-text columns never travel unless a job reads them.

    The shuffle is by ``key`` alone.  Spark plans the ``row_number() = 1``
    filter as a per-partition group limit before the exchange, so repeats are
    dropped map-side and only one candidate per key and input partition moves.
    """
    if columns is not None:
        keep = list(dict.fromkeys([key, version_col, *columns]))
        applications = applications.select(*keep)
    latest_first = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return (applications
            .withColumn("__pick", F.row_number().over(latest_first))
            .where(F.col("__pick") == 1)
            .drop("__pick"))


REQUEST_FIELDS = ("first_name", "last_name", "birth_date", "ssn", "zip_code", "credit_score", "yearly_income", "amount",
                  "start_date", "months", "loan_to_value", "bankruptcy", "spouse")


def with_sent_fields(requests: DataFrame) -> DataFrame:
    """Keep the request as it was sent in ``sent``: the policy trims names and reads missing numbers as 0."""
    return requests.withColumn("sent", F.struct(*[c for c in REQUEST_FIELDS if c in requests.columns]))
