"""Table enrichment: borrower clean-up, date features, category codes and
recommendation candidates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulelake.functions.features import date_lit, digits_only, ssn_parts, whole_years
from rulelake.sources.tables import stored


def normalize_borrowers(df: DataFrame, ssn_col: str = "ssn") -> DataFrame:
    """SSN parts, full number, its length, digits-only flags and a bankruptcy flag."""
    parts = ssn_parts(F.col(ssn_col))
    full = F.concat(parts["area"], parts["group"], parts["serial"])
    has_bk = F.col("bankruptcy").isNotNull() if "bankruptcy" in df.columns else F.lit(False)
    return df.withColumns({
        "ssn_area": parts["area"],
        "ssn_group": parts["group"],
        "ssn_serial": parts["serial"],
        "ssn_full": full,
        "ssn_length": F.length(full).cast("int"),
        "area_digits": digits_only(parts["area"]),
        "full_digits": digits_only(full),
        "has_bankruptcy": has_bk,
    })


def date_features(df: DataFrame, as_of: dt.date | str, birth_col: str = "birth_date",
                  start_col: str = "start_date", months_col: str = "months") -> DataFrame:
    """Age in whole years, days from ``as_of`` to the start date, the start
    month and the end date (start plus the term, clamped to month end)."""
    as_of_col = date_lit(as_of)
    start = F.to_date(F.col(start_col))
    return df.withColumns({
        "age": whole_years(F.col(birth_col).cast("date"), as_of_col),
        "days_to_start": F.abs(F.datediff(start, as_of_col)).cast("int"),
        "start_month": F.trunc(start, "month"),
        "end_date": F.add_months(start, F.col(months_col)),
    })


# Dictionaries of so many labels together are looked up as one map.
MAP_LABELS = 2_000


def encode_categories(df: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Replace text labels with integer codes.

    A label's code is its 0-based position among the column's distinct
    trimmed, lower-cased values in code-point order; null stays null.  One
    aggregation collects the distinct labels of all columns. Few labels are
    handed to the rows as a map; more than MAP_LABELS are joined column by
    column, as the planner sees fit for their size.
    """
    norm = {c: F.lower(F.trim(F.col(c))) for c in columns}
    labels = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), norm[c].alias("label"))
                                            for c in columns])).alias("e"))
              .select("e.column", "e.label").where(F.col("label").isNotNull()).distinct())
    ranked = stored(labels.withColumn(
        "code", (F.dense_rank().over(Window.partitionBy("column").orderBy("label")) - 1).cast("int")), "category-codes")
    if ranked.limit(MAP_LABELS + 1).count() <= MAP_LABELS:
        codes = ranked.agg(F.map_from_entries(F.collect_list(F.struct(F.struct("column", "label"), "code")))).scalar()
        known = df.withColumn("_codes", codes)
        return known.withColumns({
            f"{c}{suffix}": F.try_element_at("_codes", F.struct(F.lit(c).alias("column"), norm[c].alias("label")))
            for c in columns}).drop("_codes")
    out = df
    for c in columns:
        d = ranked.where(F.col("column") == c).select(F.col("label").alias(f"__l_{c}"),
                                                      F.col("code").alias(f"{c}{suffix}"))
        out = out.join(d, norm[c] == F.col(f"__l_{c}"), "left").drop(f"__l_{c}")
    return out


def recommendation_candidates(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Every client of ``offers`` paired with every product, ineligible and zero-scored.

    The clients are deduplicated by a hash aggregation first.  A
    client's attributes are taken as their non-null value across its offers.
    """
    clients = offers.groupBy("client_id").agg(F.max("client_age").alias("client_age"),
                                              F.max("client_income").alias("client_income"))
    catalog = products.select("product_id", "product_family")
    return (clients.crossJoin(catalog)
            .select("client_id", "product_id", "client_age", "client_income", "product_family",
                    F.lit(False).alias("eligible"), F.lit(0.0).alias("propensity_score")))
