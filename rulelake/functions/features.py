"""Column expressions shared by the loan jobs: SSN parts, ages, repayments and
number formats.  All of them are built-in Spark expressions, so they run
inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulelake.functions.rules import ColumnLike, as_column

# Whole-string patterns.  \z anchors at the very end, so a trailing newline
# does not pass as a digit.
DIGITS_ONLY = r"^[0-9]*\z"


def digits_only(c: Column) -> Column:
    """True when the text holds only ASCII digits (true for "", false for null)."""
    return F.coalesce(c.rlike(DIGITS_ONLY), F.lit(False))


def ssn_parts(ssn: Column) -> Column:
    """Split an SSN into ``struct<area, group, serial>``.

    Two dashes split at them.  With one dash (or a second one right after the
    first) the group is the two characters after the first dash and the
    serial the rest.  With no dash, or a leading one, the text is sliced 3, 2
    and the rest.  Short input yields empty parts; null gives null parts.
    """
    big = F.lit(1 << 30)
    first = F.locate("-", ssn)  # 1-based, 0 when absent
    second = F.call_function("locate", F.lit("-"), ssn, first + 1)
    split_at_dash = first >= 2
    two_dashes = split_at_dash & (second >= first + 2)
    area = F.when(split_at_dash, ssn.substr(F.lit(1), first - 1)).otherwise(ssn.substr(F.lit(1), F.lit(3)))
    group = (F.when(two_dashes, ssn.substr(first + 1, second - first - 1))
             .when(split_at_dash, ssn.substr(first + 1, F.lit(2)))
             .otherwise(ssn.substr(F.lit(4), F.lit(2))))
    serial = (F.when(two_dashes, ssn.substr(second + 1, big))
              .when(split_at_dash, ssn.substr(first + 3, big))
              .otherwise(ssn.substr(F.lit(6), big)))
    return F.when(ssn.isNotNull(), F.struct(area.alias("area"), group.alias("group"), serial.alias("serial")))


def date_lit(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def whole_years(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole years from ``start`` to ``end`` (dates).

    The year difference is added to ``start`` (29 February becomes 28 February
    in other years) and one is taken off while that date is still after
    ``end``.  Negative when ``start`` is after ``end``.
    """
    s = as_column(start)
    e = as_column(end)
    diff = F.year(e) - F.year(s)
    anniversary = F.add_months(s, diff * 12)
    return (diff - F.when(anniversary > e, 1).otherwise(0)).cast("int")


def term_years(months: ColumnLike) -> Column:
    """Term in whole years, rounded up: ``(months + 11) div 12``."""
    m = as_column(months)
    return F.floor((m + F.lit(11)) / F.lit(12)).cast("int")


def monthly_repayment(amount: ColumnLike, months: ColumnLike, yearly_rate: ColumnLike) -> Column:
    """Annuity payment ``i * amount / (1 - (1 + i)^-months)`` with ``i = rate / 12``.

    Zero months gives Infinity and a zero rate gives ``amount / months``; any
    null input gives null.
    """
    a = as_column(amount).cast("double")
    m = as_column(months)
    r = as_column(yearly_rate).cast("double")
    i = r / F.lit(12.0)
    annuity = i * a / (F.lit(1.0) - F.pow(F.lit(1.0) + i, -m.cast("double")))
    return (F.when(a.isNull() | m.isNull() | r.isNull(), F.lit(None).cast("double"))
            .when(m == 0, F.lit(float("inf")))
            .when(r == 0, a / m.cast("double"))
            .otherwise(annuity))


def ratio_text(ratio: Column) -> Column:
    """Two decimals, half-even, thousands separators, the sign for infinity."""
    return F.format_number(ratio, 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` where x/0 is Infinity (0/0 is 0)."""
    n = numerator.cast("double")
    d = denominator.cast("double")
    return (F.when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf")))
            .otherwise(F.lit(0.0)))
