"""Readable report text for decisions, from message templates.

Every text starts with a line about the borrower, the loan or the decision;
each further fact has a line of its own, and facts that are missing or zero
have none. Templates are ``format_string`` patterns keyed by name; a missing
template falls back to its key, so a report never fails on an unknown message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulelake.functions.features import ssn_parts

# Report templates (format_string patterns), by name.
DEFAULT_TEMPLATES = {
    "borrower": "Borrower %s %s, born %s, SSN %s",
    "zip_code": "Zip code %s",
    "yearly_income": "Yearly income %s",
    "credit_score": "Credit score %s",
    "bankruptcy": "Bankruptcy on %s for %s, chapter %s",
    "loan": "Loan of %s over %s monthly payments, starting %s, loan to value %s",
    "report": "Valid data: %s. Approved: %s",
    "rate": "Yearly interest rate %s",
    "repayment": "Monthly repayment %s",
    "insurance": "Insurance rate %s",
    "messages": "Messages: %s",
}
NEXT_LINE = "\n   - "


def number_text(c: Column) -> Column:
    """Thousands separators and up to three decimals."""
    return F.call_function("format_number", c.cast("double"), F.lit("#,##0.###"))


def amount_text(c: Column) -> Column:
    """Two decimals with thousands separators; the sign for infinity."""
    return F.format_number(c.cast("double"), 2)


def percent_text(rate: Column) -> Column:
    """A rate as a percentage with up to two decimals (0.055 -> 5.5%)."""
    return F.concat(F.call_function("format_number", rate.cast("double") * F.lit(100.0), F.lit("#,##0.##")), F.lit("%"))


def date_text(c: Column) -> Column:
    """A date in its medium form, such as Jan 31, 2024."""
    return F.date_format(c, "MMM d, yyyy")


def yes_no(c: Column) -> Column:
    return F.when(c, F.lit("yes")).otherwise(F.lit("no"))


def render_reports(decided: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """Adds ``borrower_text``, ``loan_text`` and ``report_text`` to decided requests.

    Missing values within a line read ``unknown``.
    """
    patterns = DEFAULT_TEMPLATES if templates is None else templates

    def line(key: str, *values: Column) -> Column:
        if key not in patterns:
            return F.lit(key)
        return F.format_string(patterns[key], *[F.coalesce(v.cast("string"), F.lit("unknown")) for v in values])

    def above_zero(name: str, key: str, text: Column) -> Column:
        return F.when(F.col(name) > 0, line(key, text))

    ssn, bankruptcy = ssn_parts(F.col("ssn")), F.col("bankruptcy")
    messages = F.array_join(F.transform("messages", lambda m: F.trim(m)), "; ")
    borrower = [
        line("borrower", F.col("first_name"), F.col("last_name"), date_text(F.col("birth_date")),
             F.concat(ssn["area"], ssn["group"], ssn["serial"])),
        F.when(F.col("zip_code").isNotNull(), line("zip_code", F.col("zip_code"))),
        above_zero("yearly_income", "yearly_income", number_text(F.col("yearly_income"))),
        above_zero("credit_score", "credit_score", number_text(F.col("credit_score"))),
        F.when(bankruptcy.isNotNull(), line("bankruptcy", date_text(bankruptcy["filed_on"]), bankruptcy["reason"],
                                            bankruptcy["chapter"]))]
    report = [
        line("report", yes_no(F.col("valid_data")), yes_no(F.col("approved"))),
        above_zero("yearly_interest_rate", "rate", number_text(F.col("yearly_interest_rate"))),
        above_zero("monthly_repayment", "repayment", amount_text(F.col("monthly_repayment"))),
        F.when(F.col("insurance_required"), line("insurance", percent_text(F.col("insurance_rate")))),
        F.when(messages != "", line("messages", messages))]
    return decided.withColumns({
        "borrower_text": F.concat_ws(NEXT_LINE, *borrower),
        "loan_text": line("loan", number_text(F.col("amount")), number_text(F.col("months")), date_text(F.col("start_date")),
                          percent_text(F.col("loan_to_value"))),
        "report_text": F.concat_ws(NEXT_LINE, *report),
    })
