"""Loan calculations. Months are 30 days long and rates are annual percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, try_divide, when

from tallyhouse.schema import MONEY

DAYS_PER_INSTALMENT = 30


def loan_duration(start_date: Column, end_date: Column) -> Column:
    """Return the loan term in days, negative if the end date precedes the start date."""
    return datediff(end_date, start_date)


def instalment_count(duration_days: Column) -> Column:
    """Return the number of whole months in the loan term."""
    return (duration_days / DAYS_PER_INSTALMENT).cast("int")


def monthly_instalment(
    principal: Column, annual_rate: Column, duration_days: Column
) -> Column:
    """Compute the equated monthly instalment with the annuity formula, rounding once to cents.

    Returns 0.00 if the term is null or shorter than a month. Returns null if the result overflows
    or is undefined, e.g. for a zero rate.
    """
    months = instalment_count(duration_days)
    monthly_rate = annual_rate.cast("double") / 12 / 100
    growth = F.pow(1 + monthly_rate, months)
    instalment = try_divide(
        principal.cast("double") * monthly_rate * growth, growth - 1
    )
    return when(months > 0, instalment).otherwise(0).try_cast(MONEY)


def repayment_percentage(principal: Column, outstanding: Column) -> Column:
    """Return the percentage of principal repaid, to two decimals; negative if the debt grew."""
    return try_divide((principal - outstanding) * 100, principal).cast("decimal(20,2)")
