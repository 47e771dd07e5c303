"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.text import NUMBER, full_match
from tallyhouse.schema import MONEY, MONEY_TOTAL


def coalesce_money(total: Column) -> Column:
    """Cast a total to ``MONEY_TOTAL``, replacing null with 0.00."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column, where: Column | None = None) -> Column:
    """Sum amounts across rows, optionally filtered by ``where``, returning 0.00 instead of null."""
    return coalesce_money(F.sum(amount if where is None else when(where, amount)))


def is_credit(transaction_type: Column) -> Column:
    """Return whether the type is ``credit``. Transfers, unknown types and nulls are outflows."""
    return transaction_type.eqNullSafe("credit")


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """Negate the amount for non-credit transactions, matching the sign shown in the portal."""
    return when(is_credit(transaction_type), amount).otherwise(-amount)


def strict_decimal(text: Column, kind: DecimalType = MONEY) -> Column:
    """Parse a plain decimal string, rounding half away from zero; null if invalid or too large."""
    return when(full_match(text, NUMBER), text.try_cast(kind))


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to an integer: money to cents, a percentage to basis points."""
    return (value * 100).cast("bigint")


def from_cents(cents: Column, kind: DecimalType = MONEY) -> Column:
    """Convert integer cents to a decimal amount, returning null on overflow."""
    return (cents.cast("decimal(25,0)") * lit("0.01").cast("decimal(2,2)")).try_cast(
        kind
    )
