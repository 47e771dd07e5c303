"""Display labels for reports, in US English."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    left,
    lit,
    split,
    substr,
    transform,
    upper,
    when,
)


def kyc_label(verified: Column) -> Column:
    """Return ``Verified`` if the KYC flag is true, or ``Pending`` if it is false or null."""
    return when(verified, "Verified").otherwise("Pending")


def capitalise_words(text: Column) -> Column:
    """Upper-case each word's first character. Unlike ``initcap``, leave the rest unchanged."""
    words = transform(
        split(text, " "),
        lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, " ")


def account_type_label(account_type: Column) -> Column:
    """``fixed_deposit`` as ``Fixed Deposit``; only the first underscore separates words."""
    return capitalise_words(array_join(split(account_type, "_", 2), " "))


def amount_label(prefix: Column, amount: Column) -> Column:
    """Format an amount with thousands separators and no trailing zeros, e.g. ``USD 1,234.5``."""
    return concat(prefix, call_function("format_number", amount, lit("#,##0.##")))


def rate_label(rate: Column) -> Column:
    """Format a two-decimal rate as a percentage, e.g. ``8.50%``."""
    return concat(rate.cast("string"), lit("%"))
