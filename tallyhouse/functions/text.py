"""String matching, validation and normalization expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    when,
)

# Email pattern used at load time. In Java regexes, "$" also matches before a final line break.
STRICT_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Characters that browsers treat as whitespace, which the portal's email validation rejects.
_WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"

INTEGER = r"-?[0-9]{1,18}"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"

_MIN_PHONE_DIGITS = 7


def full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text``, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_strict_email(email: Column) -> Column:
    """Validate an email for loading: ASCII only, with a top-level domain of two or more letters."""
    return email.rlike(STRICT_EMAIL)


def is_loose_email(email: Column) -> Column:
    """Validate an email for the portal: no whitespace, one ``@``, and a dot inside the domain."""
    return ~email.rlike(_WHITE_SPACE) & full_match(email, r"[^@]++@[^@][^@.]*+\.[^@]++")


def phone_digits(phone: Column) -> Column:
    """Strip non-digits and leading zeros from a phone number; null if too few digits remain."""
    digits = ltrim(regexp_replace(phone, "[^0-9]", ""), lit("0"))
    return when(length(digits) >= _MIN_PHONE_DIGITS, digits)


def search_pattern(term: Column) -> Column:
    """Build a lower-case ``LIKE`` pattern that matches ``term`` as a substring.

    ``%`` and ``_`` in the term remain wildcards. The term may escape any character, but Spark only
    accepts a backslash before a wildcard or another backslash, so other backslashes are removed.
    """
    pattern = concat(lit("%"), lower(term), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def join_with_commas(values: Column) -> Column:
    """Join an array with commas, returning an empty string for a null or empty array."""
    return concat_ws(",", values.cast("array<string>"))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
