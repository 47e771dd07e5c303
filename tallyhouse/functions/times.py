"""Expressions for dates and timezone-naive timestamps.

Several of Spark's time functions convert a ``timestamp_ntz`` via the session time zone, which
shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
    try_to_date,
    when,
    year,
)

from tallyhouse.functions.text import full_match
from tallyhouse.schema import TIMESTAMP

DAY_FIRST_FORMAT = "dd/MM/yyyy"

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_DATE_OR_TIME = f"{ISO_TIME}|{ISO_DATE}"


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(moment.isoformat()).cast(TIMESTAMP)


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 on ``day``."""
    return datetime.combine(day, time(23, 59, 59))


def strict_date(text: Column, pattern: str = DAY_FIRST_FORMAT) -> Column:
    """Parse a date that exactly matches ``pattern``; null if invalid or outside years 1 to 9999."""
    parsed = try_to_date(text, pattern)
    return when(year(parsed).between(1, 9999), parsed)


def strict_timestamp(text: Column, shape: str = ISO_TIME) -> Column:
    """Parse a valid ISO timestamp that fully matches the regex ``shape``, or return null."""
    return when(full_match(text, shape), text.try_cast(TIMESTAMP))


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return trunc(moment.cast("date"), "month")


def month_key(moment: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring_index(moment.cast("date").cast("string"), "-", 2)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast(TIMESTAMP) + make_dt_interval(hours=hour(moment))


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")
