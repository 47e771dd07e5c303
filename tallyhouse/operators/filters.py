"""Optional filters that compare a plain column with a typed literal to allow predicate pushdown.

A parameter that is ``None`` or an empty string disables its filter; 0 is a valid filter value.
"""

from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, like, lit, lower

from tallyhouse.functions.basics import any_of
from tallyhouse.functions.text import search_pattern
from tallyhouse.functions.times import timestamp_literal

TimeBound = str | date | datetime | None
AmountBound = str | int | float | Decimal | None

TRAILING_DAYS = 30


def _is_provided(value: object) -> bool:
    return value is not None and value != ""


def filter_equals(rows: DataFrame, **wanted: object) -> DataFrame:
    """Keep rows that match every provided ``column=value`` pair."""
    for name, value in wanted.items():
        if _is_provided(value):
            rows = rows.where(col(name) == value)
    return rows


def matches_pattern(pattern: Column, *columns: str) -> Column:
    """Return whether any of the lowercased columns matches a ``search_pattern``."""
    return any_of(like(lower(name), pattern) for name in columns)


def search_text(rows: DataFrame, term: str | None, *columns: str) -> DataFrame:
    """Keep rows with ``term`` in any of ``columns``. Case-insensitive; supports SQL wildcards."""
    if not _is_provided(term):
        return rows
    return rows.where(matches_pattern(search_pattern(lit(term)), *columns))


def _parse_time_bound(bound: str | date | datetime) -> datetime:
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound)
    if not isinstance(bound, datetime):
        return datetime.combine(bound, time())
    if bound.tzinfo:
        raise ValueError(f"stored times have no zone, so {bound} cannot bound them")
    return bound


def _parse_amount_bound(bound: str | int | float | Decimal) -> Decimal:
    try:
        amount = Decimal(str(bound))
    except InvalidOperation:
        raise ValueError(f"{bound!r} is not an amount") from None
    if not amount.is_finite() or amount < 0:
        raise ValueError(f"an amount bound must be 0 or more, not {bound!r}")
    return amount


def _filter_range(
    rows: DataFrame,
    column: str,
    bounds: tuple,
    parse: Callable,
    to_literal: Callable[..., Column],
) -> DataFrame:
    low, high = (parse(bound) if _is_provided(bound) else None for bound in bounds)
    if low is not None and high is not None and low > high:
        raise ValueError(
            f"the range of {column} starts at {low}, after its end at {high}"
        )
    if low is not None:
        rows = rows.where(col(column) >= to_literal(low))
    if high is not None:
        rows = rows.where(col(column) <= to_literal(high))
    return rows


def filter_time_range(
    rows: DataFrame, column: str, start: TimeBound, end: TimeBound
) -> DataFrame:
    """Keep rows in an inclusive time range. A date-only bound means midnight, even for ``end``.

    Raises:
        ValueError: if a bound cannot be parsed or ``start`` is after ``end``.
    """
    return _filter_range(
        rows, column, (start, end), _parse_time_bound, timestamp_literal
    )


def filter_months(
    rows: DataFrame, column: str, start: TimeBound, end: TimeBound
) -> DataFrame:
    """Keep rows whose month (a ``yyyy-MM`` string) may overlap the time range."""
    month = col(column)
    if _is_provided(start):
        # Years after 9999 start with a plus sign, which sorts before every digit.
        start_month = _parse_time_bound(start).isoformat()[:7]
        rows = rows.where(month.between(start_month, "9999-12") | month.startswith("+"))
    if _is_provided(end):
        rows = rows.where(month <= _parse_time_bound(end).isoformat()[:7])
    return rows


def filter_amount_range(
    rows: DataFrame, column: str, minimum: AmountBound, maximum: AmountBound
) -> DataFrame:
    """Keep rows in an inclusive amount range.

    Raises:
        ValueError: if a bound is negative or non-numeric, or ``minimum`` exceeds ``maximum``.
    """
    return _filter_range(rows, column, (minimum, maximum), _parse_amount_bound, lit)


def filter_days(
    rows: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows dated from ``start`` through ``end``, including both days in full."""
    if end is not None:
        rows = rows.where(col(column) < timestamp_literal(end + timedelta(days=1)))
    return filter_time_range(rows, column, start, None)


def filter_on_day(rows: DataFrame, column: str, day: date) -> DataFrame:
    """Keep rows that fall on the given calendar day."""
    return filter_days(rows, column, day, day)


def filter_trailing_days(
    rows: DataFrame, column: str, today: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Keep rows since midnight ``days`` days before ``today``, including future-dated rows."""
    return filter_days(rows, column, today - timedelta(days=days), None)
