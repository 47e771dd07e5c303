"""Shuffle-free, row-level cleansing steps for chaining with ``DataFrame.transform``."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, upper
from pyspark.sql.types import StructType

from tallyhouse.functions.text import is_loose_email, is_strict_email
from tallyhouse.functions.times import DAY_FIRST_FORMAT, strict_date, timestamp_literal


def trim_strings(rows: DataFrame) -> DataFrame:
    """Trim spaces from every string column. Tabs are preserved; all-space values become empty."""
    return rows.withColumns(
        {name: trim(name) for name, dtype in rows.dtypes if dtype == "string"}
    )


def uppercase(rows: DataFrame, *columns: str) -> DataFrame:
    """Convert columns to upper case using full Unicode case mapping."""
    return rows.withColumns({name: upper(name) for name in columns})


def parse_dates(
    rows: DataFrame, *columns: str, pattern: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Parse string columns as dates using ``pattern``. Invalid values become null."""
    return rows.withColumns({name: strict_date(col(name), pattern) for name in columns})


def decode_codes(
    rows: DataFrame, column: str, labels: Mapping[int | str, str]
) -> DataFrame:
    """Map codes to labels. Unknown codes are kept as strings for the quality rules to report."""
    as_string = rows.withColumn(column, col(column).cast("string"))
    return as_string.replace(
        {str(code): label for code, label in labels.items()}, subset=column
    )


def fill_default(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Replace nulls with ``value``. Empty strings are left unchanged."""
    return rows.withColumn(column, coalesce(column, lit(value)))


def filter_positive(rows: DataFrame, column: str = "amount") -> DataFrame:
    """Drop rows whose value is null, zero or negative."""
    return rows.where(col(column) > 0)


def flag_email(rows: DataFrame, column: str = "email") -> DataFrame:
    """Add ``email_valid`` and ``email_valid_loose``, both null for a null address."""
    email = col(column)
    return rows.withColumns(
        {
            "email_valid": is_strict_email(email),
            "email_valid_loose": is_loose_email(email),
        }
    )


def add_load_timestamp(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set the audit column ``loaded_at``.

    The timestamp is captured once at call time, so every action on the result sees the same value.
    """
    return rows.withColumn("loaded_at", timestamp_literal(loaded_at or datetime.now()))


def add_missing_columns(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing = set(rows.columns)
    missing = (
        value.alias(name) for name, value in defaults.items() if name not in existing
    )
    return rows.select("*", *missing)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly.

    Extra columns are dropped. Missing columns and values that cannot be cast become null.
    """
    existing = set(rows.columns)
    return rows.select(
        *(
            (col(field.name) if field.name in existing else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
