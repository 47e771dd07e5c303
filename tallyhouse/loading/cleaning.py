"""Clean raw extracts into stored tables.

Cleaning has three steps, and the result depends on their order:

1. ``standardise`` normalises values and keeps every row.
2. ``get_load_candidates`` drops transactions without a positive amount.
3. ``clean`` deduplicates the remaining rows by business key, keeping the lowest id.

Other invalid data passes through so that the quality checks can report it.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.loans import loan_duration, monthly_instalment
from tallyhouse.operators import cleanse
from tallyhouse.operators.dedupe import dedupe_by_key, dedupe_in_place, dedupe_selection
from tallyhouse.schema import (
    BUSINESS_KEYS,
    CUSTOMER_STATUS_CODES,
    DEFAULT_CURRENCY,
    STORED_SCHEMAS,
    Bank,
)


def _standardise_customers(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumnRenamed("status_code", "status")
        .transform(cleanse.decode_codes, "status", CUSTOMER_STATUS_CODES)
        .transform(cleanse.uppercase, "name")
        .transform(cleanse.parse_dates, "date_of_birth")
    )


def _fill_default_currency(rows: DataFrame) -> DataFrame:
    return cleanse.fill_default(rows, "currency", DEFAULT_CURRENCY)


def _standardise_loans(rows: DataFrame) -> DataFrame:
    instalment = monthly_instalment(
        col("principal_amount"), col("interest_rate"), col("loan_duration_days")
    )
    return (
        cleanse.parse_dates(rows, "start_date", "end_date")
        .withColumn(
            "loan_duration_days", loan_duration(col("start_date"), col("end_date"))
        )
        .withColumn("emi_amount", instalment)
    )


_STANDARDISERS = {
    "customers": _standardise_customers,
    "accounts": _fill_default_currency,
    "transactions": _fill_default_currency,
    "loans": _standardise_loans,
}


def standardise(table: str, raw: DataFrame) -> DataFrame:
    """Convert raw values to their stored form, preserving all rows and any extra columns."""
    return _STANDARDISERS[table](cleanse.trim_strings(raw))


def get_load_candidates(table: str, raw: DataFrame) -> DataFrame:
    """Return the standardised rows that are eligible for loading, before deduplication."""
    return standardise(
        table, cleanse.filter_positive(raw) if table == "transactions" else raw
    )


def clean(
    table: str, raw: DataFrame, keep_null_keys: bool = False, in_place: bool = False
) -> DataFrame:
    """Clean one raw extract into its stored schema, shuffling its rows at most once.

    Rows with a null business key are deduplicated to one row, unless ``keep_null_keys`` is set.

    Args:
        in_place: find duplicate keys eagerly and shuffle only their rows. This scans ``raw``
            several times, but is worthwhile when a large table is later shuffled by another key.
    """
    rows = get_load_candidates(table, raw)
    if table in BUSINESS_KEYS:
        dedupe = dedupe_in_place if in_place else dedupe_by_key
        rows = dedupe(rows, BUSINESS_KEYS[table], keep_null_keys=keep_null_keys)
    return rows.to(STORED_SCHEMAS[table])


def clean_where(
    table: str, raw: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``row_filter(clean(table, raw))`` with the row-level filter pushed down to the scan.

    Spark cannot push the filter down itself, because deduplication may keep a row that fails the
    filter over one that passes it.
    """
    if table not in BUSINESS_KEYS:
        return row_filter(clean(table, raw))
    rows = get_load_candidates(table, raw)
    return dedupe_selection(row_filter(rows), BUSINESS_KEYS[table], among=rows).to(
        STORED_SCHEMAS[table]
    )


def clean_bank(
    raw: Bank, keep_null_keys: bool = False, in_place: Collection[str] = ()
) -> Bank:
    """Clean all four extracts, using in-place deduplication for the tables in ``in_place``."""
    return Bank.of(
        lambda table: clean(table, raw[table], keep_null_keys, table in in_place)
    )
