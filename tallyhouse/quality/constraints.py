"""Validation of whole tables against the bank's database constraints.

A database fails on the first invalid row. These jobs report every violation, as ``table_name``,
``id``, ``constraint_name`` and ``code``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit, when

from tallyhouse.functions.basics import any_of, make_struct
from tallyhouse.functions.times import end_of_day, timestamp_literal
from tallyhouse.operators.cleanse import trim_strings
from tallyhouse.operators.dedupe import distinct_rows, with_repeats
from tallyhouse.operators.joins import (
    filter_by_parent,
    find_suspect_foreign_keys,
    find_orphans,
    skew_join_condition,
    with_parent,
)
from tallyhouse.operators.reshape import (
    explode_matching_cases,
    union_with_label,
    union_all,
)
from tallyhouse.schema import (
    BUSINESS_KEYS,
    INTEREST_RATE_RANGE,
    FOREIGN_KEYS,
    STATUSES,
    TABLES,
    TYPE_COLUMNS,
    TYPES,
    Bank,
)


class RejectionCode:
    """Reason codes for rejected rows."""

    CHECK = "CHECK_VIOLATION"
    DUPLICATE = "DUPLICATE_ENTRY"
    FOREIGN_KEY = "FOREIGN_KEY_VIOLATION"
    NOT_A_NUMBER = "NOT_A_NUMBER"
    NOT_NULL = "NOT_NULL_VIOLATION"
    WIDTH = "WIDTH_VIOLATION"


# The columns declared NOT NULL.
REQUIRED_COLUMNS = {
    "customers": ("name", "email", "phone", "date_of_birth", "status"),
    "accounts": (
        "customer_id",
        "account_number",
        "account_type",
        "balance",
        "status",
        "opened_date",
    ),
    "transactions": (
        "account_id",
        "transaction_type",
        "amount",
        "transaction_date",
        "status",
    ),
    "loans": (
        "customer_id",
        "loan_type",
        "principal_amount",
        "outstanding_amount",
        "interest_rate",
        "start_date",
        "end_date",
        "status",
    ),
}

# The declared widths of string columns, in characters.
COLUMN_WIDTHS = {
    "customers": {"name": 100, "email": 150, "phone": 20, "status": 20},
    "accounts": {"account_number": 20, "account_type": 20, "currency": 3, "status": 20},
    "transactions": {
        "transaction_type": 20,
        "currency": 3,
        "description": 255,
        "status": 20,
        "reference_id": 50,
    },
    "loans": {"loan_type": 30, "status": 20},
}


def _value_checks(table: str, today: date) -> dict[str, Column]:
    """Return the CHECK constraints by column. As in SQL, a check that evaluates to null passes."""
    checks = {"status": col("status").isin(*STATUSES[table])}
    if table in TYPES:
        checks[TYPE_COLUMNS[table]] = col(TYPE_COLUMNS[table]).isin(*TYPES[table])
    match table:
        case "customers":
            checks["date_of_birth"] = col("date_of_birth") < today
        case "accounts":
            checks["balance"] = when(
                col("account_type") == "savings", col("balance") >= 0
            )
        case "transactions":
            max_timestamp = timestamp_literal(end_of_day(today))
            checks["amount"] = col("amount") > 0
            checks["transaction_date"] = col("transaction_date") <= max_timestamp
        case "loans":
            checks["principal_amount"] = col("principal_amount") > 0
            checks["outstanding_amount"] = col("outstanding_amount") >= 0
            checks["interest_rate"] = col("interest_rate").between(*INTEREST_RATE_RANGE)
            checks["end_date"] = col("end_date") > col("start_date")
    return checks


def _check_violation_conditions(table: str, today: date) -> dict[str, Column]:
    return {name: ~is_valid for name, is_valid in _value_checks(table, today).items()}


def _null_violation_conditions(table: str) -> dict[str, Column]:
    return {name: col(name).isNull() for name in ("id", *REQUIRED_COLUMNS[table])}


def _width_violation_conditions(table: str) -> dict[str, Column]:
    return {name: length(name) > width for name, width in COLUMN_WIDTHS[table].items()}


def row_violation_conditions(table: str, today: date) -> dict[str, Column]:
    """Map each row-level rejection code to the condition that triggers it."""
    return {
        RejectionCode.CHECK: any_of(_check_violation_conditions(table, today).values()),
        RejectionCode.NOT_NULL: any_of(_null_violation_conditions(table).values()),
        RejectionCode.WIDTH: any_of(_width_violation_conditions(table).values()),
    }


def _find_violations(
    bank: Bank,
    code: str,
    get_conditions: Callable[[str], dict[str, Column]],
    **detail_builders: Callable[[str], Column],
) -> DataFrame:
    """Scan each table once for ``get_conditions`` matches, adding ``detail_builders`` columns."""

    def build_violation(column: str) -> Column:
        details = {
            name: build_detail(column) for name, build_detail in detail_builders.items()
        }
        return make_struct(constraint_name=column, code=code, **details)

    def scan_table(table: str) -> DataFrame:
        cases = [
            (condition, build_violation(column))
            for column, condition in get_conditions(table).items()
        ]
        return explode_matching_cases(bank[table], ["id"], cases)

    return union_with_label({table: scan_table(table) for table in TABLES})


def null_violations(bank: Bank) -> DataFrame:
    """Return all NOT NULL constraint violations."""
    return _find_violations(bank, RejectionCode.NOT_NULL, _null_violation_conditions)


def check_violations(bank: Bank, today: date) -> DataFrame:
    """Return all violations of the fifteen CHECK constraints."""
    return _find_violations(
        bank,
        RejectionCode.CHECK,
        lambda table: _check_violation_conditions(table, today),
    )


def width_violations(bank: Bank) -> DataFrame:
    """Report every string that exceeds its column width, with its ``value_length``."""
    return _find_violations(
        bank, RejectionCode.WIDTH, _width_violation_conditions, value_length=length
    )


def key_violations(raw: Bank) -> DataFrame:
    """Return every id with a duplicate primary or business key, and the key's occurrence count.

    This takes the raw tables, because cleaning hides duplicates. Nulls never count as duplicates.
    """

    def find_duplicate_keys(table: str) -> DataFrame:
        trimmed = trim_strings(raw[table])
        id_counts = trimmed.groupBy("id").agg(count("id").alias("occurrences"))
        duplicates = {"id": id_counts.where(col("occurrences") > 1)}
        if table in BUSINESS_KEYS:
            key = BUSINESS_KEYS[table]
            key_counts = distinct_rows(trimmed.select("id", key).dropna(subset=key))
            duplicates[key] = with_repeats(key_counts, key, weight=col("copies"))
        return union_with_label(duplicates, "constraint_name").select(
            "id",
            "constraint_name",
            lit(RejectionCode.DUPLICATE).alias("code"),
            "occurrences",
        )

    return union_with_label({table: find_duplicate_keys(table) for table in TABLES})


def orphan_rows(bank: Bank, raw: Bank) -> DataFrame:
    """Return every child row whose parent is missing.

    The ``cause`` is ``dropped`` if the parent exists in the raw extract, and ``unknown`` otherwise.
    Foreign keys are checked eagerly, and only rows with suspect keys are joined.
    """

    def find_table_orphans(table: str) -> DataFrame:
        foreign_key, parent = FOREIGN_KEYS[table]
        children = bank[table].select("id", foreign_key)
        candidates, _ = find_suspect_foreign_keys(
            children, foreign_key, bank[parent]
        ).split(children, foreign_key)
        orphans = find_orphans(candidates, foreign_key, bank[parent])
        raw_parent_ids = raw[parent].select(col("id").alias("delivered")).distinct()
        cause = when(col("delivered").isNull(), "unknown").otherwise("dropped")
        return orphans.join(
            raw_parent_ids, skew_join_condition(foreign_key, "delivered"), "left"
        ).select(
            "id",
            lit(foreign_key).alias("constraint_name"),
            lit(RejectionCode.FOREIGN_KEY).alias("code"),
            col(foreign_key).alias("parent_id"),
            cause.alias("cause"),
        )

    return union_with_label(
        {table: find_table_orphans(table) for table in FOREIGN_KEYS}
    )


def cross_table_conflicts(bank: Bank) -> DataFrame:
    """Return rows inconsistent with their account or customer, even if all constraints pass."""
    enriched_transactions = with_parent(
        bank.transactions,
        "account_id",
        bank.accounts,
        opened="opened_date",
        kept_in="currency",
    )
    conflict_conditions = {
        "before_opening": col("transaction_date").cast("date") < col("opened"),
        "other_currency": col("currency") != col("kept_in"),
    }
    cases = [
        (condition, make_struct(conflict=name, parent_id=col("account_id")))
        for name, condition in conflict_conditions.items()
    ]
    active_holdings = union_with_label(
        {
            table: bank[table]
            .where(col("status") == "active")
            .select("id", "customer_id")
            for table in ("accounts", "loans")
        }
    )
    blocked_customers = bank.customers.where(col("status") == "blocked")
    holding_conflicts = filter_by_parent(
        active_holdings, "customer_id", blocked_customers
    ).select(
        "table_name",
        "id",
        lit("blocked_owner").alias("conflict"),
        col("customer_id").alias("parent_id"),
    )
    transaction_conflicts = union_with_label(
        {"transactions": explode_matching_cases(enriched_transactions, ["id"], cases)}
    )
    return union_all([transaction_conflicts, holding_conflicts])
