"""The bank's data model: schemas, keys, relationships and allowed values for its four tables.

customers 1--< accounts 1--< transactions
customers 1--< loans
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
ANNUAL_PERCENT = DecimalType(5, 2)

# In dependency order: parent tables come before their children.
TABLES = ("customers", "accounts", "transactions", "loans")


def struct_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


ACCOUNT_VALUES = {
    "customer_id": ID,
    "account_number": TEXT,
    "account_type": TEXT,
    "balance": MONEY,
    "currency": TEXT,
    "status": TEXT,
    "opened_date": DATE,
}

TRANSACTION_VALUES = {
    "account_id": ID,
    "transaction_type": TEXT,
    "amount": MONEY,
    "currency": TEXT,
    "transaction_date": TIMESTAMP,
    "description": TEXT,
    "status": TEXT,
}

_CONTACT_FIELDS = {"name": TEXT, "email": TEXT, "phone": TEXT, "address": TEXT}

_LOAN_TERMS = {
    "customer_id": ID,
    "loan_type": TEXT,
    "principal_amount": MONEY,
    "outstanding_amount": MONEY,
    "interest_rate": ANNUAL_PERCENT,
}

# Schemas of the source system extracts, in which day-first dates are still strings.
RAW_SCHEMAS = {
    "customers": struct_of(
        id=ID,
        **_CONTACT_FIELDS,
        date_of_birth=TEXT,
        status_code=IntegerType(),
        created_date=TIMESTAMP,
        kyc_verified=BooleanType(),
    ),
    "accounts": struct_of(id=ID, **ACCOUNT_VALUES),
    "transactions": struct_of(id=ID, **TRANSACTION_VALUES, reference_id=TEXT),
    "loans": struct_of(
        id=ID, **_LOAN_TERMS, start_date=TEXT, end_date=TEXT, status=TEXT
    ),
}

STORED_SCHEMAS = {
    "customers": struct_of(
        id=ID,
        **_CONTACT_FIELDS,
        date_of_birth=DATE,
        status=TEXT,
        created_date=TIMESTAMP,
        kyc_verified=BooleanType(),
    ),
    "accounts": RAW_SCHEMAS["accounts"],
    "transactions": RAW_SCHEMAS["transactions"],
    "loans": struct_of(
        id=ID,
        **_LOAN_TERMS,
        start_date=DATE,
        end_date=DATE,
        status=TEXT,
        loan_duration_days=IntegerType(),
        emi_amount=MONEY,
    ),
}

# Each table's business (natural) key, separate from its id. Loans have none.
BUSINESS_KEYS = {
    "customers": "email",
    "accounts": "account_number",
    "transactions": "reference_id",
}


class ForeignKey(NamedTuple):
    """A foreign key: ``column`` references the id of the ``parent`` table."""

    column: str
    parent: str


FOREIGN_KEYS = {
    "accounts": ForeignKey("customer_id", "customers"),
    "transactions": ForeignKey("account_id", "accounts"),
    "loans": ForeignKey("customer_id", "customers"),
}

# Sort columns that define the arrival order of feed messages.
ARRIVAL_ORDER = ("received_at", "message_id")

# Default and allowed column values.
DEFAULT_CURRENCY = "USD"
CUSTOMER_STATUS_CODES = {1: "active", 2: "inactive", 3: "blocked"}
STATUSES = {
    "customers": ("active", "inactive", "blocked"),
    "accounts": ("active", "dormant", "closed"),
    "transactions": ("completed", "pending", "failed", "reversed"),
    "loans": ("active", "closed", "defaulted", "restructured"),
}
TYPES = {
    "accounts": ("savings", "current", "fixed_deposit"),
    "transactions": ("credit", "debit", "transfer"),
    "loans": ("home", "personal", "auto", "education"),
}
TYPE_COLUMNS = {
    "accounts": "account_type",
    "transactions": "transaction_type",
    "loans": "loan_type",
}
INTEREST_RATE_RANGE = (1, 30)


@dataclass(frozen=True)
class Bank:
    """A container for the four tables, either raw or cleaned."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loans: DataFrame

    @classmethod
    def of(cls, get_table: Callable[[str], DataFrame]) -> Bank:
        """Build a ``Bank`` by calling a function such as ``store.read`` with each table name."""
        return cls(*map(get_table, TABLES))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield ``(name, table)`` pairs, parent tables first."""
        return ((name, self[name]) for name in TABLES)
