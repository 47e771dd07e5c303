"""The bank's 28 standard data quality rules, and a parser for suites defined in JSON."""

import json
from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from tallyhouse.functions.times import end_of_day
from tallyhouse.quality.rules import (
    Between,
    InSet,
    NotNull,
    PairGreater,
    Regex,
    RowCount,
    Rule,
    Suite,
    Unique,
)
from tallyhouse.schema import INTEREST_RATE_RANGE, STATUSES, TABLES, TYPES

# Expected (min, max) row counts for a full load.
EXPECTED_ROWS = {
    "customers": (9_000, 11_000),
    "accounts": (22_000, 28_000),
    "transactions": (450_000, 550_000),
    "loans": (7_000, 9_000),
}

_ONE_CENT = Decimal("0.01")
_PHONE = "[0-9]{7,15}"

_RULE_KINDS = {
    rule.kind: rule
    for rule in (RowCount, NotNull, InSet, Between, Unique, Regex, PairGreater)
}


def standard_suites(
    cutoff_date: date, expected_rows: Mapping[str, tuple[int, int]] | None = None
) -> dict[str, Suite]:
    """Build the standard rule suite for each table.

    Args:
        cutoff_date: the latest valid date of birth or transaction date, inclusive.
        expected_rows: per-table row count bounds that override ``EXPECTED_ROWS``.
    """
    rules = {
        "customers": [
            NotNull("email"),
            NotNull("name"),
            InSet("status", STATUSES["customers"]),
            Between("date_of_birth", high=cutoff_date),
            Unique("email"),
            Regex("phone", _PHONE),
        ],
        "accounts": [
            NotNull("account_number"),
            InSet("account_type", TYPES["accounts"]),
            InSet("status", STATUSES["accounts"]),
            Between("balance", low=0),
            Unique("account_number"),
        ],
        "transactions": [
            Between("amount", low=_ONE_CENT),
            InSet("transaction_type", TYPES["transactions"]),
            InSet("status", STATUSES["transactions"]),
            Between("transaction_date", high=end_of_day(cutoff_date)),
            Unique("reference_id"),
            NotNull("account_id"),
        ],
        "loans": [
            Between("interest_rate", *INTEREST_RATE_RANGE),
            Between("principal_amount", low=_ONE_CENT),
            NotNull("outstanding_amount"),
            InSet("status", STATUSES["loans"]),
            InSet("loan_type", TYPES["loans"]),
            PairGreater("end_date", than="start_date"),
            NotNull("loan_duration_days", category="computed_fields"),
        ],
    }
    row_bounds = {**EXPECTED_ROWS, **(expected_rows or {})}
    return {
        table: Suite(table, [RowCount(*row_bounds[table]), *rules[table]])
        for table in rules
    }


def parse_suites(json_text: str) -> dict[str, Suite]:
    """Parse suites from JSON that maps table names to lists of rules.

    Each entry gives the rule kind and its constructor arguments. Dates and times are ISO strings::

        {"loans": [{"rule": "between", "column": "interest_rate", "low": 1, "high": 30}]}
    """

    def parse_rule(rule: str, **kwargs: object) -> Rule:
        if rule not in _RULE_KINDS:
            raise ValueError(
                f"unknown rule {rule!r}; choose from {', '.join(_RULE_KINDS)}"
            )
        return _RULE_KINDS[rule](**kwargs)

    def parse_suite(table: str, rule_specs: list[dict]) -> Suite:
        if table not in TABLES or not rule_specs:
            raise ValueError(
                f"{table!r} is not one of the bank's tables, or has no rules"
            )
        return Suite(table, [parse_rule(**spec) for spec in rule_specs])

    config = json.loads(json_text, parse_float=Decimal)
    return {
        table: parse_suite(table, rule_specs) for table, rule_specs in config.items()
    }
