"""Generate the four raw extracts. Each row is derived deterministically from the seed and its id."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    format_string,
    initcap,
    lit,
    lower,
    make_dt_interval,
    when,
)

from tallyhouse.functions.draws import RandomGenerator
from tallyhouse.functions.times import DAY_FIRST_FORMAT, end_of_day, timestamp_literal
from tallyhouse.schema import FOREIGN_KEYS, RAW_SCHEMAS, TYPES, Bank

STANDARD_SIZES = {
    "customers": 10_000,
    "accounts": 25_000,
    "transactions": 500_000,
    "loans": 8_000,
}

# Value distributions, in percent.
_STATUS_CODE_SHARES = {1: 80, 2: 15, 3: 5}
_ACCOUNT_CURRENCY_SHARES = {"USD": 85, "EUR": 5, "GBP": 5, None: 5}
_ACCOUNT_STATUS_SHARES = {"active": 75, "dormant": 15, "closed": 10}
_TRANSACTION_CURRENCY_SHARES = {"USD": 90, "EUR": 5, "GBP": 5}
_TRANSACTION_STATUS_SHARES = {"completed": 85, "pending": 8, "failed": 5, "reversed": 2}
_LOAN_STATUS_SHARES = {"active": 70, "closed": 20, "defaulted": 5, "restructured": 5}

# (min, max) amounts for each account type and loan type.
_BALANCES = {
    "savings": (100, 50_000),
    "current": (-10_000, 100_000),
    "fixed_deposit": (10_000, 500_000),
}
_PRINCIPALS = {
    "home": (100_000, 500_000),
    "personal": (1_000, 50_000),
    "auto": (10_000, 50_000),
    "education": (5_000, 100_000),
}

# Names and places are built from syllables to avoid matching real people or addresses.
_SYLLABLES = "ab bex cy dov esk fua gim hox ire juk kle lum myr nef oth pra qui rud syl tev".split()
_STREET_KINDS = ["Street", "Road", "Lane", "Avenue", "Square"]
_PURPOSES = {
    "credit": ["Salary from", "Refund from", "Interest paid by", "Deposit from"],
    "debit": [
        "Card payment to",
        "Bill settled with",
        "Cash withdrawal near",
        "Fee charged by",
    ],
    "transfer": ["Standing order for", "Wire sent to", "Savings moved to"],
}

_ROWS_PER_TASK = 1_000_000
_DAYS_PER_YEAR = 365


def _random_word(draws: RandomGenerator, name: str) -> Column:
    return initcap(concat(*(draws.choice(f"{name}{n}", _SYLLABLES) for n in range(3))))


def _prefixed_id(prefix: str, digits: int) -> Column:
    return format_string(f"{prefix}%0{digits}d", "id")


def _random_past_date(
    draws: RandomGenerator, name: str, today: date, min_days: int, max_days: int
) -> Column:
    return date_sub(lit(today), draws.integer(name, min_days, max_days).cast("int"))


def _random_past_timestamp(
    draws: RandomGenerator, name: str, today: date, max_days: int
) -> Column:
    offset_seconds = draws.integer(name, 0, max_days * 24 * 60 * 60 - 1)
    return timestamp_literal(end_of_day(today)) - make_dt_interval(secs=offset_seconds)


def _value_by_type(type_col: str, values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(col(type_col) == type_name, value)
            for type_name, value in values.items()
        )
    )


def _generate_customers(
    ids: DataFrame, draws: RandomGenerator, today: date
) -> DataFrame:
    names_df = ids.withColumns(
        {part: _random_word(draws, part) for part in ("given", "family")}
    )
    birth_date = _random_past_date(
        draws, "born", today, 18 * (_DAYS_PER_YEAR + 1), 80 * _DAYS_PER_YEAR
    )
    address = format_string(
        "%d %s %s, %s",
        draws.integer("house", 1, 400),
        _random_word(draws, "street"),
        draws.choice("street_kind", _STREET_KINDS),
        _random_word(draws, "town"),
    )
    return names_df.withColumns(
        {
            "name": concat_ws(" ", "given", "family"),
            "email": lower(
                format_string("%s.%s%d@example.org", "given", "family", "id")
            ),
            "phone": format_string("999%09d", draws.integer("phone", 0, 10**9 - 1)),
            "address": address,
            "date_of_birth": date_format(birth_date, DAY_FIRST_FORMAT),
            "status_code": draws.weighted("status", _STATUS_CODE_SHARES),
            "created_date": _random_past_timestamp(
                draws, "created", today, 5 * _DAYS_PER_YEAR
            ),
            "kyc_verified": draws.choice("verified", [True, False]),
        }
    )


def _generate_accounts(
    ids: DataFrame, draws: RandomGenerator, today: date
) -> DataFrame:
    balances = {
        account_type: draws.amount("balance", *bounds)
        for account_type, bounds in _BALANCES.items()
    }
    return ids.withColumn(
        "account_type", draws.choice("type", TYPES["accounts"])
    ).withColumns(
        {
            "account_number": _prefixed_id("ACC", 10),
            "balance": _value_by_type("account_type", balances),
            "currency": draws.weighted("currency", _ACCOUNT_CURRENCY_SHARES),
            "status": draws.weighted("status", _ACCOUNT_STATUS_SHARES),
            "opened_date": _random_past_date(
                draws, "opened", today, 0, 10 * _DAYS_PER_YEAR
            ),
        }
    )


def _generate_transactions(
    ids: DataFrame, draws: RandomGenerator, today: date
) -> DataFrame:
    purposes = {
        txn_type: draws.choice("purpose", phrases)
        for txn_type, phrases in _PURPOSES.items()
    }
    purpose = _value_by_type("transaction_type", purposes)
    transactions_df = ids.withColumn(
        "transaction_type", draws.choice("type", TYPES["transactions"])
    )
    return transactions_df.withColumns(
        {
            "amount": draws.amount("amount", 10, 10_000),
            "currency": draws.weighted("currency", _TRANSACTION_CURRENCY_SHARES),
            "transaction_date": _random_past_timestamp(
                draws, "posted", today, 2 * _DAYS_PER_YEAR
            ),
            "description": concat_ws(" ", purpose, _random_word(draws, "party")),
            "status": draws.weighted("status", _TRANSACTION_STATUS_SHARES),
            "reference_id": _prefixed_id("TXN", 12),
        }
    )


def _generate_loans(ids: DataFrame, draws: RandomGenerator, today: date) -> DataFrame:
    principals = {
        loan_type: draws.amount("principal", *bounds)
        for loan_type, bounds in _PRINCIPALS.items()
    }
    principal = _value_by_type("loan_type", principals)
    start_date = _random_past_date(draws, "start", today, 0, 10 * _DAYS_PER_YEAR)
    end_date = date_add(
        start_date, (draws.integer("years", 5, 30) * _DAYS_PER_YEAR).cast("int")
    )
    return ids.withColumn(
        "loan_type", draws.choice("type", TYPES["loans"])
    ).withColumns(
        {
            "principal_amount": principal,
            "outstanding_amount": principal * draws.fraction("unpaid"),
            "interest_rate": draws.amount("rate", 3, 15),
            "start_date": date_format(start_date, DAY_FIRST_FORMAT),
            "end_date": date_format(end_date, DAY_FIRST_FORMAT),
            "status": draws.weighted("status", _LOAN_STATUS_SHARES),
        }
    )


_GENERATORS = {
    "customers": _generate_customers,
    "accounts": _generate_accounts,
    "transactions": _generate_transactions,
    "loans": _generate_loans,
}


def generate_bank(
    spark: SparkSession,
    today: date,
    row_counts: Mapping[str, int] | None = None,
    seed: int = 42,
) -> Bank:
    """Generate four raw extracts that meet all constraints, with ids from 1 and valid foreign keys.

    Args:
        row_counts: per-table overrides for the row counts in ``STANDARD_SIZES``.
    """
    row_counts = {**STANDARD_SIZES, **(row_counts or {})}

    def generate_table(table: str) -> DataFrame:
        draws = RandomGenerator(seed, table)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, row_counts[table] // _ROWS_PER_TASK
        )
        ids = spark.range(1, row_counts[table] + 1, numPartitions=num_partitions)
        if table in FOREIGN_KEYS:
            foreign_key, parent_table = FOREIGN_KEYS[table]
            if row_counts[table] and not row_counts[parent_table]:
                raise ValueError(f"there can be no {table} without {parent_table}")
            ids = ids.withColumn(
                foreign_key, draws.integer("parent", 1, row_counts[parent_table])
            )
        return _GENERATORS[table](ids, draws, today).to(RAW_SCHEMAS[table])

    return Bank.of(generate_table)
