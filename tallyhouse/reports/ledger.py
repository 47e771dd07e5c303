"""Account ledgers, monthly statements, cash flow and duplicate posting detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.money import (
    is_credit,
    money_sum,
    signed_amount,
    coalesce_money,
)
from tallyhouse.functions.times import month_start, whole_seconds
from tallyhouse.operators import running
from tallyhouse.operators.filters import filter_days
from tallyhouse.operators.joins import with_parent

_POSTING_ORDER = ("transaction_date", "id")
_CASH_FLOW_COLUMNS = ("transaction_count", "money_in", "money_out")


def filter_settled(transactions: DataFrame) -> DataFrame:
    """Return completed transactions with a non-null ``transaction_date``."""
    return transactions.where(
        (col("status") == "completed") & col("transaction_date").isNotNull()
    )


def _aggregate_cash_flows(
    transactions: DataFrame, *group_cols: str | Column
) -> DataFrame:
    is_inflow = is_credit(col("transaction_type"))
    return transactions.groupBy(*group_cols).agg(
        count("*").alias("transaction_count"),
        money_sum(col("amount"), where=is_inflow).alias("money_in"),
        money_sum(col("amount"), where=~is_inflow).alias("money_out"),
    )


def _net_cash_flow() -> Column:
    return col("money_in") - col("money_out")


def account_ledger(transactions: DataFrame) -> DataFrame:
    """Compute entry numbers, signed amounts and a running total per account and currency.

    Transactions that are not completed are included but do not affect the running total.
    """
    entries = transactions.dropna(subset=["account_id", "transaction_date"]).select(
        "id",
        "account_id",
        "currency",
        "transaction_date",
        "status",
        signed_amount(col("transaction_type"), col("amount")).alias("signed_amount"),
    )
    settled_amount = when(col("status") == "completed", col("signed_amount"))
    ledgers = running.Sequences.of(
        entries, ["account_id", "currency"], _POSTING_ORDER
    ).measure(entry_number=running.count(), running_total=running.total(settled_amount))
    return ledgers.rows().select(
        *entries.drop("signed_amount").columns,
        "entry_number",
        "signed_amount",
        coalesce_money(col("running_total")).alias("running_total"),
    )


def monthly_statements(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute inflows, outflows, and opening and closing totals per account, currency and month."""
    month = month_start(col("transaction_date")).alias("month_start")
    monthly_flows = _aggregate_cash_flows(
        filter_settled(transactions), "account_id", "currency", month
    )
    # Aggregation leaves one row per month, so window partitions stay small even for hot keys.
    window = Window.partitionBy("account_id", "currency").orderBy("month_start")
    closing_total = F.sum(_net_cash_flow()).over(window)
    return with_parent(
        monthly_flows, "account_id", accounts, account_number="account_number"
    ).select(
        "account_id",
        "currency",
        "month_start",
        "account_number",
        *_CASH_FLOW_COLUMNS,
        coalesce_money(closing_total - _net_cash_flow()).alias("opening_total"),
        coalesce_money(closing_total).alias("closing_total"),
    )


def daily_cash_flow(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute bank-wide cash flow per currency and calendar day, with a trailing 30-day net."""
    in_period = filter_days(
        filter_settled(transactions), "transaction_date", start_date, end_date
    )
    daily_flows = _aggregate_cash_flows(
        in_period, "currency", col("transaction_date").cast("date").alias("day")
    )
    # Each currency has at most one entry per day, so its totals fit in a single map.
    by_day = map_from_entries(collect_list(struct("day", struct(*_CASH_FLOW_COLUMNS))))
    date_spine = explode(sequence(lit(start_date), lit(end_date)))
    totals = try_element_at("by_day", "flow_day")
    trailing_window = (
        Window.partitionBy("currency").orderBy("flow_day").rowsBetween(-29, 0)
    )
    return (
        daily_flows.groupBy("currency")
        .agg(by_day.alias("by_day"))
        .withColumn("flow_day", date_spine)
        .select(
            "currency",
            "flow_day",
            *(totals[name].alias(name) for name in _CASH_FLOW_COLUMNS),
        )
        .fillna(dict.fromkeys(_CASH_FLOW_COLUMNS, 0))
        .withColumn(
            "net_30_days", coalesce_money(F.sum(_net_cash_flow()).over(trailing_window))
        )
    )


def double_postings(transactions: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find completed transactions that repeat one posted at most ``within_seconds`` earlier.

    Transactions match on account, type, amount and currency. Each is compared only with the
    previous match, so a burst of duplicates never produces more output rows than input rows.
    """
    match_keys = ["account_id", "transaction_type", "amount", "currency"]
    candidates = filter_settled(transactions).dropna(
        subset=["account_id", "transaction_type"]
    )
    sequences = running.Sequences.of(
        candidates.select(*match_keys, *_POSTING_ORDER), match_keys, _POSTING_ORDER
    )
    previous_time = col("before.transaction_date")
    current_time = col("transaction_date")
    return (
        sequences.measure(before=running.lag(*_POSTING_ORDER))
        .rows()
        .where(
            current_time - previous_time <= make_dt_interval(secs=lit(within_seconds))
        )
        .select(
            "id",
            col("before.id").alias("previous_id"),
            "account_id",
            "amount",
            "currency",
            whole_seconds(previous_time, current_time).alias("gap_seconds"),
        )
    )
