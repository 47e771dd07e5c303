"""Reports on loan portfolio composition and borrower debt burden."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, year

from tallyhouse.functions.basics import sum_or_zero
from tallyhouse.functions.money import money_sum, coalesce_money
from tallyhouse.operators.filters import filter_days, filter_equals
from tallyhouse.operators.joins import filter_by_parent
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.reports.activity import turnover_by_customer
from tallyhouse.reports.views import balances_by_customer
from tallyhouse.schema import Bank


def portfolio_report(loans: DataFrame) -> DataFrame:
    """Report portfolio size, defaults and the balance-weighted average interest rate.

    Results are given at three grains: loan type and start year, loan type, and overall.
    """
    status = col("status")
    balance = col("outstanding_amount")
    rate = col("interest_rate")
    weight = when(rate.isNotNull() & (balance > 0), balance)
    subtotals = loans.groupBy("loan_type", year("start_date").alias("start_year")).agg(
        count("*").alias("loan_count"),
        count_if(status == "defaulted").alias("defaulted_count"),
        F.sum("principal_amount").alias("principal_sum"),
        F.sum(balance).alias("outstanding_sum"),
        F.sum(when(status == "active", col("emi_amount"))).alias("active_emi_sum"),
        F.sum(weight * rate).alias("weighted_rates"),
        F.sum(weight).alias("weights"),
    )
    agg_exprs = [
        *(
            sum_or_zero(name).alias(name)
            for name in subtotals.columns
            if name.endswith("_count")
        ),
        *(
            money_sum(col(name)).alias(name)
            for name in subtotals.columns
            if name.endswith("_sum")
        ),
        (F.sum("weighted_rates").cast("double") / F.sum("weights")).alias(
            "average_rate"
        ),
    ]
    # Each grain re-aggregates the same small set of subtotals. Unlike a rollup, this produces a
    # grand total row even for empty input.
    grains = {
        "type_year": ["loan_type", "start_year"],
        "type": ["loan_type"],
        "all": [],
    }
    return union_with_label(
        {
            grain: subtotals.groupBy(*keys).agg(*agg_exprs)
            for grain, keys in grains.items()
        },
        "grain",
    )


def instalment_burden(bank: Bank, as_of_date: date) -> DataFrame:
    """Compare each active borrower's debt and instalments with balances and 12-month credits."""
    loan_totals = (
        filter_equals(bank.loans, status="active")
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_loans"),
            money_sum(col("outstanding_amount")).alias("outstanding_sum"),
            money_sum(col("emi_amount")).alias("monthly_instalments"),
        )
    )
    completed_credits = filter_equals(
        bank.transactions, transaction_type="credit", status="completed"
    )
    recent_credits = filter_days(
        completed_credits,
        "transaction_date",
        as_of_date - timedelta(days=364),
        as_of_date,
    )
    yearly_instalments = (col("monthly_instalments") * 12).cast("double")
    return (
        filter_by_parent(loan_totals, "customer_id", bank.customers)
        .join(balances_by_customer(bank.accounts), "customer_id", "left")
        .join(
            turnover_by_customer(bank.accounts, recent_credits), "customer_id", "left"
        )
        .select(
            *loan_totals.columns,
            coalesce_money(col("total_balance")).alias("total_balance"),
            coalesce_money(col("turnover")).alias("credits_12_months"),
            try_divide(yearly_instalments, "turnover").alias("burden"),
        )
    )
