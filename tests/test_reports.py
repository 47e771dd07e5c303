"""Test reports against hand-computed cases, brute-force loan arithmetic and error bounds."""

import bisect
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.loading.cleaning import clean
from tallyhouse.plans import reports
from tallyhouse.reports import repayment, views
from tallyhouse.schema import Bank
from tests.support import create_df, run_sql, to_tuples


def test_registered_views_return_expected_summaries(spark):
    transactions = [
        ("credit", 10, "failed"),
        ("debit", 4, "completed"),
        ("transfer", 3, "completed"),
    ]
    tables = {
        "customers": [{"id": 1}],
        "accounts": [
            {"id": n, "customer_id": 1, "balance": b} for n, b in [(1, 100), (2, 50)]
        ],
        "loans": [{"id": n, "customer_id": 1} for n in range(3)],
        "transactions": [
            {
                "id": amount,
                "account_id": 1,
                "transaction_type": txn_type,
                "amount": amount,
                "status": s,
            }
            for txn_type, amount, s in transactions
        ],
    }
    views.register_views(Bank.of(lambda table: create_df(spark, table, tables[table])))
    assert [row[4:] for row in to_tuples(spark.table("customer_summary"))] == [
        (2, 3, 150, 450)
    ]
    summary_df = spark.sql(
        "SELECT * FROM account_transaction_summary ORDER BY account_id"
    )
    assert [row[3:] for row in to_tuples(summary_df)] == [
        (3, 10, 4, None),
        (0, 0, 0, None),
    ]


def compute_monthly_interest(balance, rate):
    return (balance * rate / 1200).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("principal", "rate", "end_date"),
    [("123456.78", "1.07", "31/12/9999"), ("9999999999999.99", "30", "01/01/2031")],
)
def test_schedules_of_extreme_loans_match_brute_force(spark, principal, rate, end_date):
    terms = {"principal_amount": principal, "interest_rate": rate, "end_date": end_date}
    raw_loan = {"id": 1, "status": "active", "start_date": "01/01/2020", **terms}
    loans_df = clean("loans", create_df(spark, "raw_loans", [raw_loan]))
    loan = loans_df.first()
    months = loan.loan_duration_days // 30
    balance = loan.principal_amount
    expected = []
    for period in range(1, months + 1):
        interest = compute_monthly_interest(balance, loan.interest_rate)
        due = balance + interest
        payment = due if period == months else min(loan.emi_amount, due)
        balance = due - payment
        expected.append((period, payment, interest, payment - interest, balance))
    schedule_df = repayment.amortisation_schedule(loans_df).drop("loan_id", "due_date")
    assert sorted(to_tuples(schedule_df)) == expected


def test_instalment_below_interest_is_raised_to_prevent_negative_amortisation(spark):
    terms = {"principal_amount": 1000, "interest_rate": 30, "emi_amount": "24.99"}
    loan = {
        "id": 1,
        "status": "active",
        "start_date": "2020-01-01",
        "loan_duration_days": 90_000,
    }
    schedule_df = repayment.amortisation_schedule(
        create_df(spark, "loans", [{**loan, **terms}])
    )
    interest_only = [(period, 25, 25, 0, 1000) for period in range(1, 3000)]
    actual = sorted(to_tuples(schedule_df.drop("loan_id", "due_date")))
    assert actual == [*interest_only, (3000, 1025, 25, 1000, 0)]


@pytest.mark.parametrize(
    ("owed", "rate"),
    [("9999999999999.99", "1"), ("9999999999999.99", "30"), ("1205.99", "1")],
)
def test_projects_payoff_when_first_principal_payment_is_one_cent(spark, owed, rate):
    balance, rate = Decimal(owed), Decimal(rate)
    emi = compute_monthly_interest(balance, rate) + Decimal("0.01")
    loan = {"status": "active", "outstanding_amount": owed, "interest_rate": rate}
    loans = [
        {"id": 1, "emi_amount": emi, "end_date": "2030-01-01", **loan},
        {"id": 2, "emi_amount": emi - Decimal("0.01"), **loan},
    ]
    interest_charges = []
    while balance > 0:
        interest_charges.append(compute_monthly_interest(balance, rate))
        balance += interest_charges[-1] - emi
    projection_df = repayment.payoff_projection(
        create_df(spark, "loans", loans), date(2026, 5, 11)
    )
    assert sorted(to_tuples(projection_df.drop("payoff_date"))) == [
        (1, True, len(interest_charges), sum(interest_charges), True),
        (2, False, None, None, True),
    ]


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT coalesce(m, 'all'), count(*), count(DISTINCT account_id)
        FROM (SELECT account_id, strftime(transaction_date, '%Y-%m') AS m FROM raw_transactions)
        WHERE account_id IS NOT NULL AND m IS NOT NULL GROUP BY ROLLUP (m)"""
    assert sorted(to_tuples(reports.approx_active_accounts(spark, data_dir))) == [
        (month, row_count, pytest.approx(account_count, rel=0.05, abs=2))
        for month, row_count, account_count in sorted(
            to_tuples(run_sql(data_dir, exact_sql))
        )
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    positive_amounts_sql = """
        SELECT trim(transaction_type, ' '), coalesce(trim(currency, ' '), 'USD'), amount
        FROM raw_transactions WHERE amount > 0 ORDER BY amount"""
    groups = defaultdict(list)
    for txn_type, currency, amount in to_tuples(
        run_sql(data_dir, positive_amounts_sql)
    ):
        groups[txn_type, currency].append(amount)
    for txn_type, currency, size, *estimates in to_tuples(
        reports.approx_amount_quantiles(spark, data_dir)
    ):
        amounts = groups.pop((txn_type, currency))
        assert size == len(amounts) and estimates == sorted(estimates)
        for quantile, amount in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect.bisect_left(amounts, amount)
            upper_rank = bisect.bisect_right(amounts, amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * size
                and upper_rank >= (quantile - 0.002) * size
            )
    assert not groups


def test_approx_busiest_accounts_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT account_id, count(*) AS n, sum(n) OVER () AS total FROM raw_transactions
        WHERE account_id IS NOT NULL GROUP BY account_id QUALIFY 500 * n >= total"""
    actual_df = reports.approx_busiest_accounts(spark, data_dir)
    assert sorted(to_tuples(actual_df)) == sorted(
        to_tuples(run_sql(data_dir, exact_sql))
    )
