"""Edge case tests for each rule, with hand-calculated expected results. All data is synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.plans import get_query_catalogue
from tests.support import to_tuples, write_landing

NOON = "2026-01-05 12:00:00"


@pytest.fixture
def run(spark, tmp_path):
    """Run a catalogue query on the given tables and return the selected columns as sorted tuples."""

    def run_query(query_name, columns, **tables):
        df = get_query_catalogue()[query_name](
            spark, write_landing(tmp_path, tables)
        ).select(*columns.split())
        return sorted(
            to_tuples(df), key=lambda row: [(value is None, value) for value in row]
        )

    return run_query


def customer(number, **values):
    return {
        "id": number,
        "email": f"{number}@example.org",
        "name": f"c{number}",
        **values,
    }


def account(number, owner=1, **values):
    return {
        "id": number,
        "customer_id": owner,
        "account_number": f"A{number}",
        **values,
    }


def posting(number, moment=NOON, amount=5, kind="debit", **values):
    defaults = {"account_id": 1, "status": "completed", "reference_id": f"R{number}"}
    fields = {"transaction_date": moment, "amount": amount, "transaction_type": kind}
    return {"id": number, **defaults, **fields, **values}


def change(number, moment, account_id=1, **values):
    fields = {"change_id": number, "changed_at": moment, "account_id": account_id}
    return {"is_deleted": False, **fields, **values}


def make_requests(endpoint, *parameters, first=1):
    return [
        {"request_id": n, "endpoint": endpoint, **p}
        for n, p in enumerate(parameters, first)
    ]


def records(entity, header, *lines):
    metadata = {"file_name": "f.csv", "entity": entity, "header": header}
    return [
        {"record_id": n, "record_text": line, **metadata}
        for n, line in enumerate(lines, 1)
    ]


def test_ledger_breaks_ties_by_id_and_sums_only_completed_postings(run):
    postings = [
        posting(2, amount=3, kind=None),
        posting(1, amount=10, kind="credit"),
        posting(3, amount=4, status="failed"),
        posting(4, currency="EUR"),
        posting(5, None),
    ]
    actual = run(
        "account_ledger", "id entry_number running_total", raw_transactions=postings
    )
    assert actual == [(1, 1, 10), (2, 2, 7), (3, 3, 7), (4, 1, -5)]


def test_statement_opening_total_equals_previous_closing_total(run):
    postings = [
        posting(1, "2026-01-31 23:59:59", 100, "credit"),
        posting(2, "2026-03-01 00:00:00", 30, "transfer"),
        posting(3, "2026-02-10", status="pending"),
        posting(4, account_id=404),
    ]
    columns = "month_start money_in money_out opening_total closing_total"
    actual = run(
        "monthly_account_statements",
        columns,
        raw_transactions=postings,
        raw_accounts=[account(1)],
    )
    assert actual == [
        (date(2026, 1, 1), 100, 0, 0, 100),
        (date(2026, 3, 1), 0, 30, 100, 70),
    ]


def test_cash_flow_rolling_window_spans_thirty_days(run):
    postings = [
        posting(1, "2026-01-01", 9, "credit"),
        posting(2, "2024-05-11 23:59:59"),
    ]
    actual = run("daily_cash_flow", "flow_day net_30_days", raw_transactions=postings)
    assert len(actual) == 730
    assert [row for row in actual if row[1]] == [
        (date(2026, 1, n), 9) for n in range(1, 31)
    ]


def test_duplicate_posting_two_minute_threshold_is_inclusive(run):
    times = ["12:00:00", "12:00:00", "12:02:00", "12:04:00.000001"]
    postings = [posting(n, f"2026-01-05 {time}") for n, time in enumerate(times, 1)]
    postings += [posting(5, amount="5.01"), posting(6, None), posting(7, None)]
    actual = run(
        "double_postings", "id previous_id gap_seconds", raw_transactions=postings
    )
    assert actual == [(2, 1, 0), (3, 2, 120)]


def test_top_ten_customers_breaks_ties_by_lowest_id(run):
    customer_ids = range(1, 13)
    actual = run(
        "top_customers_by_month",
        "list_position customer_id",
        raw_customers=[customer(n) for n in customer_ids],
        raw_accounts=[account(n, n) for n in customer_ids],
        raw_transactions=[posting(n, account_id=min(n, 12)) for n in range(1, 14)],
    )
    assert actual == list(enumerate([12, *range(1, 10)], 1))


def test_status_history_keeps_last_change_per_timestamp(run):
    changes = [
        change(1, "2026-05-12", status="closed"),
        change(2, "2026-05-12", status=" active "),
        change(3, "2026-05-13", status=None),
        change(4, "2026-05-14", is_deleted=True),
    ]
    actual = run(
        "account_status_history",
        "period_number status valid_from valid_to",
        raw_accounts=[account(1, status="active")],
        account_changes=changes,
    )
    cleared_at = datetime(2026, 5, 13)
    deleted_at = datetime(2026, 5, 14)
    assert actual == [
        (1, "active", None, cleared_at),
        (2, None, cleared_at, deleted_at),
        (3, "deleted", deleted_at, None),
    ]


def test_status_at_posting_includes_change_at_arrival_time(run):
    arrivals = [("2026-01-05 11:59:59.999999", 1), (NOON, 1), (NOON, 404), (NOON, None)]
    actual = run(
        "account_status_at_posting",
        "message_id change_id account_status",
        raw_accounts=[account(1, status="active")],
        account_changes=[
            change(8, NOON, status="closed"),
            change(7, NOON, status="dormant"),
        ],
        transaction_feed=[
            {"message_id": n, "received_at": received_at, "account_id": account_id}
            for n, (received_at, account_id) in enumerate(arrivals, 1)
        ],
    )
    assert actual == [
        (1, None, "active"),
        (2, 8, "closed"),
        (3, None, "unknown"),
        (4, None, "unknown"),
    ]


def test_message_exactly_one_hour_behind_is_not_late(run):
    times = ["11:00:00", "12:00:01", "10:00:00", "09:59:59.5"]
    feed = [
        {"message_id": n, "received_at": NOON, "transaction_date": f"2026-01-05 {time}"}
        for n, time in enumerate(times, 1)
    ]
    actual = run(
        "late_messages", "message_id seconds_behind", transaction_feed=feed + feed
    )
    assert actual == [(4, 3600)]


def test_portfolio_rate_is_weighted_by_positive_outstanding_amounts(run):
    terms = [("01/01/2020", 100, 2), ("31/12/2020", 300, 6), ("bad", -50, 30)]
    loans = [
        {
            "id": n,
            "start_date": start,
            "outstanding_amount": outstanding,
            "interest_rate": rate,
        }
        for n, (start, outstanding, rate) in enumerate(terms)
    ]
    columns = "grain start_year loan_count outstanding_sum average_rate"
    assert run("loan_portfolio_report", columns, raw_loans=loans) == [
        ("all", None, 3, 350, 5),
        ("type", None, 3, 350, 5),
        ("type_year", 2020, 2, 400, 5),
        ("type_year", None, 1, -50, None),
    ]


def test_instalment_burden_uses_twelve_months_of_credits_without_double_counting(run):
    # One instalment at 1% a month: 1010.00.
    terms = {"principal_amount": 1000, "interest_rate": 12, "status": "active"}
    terms |= {"start_date": "01/01/2026", "end_date": "31/01/2026"}
    times = ["2025-05-11 23:59:59", "2025-05-12", "2026-05-11 23:59:59", "2026-05-12"]
    actual = run(
        "instalment_burden",
        "customer_id monthly_instalments total_balance credits_12_months burden",
        raw_customers=[customer(1), customer(2)],
        raw_accounts=[account(1, balance=7), account(2, balance=7)],
        raw_loans=[{"id": n, "customer_id": 1 + n // 2, **terms} for n in range(3)],
        raw_transactions=[
            posting(n, time, 24240, "credit") for n, time in enumerate(times)
        ],
    )
    assert actual == [(1, 2020, 14, 48480, 0.5), (2, 1010, 0, 0, None)]


def test_posting_at_midnight_on_opening_date_is_not_a_conflict(run):
    actual = run(
        "cross_table_conflicts",
        "table_name id conflict",
        raw_customers=[customer(1, status_code=3)],
        raw_accounts=[account(1, opened_date="2026-01-05", status="active")],
        raw_loans=[{"id": 1, "customer_id": 1, "status": "closed"}],
        raw_transactions=[
            posting(1, "2026-01-05"),
            posting(2, "2026-01-04 23:59:59", currency="usd"),
            posting(3, None),
        ],
    )
    assert actual == [
        ("accounts", 1, "blocked_owner"),
        ("transactions", 2, "before_opening"),
        ("transactions", 2, "other_currency"),
    ]


def test_lookup_by_id_requires_matching_customer(run):
    actual = run(
        "lookup_by_id",
        "request_id found customer_name code",
        raw_customers=[customer(1)],
        raw_accounts=[account(1), account(2, owner=404)],
        raw_transactions=[posting(1), posting(2, account_id=2)],
        portal_requests=make_requests(
            "get_transaction", {"transaction_id": 1}, {"transaction_id": 2}
        )
        + make_requests("get_customer", {"account_id": 1}, first=3),
    )
    assert actual == [
        (1, True, "C1", None),
        (2, False, None, "TRANSACTION_NOT_FOUND"),
        (3, False, None, "CUSTOMER_NOT_FOUND"),
    ]


def test_request_validation_returns_first_error_or_row_offset(run):
    cases = [
        ({"page": " 3rd", "page_limit": "100"}, 200, None),
        ({"page": "0", "page_limit": "0", "from_date": ""}, 0, None),
        ({"page": "-1", "page_limit": "101"}, None, "page"),
        ({"page_limit": "101", "to_date": "x"}, None, "page_limit"),
        ({"from_date": "2026-02-29"}, None, "from_date"),
        (
            {"from_date": "2026-01-01 00:00:01", "to_date": "2026-01-01"},
            None,
            "date_order",
        ),
        ({"min_amount": "5.00", "max_amount": "5"}, 0, None),
        ({"min_amount": "5.01", "max_amount": "5"}, None, "amount_order"),
        ({"max_amount": "1.005"}, None, "max_amount"),
    ]
    requests = make_requests("list_transactions", *(case[0] for case in cases))
    actual = run(
        "validate_requests", "request_id row_offset error", portal_requests=requests
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


@pytest.mark.parametrize(
    ("query", "scope", "orphans"),
    [
        ("answer_account_requests", {"account_id": 1}, 0),
        ("answer_bank_wide_requests", {}, 1),
    ],
)
def test_pagination_sorts_null_dates_first_and_uses_inclusive_bounds(
    run, query, scope, orphans
):
    postings = [
        posting(3),
        posting(2),
        posting(4, None),
        posting(1, "2026-01-05", amount=6),
    ]
    postings.append(posting(5, account_id=404, amount=7))
    filters = [
        {},
        {"to_date": "2026-01-05"},
        {"max_amount": "5", "page": "2", "page_limit": "2"},
    ]
    actual = run(
        query,
        "request_id total transaction_ids",
        raw_accounts=[account(1)],
        raw_transactions=postings,
        portal_requests=make_requests(
            "list_transactions", *(scope | params for params in filters)
        ),
    )
    assert actual == [(1, 4 + orphans, "4,2,3,1"), (2, 1, "1"), (3, 3, "3")]


def test_orphan_account_is_counted_in_total_but_excluded_from_pages(run):
    actual = run(
        "answer_holding_requests",
        "request_id total total_pages ids",
        raw_customers=[customer(1)],
        raw_accounts=[
            account(1, owner=404),
            account(2, opened_date="2026-01-01"),
            account(3),
        ],
        portal_requests=make_requests(
            "list_accounts", {}, {"page": "3", "page_limit": "1"}
        ),
    )
    assert actual == [(1, 3, 1, "3,2"), (2, 3, 3, "")]


def test_customer_with_null_name_is_listed_but_excluded_from_search(run):
    actual = run(
        "answer_customer_requests",
        "request_id total customer_ids",
        raw_customers=[{"id": 1}, customer(2, name="50%", status_code=1), customer(3)],
        portal_requests=make_requests(
            "list_customers",
            {},
            {"search_term": "%"},
            {"search_term": r"\%", "status": "active"},
        ),
    )
    assert actual == [(1, 3, "1,2,3"), (2, 2, "2,3"), (3, 1, "2")]


def test_schema_inference_selects_narrowest_compatible_type(run):
    csv_records = records(
        "loans",
        "a,b,c,d,e,f",
        "007,1,TRUE,2024-02-29,1,",
        "-1,1.5,,2024-01-01 00:00:00, 1,",
        "x",
    )
    actual = run(
        "infer_csv_schema",
        "column_name inferred_type value_count",
        csv_records=csv_records,
    )
    assert [row[1:] for row in actual] == [
        *[("bigint", 2), ("double", 2), ("boolean", 1)],
        *[("timestamp", 2), ("string", 2), ("string", 0)],
    ]


def test_column_profile_counts_distinct_values_padding_and_code_points(run):
    names = ["😀", " ab", " ab", "ab\t", None]
    columns = "table_name column_name null_count distinct_count padded_count min_length max_length"
    customers = [customer(n, name=name) for n, name in enumerate(names)]
    actual = run("column_profile", columns, raw_customers=customers)
    assert ("customers", "name", 1, 3, 2, 1, 3) in actual


def test_amount_overflow_check_accounts_for_half_cent_rounding(run):
    amounts = [
        "9999999999999.994",
        "9999999999999.995",
        " 00000000000001 ",
        "1e3",
        '""',
    ]
    csv_records = records("transactions", "amount", *amounts)
    actual = run("number_violations", "record_id code", csv_records=csv_records)
    assert actual == [(2, "WIDTH_VIOLATION"), (4, "NOT_A_NUMBER")]


def test_failed_casts_are_reported_in_schema_order(run):
    lines = ["2026-01-01 24:00:00,1.,+1", "2026-03-08 02:30:00,-0.995, 7", "too,few"]
    csv_records = records("transactions", "transaction_date,amount,id", *lines)
    actual = run(
        "conform_schema", "record_id id amount failed_columns", csv_records=csv_records
    )
    assert actual == [(1, None, None, "id,amount,transaction_date"), (2, 7, -1, "")]


def test_page_totals_use_25_rows_per_page(run):
    loans = [
        {"id": n, "status": "active", "loan_type": "home" if n else "boat"}
        for n in range(26)
    ]
    columns = "list_name status_filter type_filter total total_pages"
    actual = run("page_totals", columns, raw_loans=loans)
    assert len(actual) == 65
    assert [row[1:] for row in actual if row[3]] == [
        *[("active", "any", 26, 2), ("active", "home", 25, 1)],
        *[("any", "any", 26, 2), ("any", "home", 25, 1)],
    ]


def test_loan_shares_round_half_up_and_ties_sort_nulls_last(run):
    statuses = [None, "active", "Active", *["closed"] * 5]
    loans = [{"id": n, "status": status} for n, status in enumerate(statuses)]
    actual = run(
        "loan_status_distribution",
        "list_position status share_percent",
        raw_loans=loans,
    )
    assert actual == [
        (1, "closed", 63),
        (2, "Active", 13),
        (3, "active", 13),
        (4, None, 13),
    ]


def test_customer_phone_matching_requires_at_least_seven_digits(run):
    customers = [
        customer(1, phone="00 123-4567"),
        customer(2, phone="1234567", email="A@b "),
        customer(3, phone="0123456", email="a@B"),
        customer(4, phone="0123456", email=""),
        customer(5, email=" "),
    ]
    actual = run(
        "duplicate_customer_groups", "id group_id group_size", raw_customers=customers
    )
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_export_preserves_order_of_tied_rows_across_pages(run):
    postings = [
        *map(posting, range(100)),
        posting(100, None),
        posting(101, account_id=404),
    ]
    columns = "page row_count amount_sum first_id last_id"
    actual = run(
        "export_transaction_pages",
        columns,
        raw_transactions=postings,
        raw_accounts=[account(1)],
    )
    assert actual == [(1, 100, 500, 100, 98), (2, 1, 5, 99, 99)]
