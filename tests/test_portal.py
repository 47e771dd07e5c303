import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators import filters, paging
from tallyhouse.operators.paging import Paging
from tallyhouse.plans import portal
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.sql import expand_subqueries, statement
from tallyhouse.portal import account_pages, details, lists, profiles
from tests.support import (
    assert_same_table,
    column,
    create_df,
    run_sql,
    to_tuples,
    write_landing,
)


@pytest.fixture
def accounts(spark):
    return create_df(
        spark, "accounts", [{"id": 1, "customer_id": 7}, {"id": 2, "customer_id": 404}]
    )


@pytest.fixture
def customers(spark):
    return create_df(
        spark, "customers", [{"id": 7, "name": "ANN", "status": "blocked"}, {"id": 8}]
    )


@pytest.mark.parametrize(
    ("typed", "meant"),
    [
        ((None, None), (1, 25)),
        ((0, ""), (1, 25)),
        (("2nd", "7.5"), (2, 7)),
        (("x", 100), (1, 100)),
    ],
)
def test_paging_parameters_are_parsed_leniently(typed, meant):
    assert Paging.parse(*typed) == Paging(*meant)


@pytest.mark.parametrize(
    "bad",
    [
        {"page": -1},
        {"limit": 101},
        {"limit": "-5"},
        {"from_date": "2026-02-30"},
        {"to_date": "2026-01-01T00:00:00+02:00"},
        {"from_date": "2026-01-01 00:00:01", "to_date": date(2026, 1, 1)},
        {"min_amount": -1},
        {"max_amount": "ten"},
        {"max_amount": "NaN"},
        {"min_amount": "0.01", "max_amount": 0},
    ],
)
def test_invalid_list_parameters_raise(spark, accounts, bad):
    with pytest.raises(ValueError):
        lists.list_transactions(create_df(spark, "transactions", []), accounts, **bad)


def test_empty_filters_are_skipped_but_zero_is_not(spark, accounts):
    df = create_df(spark, "transactions", [{"id": 1, "account_id": 1, "amount": 5}])

    def get_total(**params):
        return lists.list_transactions(df, accounts, **params).totals.first().total

    assert get_total(status="", from_date="", min_amount="", account_id=None) == 1
    assert get_total(max_amount=0) == get_total(account_id=0) == 0


def test_end_date_without_time_defaults_to_start_of_day(spark):
    timestamps = ["2024-01-15 00:00:00", "2024-01-15 00:00:01", None]
    df = create_df(
        spark,
        "transactions",
        [{"id": n, "transaction_date": t} for n, t in enumerate(timestamps)],
    )
    filtered_df = filters.filter_time_range(df, "transaction_date", None, "2024-01-15")
    assert column(filtered_df, "id") == [0]


def test_orphans_are_counted_but_not_listed(accounts, customers):
    page = lists.list_accounts(accounts, customers, limit=1)
    assert column(page.rows, "id") == [1]
    assert page.totals.first().asDict() == {
        "total": 2,
        "page": 1,
        "limit": 1,
        "total_pages": 2,
    }


def test_pages_are_disjoint_complete_and_ordered_at_any_offset(
    spark, accounts, monkeypatch
):
    monkeypatch.setattr(paging, "MAX_TOP_K", 20)
    timestamps = [None, "2026-01-02", "2026-01-01"]
    rows = [
        {"id": n, "account_id": 1, "transaction_date": timestamps[n % 3]}
        for n in range(35)
    ]
    transactions_df = create_df(spark, "transactions", rows).repartition(5)
    actual = [
        (row.list_position, row.id, row.total_pages)
        for page in range(1, 6)
        for row in lists.list_transactions(
            transactions_df, accounts, page=page, limit=10
        )
        .rows_with_totals()
        .collect()
    ]
    expected_ids = sorted(range(35), key=lambda n: n % 3)
    assert actual == [
        (position, n, 4) for position, n in enumerate(expected_ids, start=1)
    ]


def test_account_detail_accepts_single_id_or_dataframe_of_ids(
    spark, accounts, customers
):
    assert column(details.account_detail(accounts, customers, 1), "customer_name") == [
        "ANN"
    ]
    assert details.account_detail(accounts, customers, 2).isEmpty()
    ids_df = spark.range(3).union(spark.range(3))
    assert column(details.account_detail(accounts, customers, ids_df), "id") == [1]


def test_exported_profiles_contain_full_rows_in_list_order(
    spark, accounts, customers, tmp_path
):
    transactions = [
        {
            "id": n,
            "account_id": 1,
            "amount": 1,
            "transaction_date": datetime(2026, 1, 1, 0, n, 0, 7),
        }
        for n in range(60)
    ]
    profiles_df = profiles.customer_profiles(
        customers, accounts, create_df(spark, "transactions", transactions)
    )
    profiles.export_profiles(profiles_df, f"{tmp_path}/out")
    lines = [
        line
        for f in Path(tmp_path, "out").glob("*.json")
        for line in f.read_text().splitlines()
    ]
    ann_profile, empty_profile = sorted(
        map(json.loads, lines), key=lambda doc: doc["customer"]["id"]
    )

    assert list(ann_profile["customer"]) == customers.columns
    assert [list(account) for account in ann_profile["accounts"]] == [accounts.columns]
    assert [row["id"] for row in ann_profile["recent_transactions"]] == list(
        range(59, 9, -1)
    )
    assert (
        ann_profile["recent_transactions"][0]["transaction_date"]
        == "2026-01-01T00:59:00.000007"
    )
    assert (empty_profile["accounts"], empty_profile["recent_transactions"]) == ([], [])


def test_profiles_can_be_filtered_by_customer_id(spark, accounts, customers):
    transactions_df = create_df(
        spark, "transactions", [{"id": n, "account_id": n} for n in (1, 2)]
    )
    profile_df = profiles.customer_profiles(customers, accounts, transactions_df, ids=7)
    assert to_tuples(profile_df.select("customer.name", "recent_transactions.id")) == [
        ("ANN", [1])
    ]


def test_profile_merges_account_chunks_and_raises_with_customer_id_if_oversized(
    spark, customers, monkeypatch
):
    accounts_df = create_df(
        spark, "accounts", [{"id": n, "customer_id": 7} for n in range(25)]
    )
    transactions_df = create_df(spark, "transactions", [{"id": 9, "account_id": 4}])
    monkeypatch.setattr(profiles, "ACCOUNTS_PER_STRETCH", 2)
    profiles_df = profiles.customer_profiles(customers, accounts_df, transactions_df)
    ids_df = profiles_df.select("customer.id", "accounts.id", "recent_transactions.id")
    assert sorted(to_tuples(ids_df)) == [(7, list(range(25)), [9]), (8, [], [])]

    monkeypatch.setattr(profiles, "MAX_DOCUMENT_BYTES", 1000)
    with pytest.raises(PySparkException, match="customer 7 do not fit"):
        profiles.customer_profiles(customers, accounts_df, transactions_df).collect()


def test_search_totals_match_sql_with_many_terms(spark, tmp_path):
    terms = [*map(str, range(600)), "%", "_", "%_%_"]
    tables = {
        "raw_customers": [{"id": n, "email": str(n)} for n in range(600)],
        "portal_requests": [
            {"request_id": n, "endpoint": "list_customers", "search_term": term}
            for n, term in enumerate(terms)
        ],
    }
    data_dir = write_landing(tmp_path, tables)
    expected = run_sql(data_dir, statement("customer_search_totals"))
    assert_same_table(portal.customer_search_totals(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("table", "view", "condition"),
    [
        ("customers", {"status": "blocked"}, "status = 'blocked'"),
        ("accounts", {}, "true"),
        ("loans", {"status": "closed"}, "status = 'closed'"),
        (
            "transactions",
            {"from_date": "2026-04-01"},
            "transaction_date >= '2026-04-01'",
        ),
    ],
)
def test_list_applies_only_requested_filters_and_defaults_to_first_page(
    spark, medium_dir, table, view, condition
):
    ((total,),) = to_tuples(
        run_sql(
            medium_dir,
            expand_subqueries(f"SELECT count(*) FROM $clean_{table} WHERE {condition}"),
        )
    )
    page_df = getattr(portal, f"list_{table}")(spark, medium_dir, **view)
    assert to_tuples(page_df.select("list_position", "total")) == [
        (n, total) for n in range(1, 26)
    ]


def test_filters_without_arguments_return_all_rows(spark, small_dir):
    total_count = Inputs(spark, small_dir).transactions.count()
    for query in (
        portal.filter_equals,
        portal.filter_time_range,
        portal.filter_amount_range,
    ):
        assert query(spark, small_dir).count() == total_count


def test_deduplicates_requests_and_materializes_only_requested_accounts(
    spark, accounts, monkeypatch
):
    row_counts = {}

    def record_row_count(df, label):
        row_counts[label] = df.count()
        return df

    monkeypatch.setattr(account_pages, "materialize", record_row_count)
    requests = [
        {"request_id": n, "endpoint": "list_transactions", "account_id": 1}
        for n in range(9)
    ]
    transactions_df = create_df(
        spark, "transactions", [{"id": n, "account_id": n % 4} for n in range(8)]
    )
    responses_df = account_pages.answer_account_requests(
        create_df(spark, "portal_requests", requests), accounts, transactions_df
    )
    assert sorted(to_tuples(responses_df)) == [(n, 2, 1, "1,5") for n in range(9)]
    assert (row_counts["questions"], row_counts["postings"]) == (1, 2)


def assert_answers_match_sql(spark, data_dir, max_comparisons):
    data = Inputs(spark, data_dir)
    responses_df = account_pages.answer_account_requests(
        data.landed("portal_requests"),
        data.accounts,
        data.transactions,
        max_comparisons,
    )
    assert_same_table(
        responses_df, run_sql(data_dir, statement("answer_account_requests"))
    )


def test_responses_match_sql_for_high_and_low_volume_accounts(spark, awkward_dir):
    assert_answers_match_sql(spark, awkward_dir, max_comparisons=150)


def test_high_volume_account_supports_amount_filters_and_deep_pagination(
    spark, tmp_path
):
    transactions = [
        {
            "id": n,
            "account_id": 1,
            "reference_id": str(n),
            "amount": 1 + n * 37 % 500,
            "transaction_date": datetime(2026, 1, 1 + n * 11 % 28),
        }
        for n in range(2000)
    ]
    requests = [
        {
            "request_id": n,
            "endpoint": "list_transactions",
            "account_id": 1,
            "min_amount": str(n) if n % 5 else None,
            "max_amount": str(n + n * 13 % 300) if n % 7 else None,
            "page": str(1 + n * 3 % 150),
            "page_limit": "5",
        }
        for n in range(400)
    ]
    tables = {
        "raw_transactions": transactions,
        "portal_requests": requests,
        "raw_accounts": [{"id": 1}],
    }
    assert_answers_match_sql(spark, write_landing(tmp_path, tables), max_comparisons=0)
