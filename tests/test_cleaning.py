from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallyhouse.loading.cleaning import clean, clean_where
from tallyhouse.operators import cleanse
from tallyhouse.operators.dedupe import dedupe_by_key
from tallyhouse.plans.inputs import Inputs
from tallyhouse.schema import STORED_SCHEMAS
from tests.support import to_multiset, column, create_df


def test_trimming_removes_spaces_only(spark):
    names = ["  a b ", "   ", "\tx", "\xa0x", None]
    raw_df = create_df(
        spark,
        "raw_customers",
        [{"id": n, "name": name} for n, name in enumerate(names)],
    )
    assert column(cleanse.trim_strings(raw_df), "name") == [
        "a b",
        "",
        "\tx",
        "\xa0x",
        None,
    ]


def test_customer_values_are_standardised(spark):
    raw_rows = [
        {
            "id": 1,
            "email": "a",
            "name": " Straße",
            "status_code": 1,
            "date_of_birth": "02/01/1990 ",
        },
        {"id": 2, "email": "b", "status_code": 99, "date_of_birth": "1990-01-02"},
        {"id": 3, "email": "c"},
    ]
    cleaned_df = clean("customers", create_df(spark, "raw_customers", raw_rows))
    assert column(cleaned_df, "name") == ["STRASSE", None, None]
    assert column(cleaned_df, "status") == ["active", "99", None]
    assert column(cleaned_df, "date_of_birth") == [date(1990, 1, 2), None, None]


@pytest.mark.parametrize(
    ("keep_null_keys", "kept"), [(False, [1, 3, 4, 6]), (True, [1, 2, 3, 4, 6])]
)
def test_deduplication_keeps_lowest_id_per_key(spark, keep_null_keys, kept):
    emails = {5: " a", 1: None, 2: None, 3: "a", 4: "A", 6: " ", 7: ""}
    raw_df = create_df(
        spark, "raw_customers", [{"id": n, "email": e} for n, e in emails.items()] * 2
    )
    assert column(clean("customers", raw_df, keep_null_keys), "id") == kept


def test_amounts_are_filtered_before_deduplication(spark):
    raw_rows = [
        {"id": n, "reference_id": "R", "amount": a}
        for n, a in [(1, -5), (2, 7), (3, 9)]
    ]
    assert column(
        clean("transactions", create_df(spark, "raw_transactions", raw_rows)), "id"
    ) == [2]


def test_deduplicates_by_composite_key_or_entire_row(spark):
    contacts = [("a", "1"), ("a", "2"), ("a", "1"), ("a", None), ("a", None)]
    rows = [
        {"id": n, "email": email, "phone": phone}
        for n, (email, phone) in enumerate(contacts)
    ]
    deduped_df = dedupe_by_key(create_df(spark, "customers", rows), "email", "phone")
    assert column(deduped_df, "id") == [0, 1, 3]
    assert column(dedupe_by_key(create_df(spark, "customers", rows * 2)), "id") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_row_excluded_by_early_filter_still_supersedes_its_duplicates(spark):
    transactions = [
        (1, None, "failed"),
        (2, None, "pending"),
        (3, "R", "pending"),
        (4, "R", "pending"),
    ]
    rows = [
        {"id": n, "amount": 1, "reference_id": key, "status": s}
        for n, key, s in transactions
    ]
    raw_df = create_df(spark, "raw_transactions", rows * 2)
    pending_df = clean_where(
        "transactions", raw_df, lambda df: df.where("status = 'pending'")
    )
    assert column(pending_df, "id") == [3]


def test_default_currency_applies_only_to_nulls(spark):
    raw_rows = [
        {"id": n, "account_number": str(n), "currency": c}
        for n, c in enumerate([None, " ", "EUR"])
    ]
    assert column(
        clean("accounts", create_df(spark, "raw_accounts", raw_rows)), "currency"
    ) == [
        "USD",
        "",
        "EUR",
    ]


@pytest.mark.parametrize("table", ["accounts", "transactions"])
def test_cleaning_is_order_independent_and_idempotent(spark, awkward_dir, table):
    raw_df = Inputs(spark, awkward_dir).raw(table)
    assert to_multiset(
        clean(table, clean(table, raw_df.repartition(7)))
    ) == to_multiset(clean(table, raw_df))


def test_load_timestamp_is_constant_and_overwritten_when_reapplied(spark):
    start_time = datetime.now()
    timestamped_df = cleanse.add_load_timestamp(spark.range(10))
    (loaded_at,) = {
        *column(timestamped_df, "loaded_at"),
        *column(timestamped_df, "loaded_at"),
    }
    assert start_time <= loaded_at <= datetime.now()

    updated_df = cleanse.add_load_timestamp(timestamped_df, datetime(2026, 3, 8, 2, 30))
    assert updated_df.columns == ["id", "loaded_at"]
    assert updated_df.first().loaded_at == datetime(2026, 3, 8, 2, 30)


def test_conform_to_schema_reorders_casts_and_nulls_invalid_values(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS extra, '1e99' AS balance, '2024-02-29' AS opened_date, '7' AS id"
    )
    conformed_df = cleanse.conform_to_schema(raw_df, STORED_SCHEMAS["accounts"])
    assert conformed_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in STORED_SCHEMAS["accounts"]
    ]
    assert tuple(conformed_df.first()) == (7, *[None] * 6, date(2024, 2, 29))


def test_defaults_apply_only_to_missing_columns(spark):
    df = spark.sql("SELECT CAST(NULL AS STRING) AS currency")
    result_df = cleanse.add_missing_columns(
        df, {"currency": lit("USD"), "verified": lit(False)}
    )
    assert result_df.first().asDict() == {"currency": None, "verified": False}
