"""Test the shuffle volume of the large jobs. All test data is synthetic."""

import bisect
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, when

from tallyhouse.loading.full_load import load_extracts
from tallyhouse.loading.late_extracts import merge_extract
from tallyhouse.loading.quarantine import load_with_quarantine
from tallyhouse.operators.cuts import Cuts
from tallyhouse.operators.dedupe import dedupe_by_key, dedupe_in_place, distinct_rows
from tallyhouse.plans import get_query_catalogue
from tallyhouse.plans.inputs import EXTRACT_DAY, Inputs
from tallyhouse.plans.sql import statement
from tallyhouse.portal.shared_lists import paginate_shared_lists
from tallyhouse.schema import Bank
from tallyhouse.sources.csv_extracts import write_extracts
from tallyhouse.sources.store import ParquetStore
from tests.support import (
    assert_same_table,
    to_multiset,
    run_sql,
    measure_shuffle_bytes,
    to_tuples,
    write_landing,
)


@pytest.fixture(autouse=True)
def too_large_to_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(("words", "keep_null_keys"), [(2**21, False), (1, True)])
def test_dedupe_in_place_is_exact_even_with_saturated_prefilter(
    spark, monkeypatch, words, keep_null_keys
):
    monkeypatch.setattr("tallyhouse.operators.sieve._WORDS", words)
    df = spark.range(300).withColumn("key", when(col("id") % 50 > 0, col("id") % 270))
    df = df.union(df.where("id % 40 = 0"))
    expected_df = dedupe_by_key(df, "key", keep_null_keys=keep_null_keys)
    assert to_multiset(dedupe_in_place(df, "key", keep_null_keys)) == to_multiset(
        expected_df
    )


def test_values_are_bucketed_by_per_key_boundaries(spark):
    rng = random.Random(1)
    boundaries = {
        key: sorted(rng.sample(range(400), size))
        for key, size in enumerate((0, 1, 150))
    }
    pairs = [(key, value) for key in boundaries for value in boundaries[key]]
    boundaries_df = spark.createDataFrame(pairs * 2, "key long, value long")
    df = spark.range(1500).selectExpr("id % 3 AS key", "id div 3 AS value")
    cuts = Cuts.of(boundaries_df, df, "key", "value", floor(col("value") / 64))
    actual = to_tuples(cuts.place(df, "band").select("key", "value", "band"))
    expected = [
        (key, n, bisect.bisect(boundaries[key], n))
        for key in boundaries
        for n in range(500)
    ]
    assert sorted(actual) == expected


ROWS, DESCRIPTION_BYTES = 300, 4000


def make_large_transactions(ids):
    """Build transactions whose size is dominated by an incompressible description."""
    return [
        {
            "id": n,
            "account_id": n % 10,
            "amount": 5,
            "transaction_date": f"2026-0{n % 3 + 1}-01",
            "description": random.Random(n).randbytes(DESCRIPTION_BYTES // 2).hex(),
            "reference_id": f"R{n % (ROWS - 3)}",
        }
        for n in ids
    ]


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    accounts = [
        {"id": n, "customer_id": n, "account_number": f"A{n % 9}"} for n in range(10)
    ]
    feed = [
        {
            "message_id": n,
            "received_at": "2026-05-12",
            "amount": 7,
            "reference_id": f"R{n}",
        }
        for n in (3, 4, 5, 999)
    ]
    tables = {
        "raw_customers": [{"id": n, "email": f"{n}@bank.test"} for n in range(10)],
        "raw_accounts": accounts,
        "raw_transactions": make_large_transactions(range(ROWS)),
        "transaction_feed": feed,
    }
    return write_landing(tmp_path_factory.mktemp("wordy"), tables)


def count_full_shuffles(spark, job):
    """Return a job's shuffle volume as a rounded multiple of the large transactions' total size."""
    return round(measure_shuffle_bytes(spark, job) / (ROWS * DESCRIPTION_BYTES))


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_extract_shuffles_only_incoming_rows(spark, tmp_path, by_month):
    store = ParquetStore(spark, f"{tmp_path}/store", by_month)

    def merge_batches():
        for first_id in (200, 100, 0):
            rows = make_large_transactions(range(first_id, first_id + 100))
            landing_dir = write_landing(
                tmp_path / str(first_id), {"raw_transactions": rows}
            )
            merge_extract(store, Inputs(spark, landing_dir).raw("transactions"))

    assert count_full_shuffles(spark, merge_batches) <= 1
    assert sorted(row.id for row in store.read("transactions").collect()) == list(
        range(ROWS - 3)
    )


def test_loading_compressed_extracts_shuffles_at_most_once(
    spark, configure, wordy_dir, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    inputs = Inputs(spark, wordy_dir)
    store = ParquetStore(spark, f"{tmp_path}/store")
    write_extracts(inputs.raw_bank, f"{tmp_path}/csv", compression="gzip")
    assert (
        count_full_shuffles(
            spark, lambda: load_extracts(spark, f"{tmp_path}/csv", store)
        )
        <= 1
    )
    assert to_multiset(store.read("transactions")) == to_multiset(inputs.transactions)


def test_export_shuffles_only_for_join_and_sort(spark, wordy_dir):
    query = get_query_catalogue()["export_transaction_pages"]
    assert count_full_shuffles(spark, lambda: query(spark, wordy_dir).collect()) <= 2


def test_profiles_shuffle_only_by_account_and_by_customer(spark, wordy_dir):
    query = get_query_catalogue()["customer_profile"]
    assert count_full_shuffles(spark, lambda: query(spark, wordy_dir).collect()) <= 2


def test_quarantine_does_not_shuffle_unique_non_orphan_rows(spark, wordy_dir, tmp_path):
    raw = Inputs(spark, wordy_dir).raw_bank
    store = ParquetStore(spark, f"{tmp_path}/store")
    customer_defaults = {
        "name": "A",
        "phone": "1234567",
        "date_of_birth": "01/01/1990",
        "status_code": 1,
    }
    account_columns = {
        "account_number": col("id").cast("string"),
        "account_type": lit("current"),
        "balance": lit(1).cast("decimal(15,2)"),
        "status": lit("active"),
        "opened_date": lit("2020-01-01").cast("date"),
    }
    bank_with_valid_parents = Bank(
        raw.customers.fillna(customer_defaults),
        raw.accounts.withColumns(account_columns),
        raw.transactions,
        raw.loans,
    )

    def load():
        load_with_quarantine(
            bank_with_valid_parents, store, f"{tmp_path}/rejected", EXTRACT_DAY
        )

    assert count_full_shuffles(spark, load) == 0
    assert store.read("accounts").count() == 10
    assert spark.read.parquet(f"{tmp_path}/rejected/transactions").count() == ROWS


def test_pagination_does_not_shuffle_unrequested_lists(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path, {"raw_transactions": make_large_transactions(range(ROWS))}
    )
    df = Inputs(spark, landing_dir).raw("transactions")
    entries_df = df.selectExpr("id", "transaction_date AS dated", "description AS list")
    requests_df = entries_df.where("id = 7").selectExpr(
        "id AS request_id", "list", "0L AS row_offset", "25 AS page_limit"
    )

    def check_pagination():
        assert to_tuples(paginate_shared_lists(requests_df, entries_df, lit(True))) == [
            (7, 1, 1, "7")
        ]

    assert count_full_shuffles(spark, check_pagination) == 0


def test_quality_runs_do_not_shuffle_full_rows(spark, wordy_dir):
    query = get_query_catalogue()["dq_run_report"]
    assert count_full_shuffles(spark, lambda: query(spark, wordy_dir).collect()) == 0


@pytest.fixture(scope="module")
def long_keys_dir(tmp_path_factory):
    """Write the large transactions with long reference IDs, a few duplicates and two orphans."""
    rows = [
        {**row, "reference_id": row["description"]}
        for row in make_large_transactions(range(ROWS))
    ]
    rows += [rows[1], {**rows[2], "id": 900}, {**rows[3], "id": 901, "account_id": 77}]
    rows += [{"id": 902, "account_id": 77, "amount": 1}, {"id": 903, "amount": 1}]
    rows += [{"id": 904, "account_id": 10, "amount": 1, "reference_id": "R"}]
    accounts = [{"id": n, "account_number": f"A{n % 10}"} for n in range(11)]
    tables = {"raw_accounts": accounts, "raw_transactions": rows}
    return write_landing(tmp_path_factory.mktemp("long_keys"), tables)


def assert_matches_sql_without_shuffle(spark, data_dir, query_name):
    query = get_query_catalogue()[query_name]
    results = []
    assert (
        count_full_shuffles(
            spark, lambda: results.append(query(spark, data_dir).toArrow())
        )
        == 0
    )
    assert_same_table(results[0], run_sql(data_dir, statement(query_name)))


def test_failed_rows_are_listed_without_shuffling_unique_references(
    spark, long_keys_dir
):
    assert_matches_sql_without_shuffle(spark, long_keys_dir, "dq_failed_rows")


def test_orphan_detection_does_not_shuffle_matched_rows(spark, long_keys_dir):
    assert_matches_sql_without_shuffle(spark, long_keys_dir, "orphan_rows")


def test_distinct_does_not_shuffle_unique_rows(spark, long_keys_dir):
    assert_matches_sql_without_shuffle(spark, long_keys_dir, "distinct_rows")


def test_prefilter_preserves_distinct_rows_with_duplicate_or_null_ids(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs, "id long, text string")
    assert to_multiset(distinct_rows(df, sift_by="id")) == to_multiset(
        distinct_rows(df)
    )
