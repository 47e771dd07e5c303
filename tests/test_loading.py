"""Tests for the data persisted by load jobs. Return values are compared with SQL elsewhere."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, month

from tallyhouse.loading import audit, feed, ownership, quarantine
from tallyhouse.loading.full_load import store_bank
from tallyhouse.plans.inputs import EXTRACT_DAY, Inputs
from tallyhouse.plans.sql import expand_subqueries, statement
from tallyhouse.quality import constraints
from tallyhouse.schema import FOREIGN_KEYS, Bank
from tallyhouse.sources.store import ParquetStore
from tests.support import (
    SimulatedCrashError,
    to_multiset,
    column,
    create_df,
    run_sql,
    stopping_at_move,
    to_tuples,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, f"{tmp_path}/store")


def get_table_id_pairs(bank):
    return {
        (table, row_id) for table, df in bank.items() for row_id in column(df, "id")
    }


def test_quarantine_loads_valid_rows_and_preserves_rejected_rows(
    spark, data, store, tmp_path
):
    raw_bank = data.raw_bank
    quarantine_dir = f"{tmp_path}/quarantine"
    spark.range(1).write.parquet(f"{quarantine_dir}/loans")
    quarantine.load_with_quarantine(raw_bank, store, quarantine_dir, EXTRACT_DAY)

    accepted = Bank.of(store.read)
    for table, df in accepted.items():
        assert not df.isEmpty()
        rejected_df = spark.read.parquet(f"{quarantine_dir}/{table}").drop("codes")
        assert to_multiset(rejected_df) == to_multiset(
            raw_bank[table].distinct().join(df, "id", "left_anti")
        )
    assert constraints.null_violations(accepted).isEmpty()
    assert constraints.check_violations(accepted, EXTRACT_DAY).isEmpty()
    assert constraints.width_violations(accepted).isEmpty()
    assert constraints.key_violations(accepted).isEmpty()
    assert constraints.orphan_rows(accepted, raw_bank).isEmpty()


def test_reparenting_updates_only_reported_foreign_keys(data, store):
    repairs = audit.reparent_orphans(data.raw_bank, store).collect()
    new_parent_ids = {(row.table_name, row.id): row.new_parent_id for row in repairs}
    assert new_parent_ids
    for table, (fk_col, _) in FOREIGN_KEYS.items():
        expected = {
            row.id: {
                **row.asDict(),
                fk_col: new_parent_ids.get((table, row.id), row[fk_col]),
            }
            for row in data.cleaned(table).collect()
        }
        assert {row.id: row.asDict() for row in store.read(table).collect()} == expected


def test_in_place_erasure_deletes_only_reported_rows_and_is_idempotent(data, store):
    requests_df = data.landed("customer_deletions")
    ids_before = get_table_id_pairs(store_bank(data.bank, store))
    erased_df = ownership.erase_customers(Bank.of(store.read), requests_df, store)
    assert get_table_id_pairs(Bank.of(store.read)) == ids_before - set(
        to_tuples(erased_df.drop("customer_id"))
    )
    assert ownership.erase_customers(Bank.of(store.read), requests_df, store).isEmpty()


def test_ten_percent_customer_sample_is_deterministic_and_includes_child_rows(
    spark, medium_dir, store
):
    bank = Inputs(spark, medium_dir).bank
    sampled_rows = to_tuples(ownership.sample_bank(bank, store))
    customer_ids = {customer_id for _, _, customer_id in sampled_rows}
    customer_count = bank.customers.count()
    assert abs(len(customer_ids) - customer_count / 10) <= 1.5 * customer_count**0.5 + 1

    owned_rows = to_tuples(run_sql(medium_dir, statement("owned_rows")))
    assert sorted(sampled_rows) == sorted(
        row for row in owned_rows if row[2] in customer_ids
    )
    assert get_table_id_pairs(Bank.of(store.read)) == {row[:2] for row in sampled_rows}
    repartitioned = Bank.of(lambda table: bank[table].repartition(3))
    assert sorted(to_tuples(ownership.sample_bank(repartitioned, store))) == sorted(
        sampled_rows
    )


def test_append_preserves_existing_rows_and_is_idempotent(data, store):
    store.overwrite({"transactions": data.transactions})
    appended_df = feed.append_transactions(store, data.landed("transaction_feed"))
    expected = to_multiset(data.transactions) + to_multiset(
        appended_df.drop("message_id")
    )
    assert feed.append_transactions(store, data.landed("transaction_feed")).isEmpty()
    assert to_multiset(store.read("transactions")) == expected


def test_append_recovers_from_partial_commit(data, store):
    store.overwrite({"transactions": data.transactions})
    appended_df = feed.append_transactions(store, data.landed("transaction_feed"))
    expected = to_multiset(store.read("transactions").drop("id"))
    store.overwrite({"transactions": data.transactions})
    store.append("transactions", appended_df.where(col("id") % 3 == 0))

    feed.append_transactions(store, data.landed("transaction_feed"))
    assert to_multiset(store.read("transactions").drop("id")) == expected
    assert max(to_multiset(store.read("transactions").select("id")).values()) == 1


@pytest.mark.parametrize("by_month", [False, True])
def test_upsert_writes_full_merged_table_and_is_idempotent(
    spark, data, tmp_path, by_month
):
    store = ParquetStore(spark, str(tmp_path), by_month)
    store.overwrite({"transactions": data.transactions})
    feed.upsert_transactions(store, data.landed("transaction_feed"))
    rerun_df = feed.upsert_transactions(store, data.landed("transaction_feed"))
    assert set(to_tuples(rerun_df.select("outcome"))) == {("unchanged",)}

    expected_sql = """
        WITH stored AS $clean_transactions, winners AS $last_postings
        SELECT * FROM stored ANTI JOIN winners USING (reference_id)
        UNION ALL
        SELECT coalesce(id, (SELECT max(id) FROM stored)
                + row_number() OVER (PARTITION BY id ORDER BY received_at, message_id)),
            winners.* EXCLUDE (message_id, received_at)
        FROM winners LEFT JOIN stored USING (reference_id)"""
    assert to_multiset(store.read("transactions")) == to_multiset(
        run_sql(data.data_dir, expand_subqueries(expected_sql))
    )


@pytest.fixture
def monthly(spark, tmp_path):
    """Return a store with one row per month (Jan-Mar) and a feed moving the Jan row to Feb."""
    transactions = [
        {
            "reference_id": f"R{n}",
            "amount": 5,
            "currency": "USD",
            "transaction_date": f"2026-0{n}-15",
        }
        for n in (1, 2, 3)
    ]
    store = ParquetStore(spark, str(tmp_path), by_month=True)
    rows = [{"id": n, **row} for n, row in enumerate(transactions, start=1)]
    store.overwrite({"transactions": create_df(spark, "transactions", rows)})
    messages = [{**transactions[0], "transaction_date": "2026-02-01"}, transactions[2]]
    feed_rows = [
        {"message_id": n, "received_at": "2026-06-01", **m}
        for n, m in enumerate(messages)
    ]
    return store, create_df(spark, "transaction_feed", feed_rows)


def test_reload_rewrites_only_changed_month_partitions(spark, tmp_path, monthly):
    def list_march_files():
        partition_dir = Path(tmp_path, "transactions/month_key=2026-03")
        return {
            (file.name, file.stat().st_mtime_ns) for file in partition_dir.iterdir()
        }

    files_before = list_march_files()
    assert sorted(to_tuples(feed.reload_changed_months(*monthly))) == [
        ("2026-01", 1, 0, 0, True),
        ("2026-02", 1, 2, 10, True),
        ("2026-03", 1, 1, 5, False),
    ]
    assert list_march_files() == files_before
    assert spark.read.parquet(f"{tmp_path}/transactions/month_key=2026-01").isEmpty()


def test_moved_row_keeps_id_after_crash_between_partition_commits(
    spark, tmp_path, monthly
):
    store, feed_df = monthly
    with stopping_at_move(3), pytest.raises(SimulatedCrashError):
        feed.reload_changed_months(store, feed_df)
    feed.reload_changed_months(ParquetStore(spark, str(tmp_path)), feed_df)
    stored_df = store.read("transactions").select(
        "id", "reference_id", month("transaction_date")
    )
    assert sorted(to_tuples(stored_df)) == [(1, "R1", 2), (2, "R2", 2), (3, "R3", 3)]
