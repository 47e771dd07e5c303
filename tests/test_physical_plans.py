"""Tests for physical plan properties that matter when tables are too large to broadcast."""

import itertools
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, col, when

from tallyhouse.loading import quarantine
from tallyhouse.loading.full_load import store_bank
from tallyhouse.operators import dedupe, joins, paging
from tallyhouse.plans import portal
from tallyhouse.plans.inputs import Inputs
from tallyhouse.portal import dashboard, details, lists, profiles
from tallyhouse.portal.stored import Portal
from tallyhouse.quality import profile
from tallyhouse.quality.suites import standard_suites
from tallyhouse.reports import views
from tallyhouse.sources.store import ParquetStore
from tests.support import get_executed_plan

TODAY = date(2026, 5, 11)


@pytest.fixture(scope="module")
def bank(spark, small_dir, tmp_path_factory):
    store = ParquetStore(spark, str(tmp_path_factory.mktemp("store")))
    return store_bank(Inputs(spark, small_dir).bank, store)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_list_filters_are_pushed_down_and_pagination_uses_top_k(bank):
    params = {
        "status": "completed",
        "from_date": "2025-06-01",
        "max_amount": "50.5",
        "page": 2,
    }
    plan = get_executed_plan(
        lists.list_transactions(bank.transactions, bank.accounts, **params).rows
    )
    assert "EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(transaction_date,2025-06-01T00:00)" in plan
    assert "LessThanOrEqual(amount,50.50)" in plan
    assert "TakeOrderedAndProject(limit=50, offset=25" in plan


def test_list_filters_are_pushed_down_to_raw_extract_scan(spark, small_dir):
    plan = get_executed_plan(
        portal.list_transactions(spark, small_dir, from_date="2025-06-01")
    )
    assert "GreaterThanOrEqual(transaction_date,2025-06-01T00:00)" in plan
    assert (
        "ReadSchema: struct<id:bigint,amount:decimal(15,2),reference_id:string>" in plan
    )


def test_dashboard_prunes_transactions_scan_to_date_column(bank):
    plan = get_executed_plan(dashboard.get_summary_counts(bank, TODAY))
    assert "LessThan(transaction_date,2026-05-12T00:00)" in plan
    assert "ReadSchema: struct<transaction_date:timestamp_ntz>" in plan


def test_cleaning_shuffles_once_with_map_side_deduplication(spark, small_dir):
    data = Inputs(spark, small_dir)
    after_shuffle, before_shuffle = get_executed_plan(data.transactions).split(
        "Exchange hashpartitioning"
    )
    assert "row_number(), 1, Partial" in before_shuffle
    assert "row_number(), 1, Final" in after_shuffle
    assert "Exchange" not in get_executed_plan(data.loans)


def test_cleaning_does_not_block_column_pruning(spark, small_dir):
    data = Inputs(spark, small_dir)
    plan = get_executed_plan(
        views.account_transaction_summary(data.accounts, data.transactions)
    )
    assert "description" not in plan and "balance" not in plan


def test_quality_suite_shares_one_scan_and_shuffles_only_for_uniqueness_check(bank):
    plan = get_executed_plan(
        standard_suites(TODAY)["transactions"].evaluate(bank.transactions)
    )
    assert plan.count("FileScan") == 2
    assert plan.count("ReadSchema: struct<reference_id:string>") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        get_executed_plan(standard_suites(TODAY)["loans"].evaluate(bank.loans)).count(
            "FileScan"
        )
        == 1
    )


def test_profiling_uses_one_scan_per_column(bank):
    plan = get_executed_plan(profile.profile_columns(bank.transactions))
    columns = [f"{name}:{dtype}" for name, dtype in bank.transactions.dtypes]
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == sorted(columns)


def test_key_summary_uses_single_column_scans(bank):
    scans = re.findall(
        "ReadSchema: struct<(.*)>", get_executed_plan(profile.key_summary(bank))
    )
    assert "reference_id:string" in scans and not any("," in scan for scan in scans)


def test_recent_transactions_apply_group_limit_before_both_shuffles(bank):
    recent_df = profiles.recent_transactions(
        bank.customers, bank.accounts, bank.transactions
    )
    assert get_executed_plan(recent_df).count("row_number(), 50, Partial") == 2


def test_pagination_preserves_upstream_join_parallelism(bank):
    plan = get_executed_plan(
        lists.list_transactions(bank.transactions, bank.accounts).rows
    )
    assert "Coalesce" not in plan
    assert (
        plan.index("TakeOrdered")
        < plan.index("RoundRobin")
        < plan.index("SortMergeJoin")
    )


def test_date_range_queries_prune_month_partitions(spark, bank, tmp_path):
    store = ParquetStore(spark, str(tmp_path), by_month=True)
    store.overwrite({"transactions": bank.transactions, "accounts": bank.accounts})
    stored_portal = Portal(store, TODAY)
    filtered_df = stored_portal.list_transactions(
        from_date="2026-03-15", to_date="2026-04-15"
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= 2026-03[^]]*<= 2026-04",
        get_executed_plan(filtered_df),
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= 2026-04",
        get_executed_plan(stored_portal.transactions_by_day()),
    )


def test_stored_files_are_range_partitioned_by_account(bank):
    ranges = []
    for uri in bank.transactions.inputFiles():
        account_id_stats = pq.read_metadata(uri).row_group(0).column(1).statistics
        ranges.append((account_id_stats.min, account_id_stats.max))
    assert len(ranges) == 4
    assert all(prev[1] <= curr[0] for prev, curr in itertools.pairwise(sorted(ranges)))


def test_quarantine_validation_scans_full_rows_once(spark, small_dir, bank, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.overwrite({"accounts": bank.accounts})
    raw_df = Inputs(spark, small_dir).raw("transactions")
    plan = get_executed_plan(
        quarantine.judge_rows("transactions", raw_df, store, TODAY)
    )
    assert len(re.findall("ReadSchema: .*description", plan)) == 1


SKEWED_JOINS = {
    "with_account": lambda df, bank: details.with_account(df, bank.accounts),
    "transaction_detail": lambda df, bank: details.transaction_detail(
        df, bank.accounts, bank.customers
    ),
    "orphans": lambda df, bank: joins.find_orphans(df, "account_id", bank.accounts),
    "with_children": lambda df, bank: joins.with_children(
        bank.accounts.withColumnRenamed("id", "account_id"), df, "account_id"
    ),
    "page": lambda df, bank: paging.paginate(
        details.with_account(df, bank.accounts), [asc("id")], paging.Paging()
    ),
    "sharing_key": lambda df, _: joins.sharing_key(df, "account_id", df),
    "with_repeats": lambda df, _: dedupe.with_repeats(df, "account_id"),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, bank, name):
    account_id = when(col("id") % 10 > 0, 1).otherwise(col("id"))
    skewed_df = spark.range(20_000, numPartitions=8).withColumn(
        "account_id", account_id
    )
    assert "skew=true" in get_executed_plan(SKEWED_JOINS[name](skewed_df, bank))
