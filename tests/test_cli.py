"""End-to-end CLI tests on a small synthetic banking dataset."""

import logging
import shutil

import pytest

from tallyhouse.cli import main
from tallyhouse.schema import RAW_SCHEMAS, TABLES
from tallyhouse.sources.database import DatabaseStore
from tallyhouse.sources.store import ParquetStore
from tallyhouse.streaming.jobs import PendingSettlement
from tests.support import to_multiset, stopping_at_move, to_tuples, write_landing


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    extracts_dir = str(tmp_path_factory.mktemp("extracts"))
    assert main(["generate", extracts_dir, "--scale", "0.002"]) == 0
    return extracts_dir


@pytest.fixture(scope="module")
def loaded(extracts, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    assert main(["load", extracts, store_dir]) == 0
    return store_dir


def read_stored_tables(spark, store_dir):
    return [to_multiset(ParquetStore(spark, store_dir).read(table)) for table in TABLES]


def test_rerun_completes_load_interrupted_between_tables(
    spark, extracts, loaded, tmp_path, caplog
):
    with stopping_at_move(3):
        assert main(["load", extracts, str(tmp_path)]) == 1
    assert {table_dir.name for table_dir in tmp_path.glob("[a-z]*")} == {
        "customers",
        "accounts",
    }

    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert main(["load", extracts, str(tmp_path)]) == 0
    assert read_stored_tables(spark, str(tmp_path)) == read_stored_tables(spark, loaded)
    assert "transactions: read 1000 rows, wrote 1000" in caplog.messages
    assert caplog.messages[-1].startswith("load finished in")


def test_load_fails_fast_when_an_extract_is_missing(extracts, tmp_path, caplog):
    shutil.copytree(
        extracts, tmp_path / "in", ignore=shutil.ignore_patterns("loans.csv")
    )
    assert main(["load", f"{tmp_path}/in", f"{tmp_path}/store"]) == 1
    assert "loans.csv" in caplog.text
    assert not (tmp_path / "store").exists()


def test_check_fails_unless_all_rules_pass(spark, loaded, tmp_path):
    valid_store = ParquetStore(spark, str(shutil.copytree(loaded, tmp_path / "store")))
    valid_store.overwrite(
        {"accounts": valid_store.read("accounts").where("balance >= 0")}
    )
    check_args = ["check", f"{tmp_path}/store", f"{tmp_path}/results"]
    assert main(check_args) == 1
    assert main([*check_args, "--rows", *(f"{table}:1:1000" for table in TABLES)]) == 0
    assert len(list(tmp_path.glob("results/runs/*"))) == 2


def test_database_can_be_loaded_checked_and_queried(spark, extracts, tmp_path):
    url = DatabaseStore.in_process(spark).url
    (tmp_path / "rules.json").write_text(
        '{"customers": [{"rule": "unique", "column": "email"}]}'
    )
    total_sql = "SELECT sum(transaction_count) AS n FROM account_transaction_summary"
    assert main(["load", extracts, url]) == 0
    assert (
        main(
            ["check", url, f"{tmp_path}/results", "--suites", f"{tmp_path}/rules.json"]
        )
        == 0
    )
    assert main(["sql", url, total_sql, "--output", f"{tmp_path}/total"]) == 0
    assert to_tuples(spark.read.parquet(f"{tmp_path}/total")) == [(1000,)]


def test_batch_and_streaming_commands_apply_changes(spark, loaded, tmp_path):
    pending_transaction = {"reference_id": "NEW", "amount": 5, "status": "pending"}
    changes = {
        "transaction_feed": [
            {"message_id": 1, "received_at": "2026-01-01", **pending_transaction}
        ],
        "customer_deletions": [
            {"customer_id": n, "requested_at": "2026-01-01"} for n in range(21)
        ],
    }
    landing_dir = write_landing(tmp_path / "landing", changes)
    store_dir = str(shutil.copytree(loaded, tmp_path / "store"))
    assert main(["update", "append", landing_dir, store_dir]) == 0
    assert main(["update", "erase", landing_dir, store_dir]) == 0
    remaining_df = (
        ParquetStore(spark, store_dir).read("transactions").select("id", "reference_id")
    )
    assert to_tuples(remaining_df) == [(1001, "NEW")]

    source_path = f"{landing_dir}/transaction_feed.*"
    assert main(["stream", "settlement", source_path, f"{tmp_path}/job"]) == 0
    assert (
        PendingSettlement(spark, f"{tmp_path}/job").result().first().outcome == "open"
    )


def test_streaming_load_matches_batch_load(spark, extracts, loaded, tmp_path):
    source_path = f"{extracts}/transactions.csv"
    store_dir = f"{tmp_path}/store"
    stream_args = [
        "stream",
        "load",
        source_path,
        f"{tmp_path}/job",
        "--format",
        "csv",
        "--store",
        store_dir,
    ]
    assert main(stream_args) == 0
    streamed_df, batch_df = (
        ParquetStore(spark, root).read("transactions") for root in (store_dir, loaded)
    )
    assert to_multiset(streamed_df) == to_multiset(batch_df)


def test_portal_endpoints_return_results_immediately_after_load(
    spark, loaded, tmp_path
):
    def query_endpoint(endpoint, *parameters):
        output_path = f"{tmp_path}/{endpoint}"
        assert (
            main(["ask", loaded, endpoint, *parameters, "--output", output_path]) == 0
        )
        return spark.read.parquet(output_path).collect()

    page = query_endpoint(
        "list_transactions", "min_amount=0", "status=", "page=2", "limit=10"
    )
    assert sorted((row.list_position, row.total) for row in page) == [
        (position, 1000) for position in range(11, 21)
    ]
    (profile,) = query_endpoint("customer_profile", f"id={page[0].customer_id}")
    assert page[0].account_id in [account.id for account in profile.accounts]
    assert query_endpoint("dashboard_summary")[0].total_customers == 20


def test_malformed_record_fails_load_unless_quarantined(spark, extracts, tmp_path):
    shutil.copytree(extracts, tmp_path / "in")
    # Synthetic record with a deliberately malformed amount.
    malformed_record = '9999,1,debit,"12,50",USD,2020-01-01 00:00:00,,completed,X'
    header = ",".join(RAW_SCHEMAS["transactions"].names)
    (tmp_path / "in/transactions.csv/more.csv").write_text(
        f"{header}\n{malformed_record}\n"
    )
    load_args = ["load", f"{tmp_path}/in", f"{tmp_path}/store"]
    assert main(load_args) == 1
    assert not (tmp_path / "store").exists()
    assert main([*load_args, "--quarantine", f"{tmp_path}/aside"]) == 0
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/records")
    assert to_tuples(quarantined_df.select("record_text", "failed_columns")) == [
        (malformed_record, "amount")
    ]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert (
        "idle_accounts\n      Active accounts that have not been"
        in capsys.readouterr().out
    )


def test_predefined_query_accepts_parameters_and_prints_results(
    spark, tmp_path, capsys
):
    transaction = {"id": 1, "amount": 5, "transaction_date": "2001-02-03 04:05:06"}
    landing_dir = write_landing(tmp_path, {"raw_transactions": [transaction]})
    assert main(["query", "filter_on_day", landing_dir, "today=2001-02-03"]) == 0
    assert "2001-02-03 04:05:06" in capsys.readouterr().out
    assert main(["query", "list_loans", landing_dir, "limit=101"]) == 1
