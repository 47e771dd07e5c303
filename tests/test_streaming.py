"""Test streaming jobs. Most batches restart the query, which also exercises checkpoint recovery."""

import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.loading.late_extracts import merge_extract
from tallyhouse.plans.inputs import EXTRACT_DAY
from tallyhouse.reports.views import activity_by_account
from tallyhouse.schema import RAW_SCHEMAS
from tallyhouse.session import STREAM_SETTINGS
from tallyhouse.sources.scratch import get_shared_folder
from tallyhouse.sources.store import ParquetStore
from tallyhouse.streaming import jobs
from tallyhouse.streaming.deliveries import CsvIngestStream, read_deliveries
from tests.support import (
    SimulatedCrashError,
    create_arrow_table,
    column,
    create_df,
    stopping_at_move,
    to_tuples,
)


class InboxWriter:
    """Writes rows as Parquet files to a streaming job's input directory."""

    def __init__(self, spark, folder, job_class, *job_args, snapshot_every=2):
        is_aggregation = issubclass(job_class, jobs.IncrementalAggregationJob)
        options = {"snapshot_every": snapshot_every} if is_aggregation else {}
        self._inbox = folder / "inbox"
        self._numbers = itertools.count()
        self._inbox.mkdir()
        self.job = job_class(spark, f"{folder}/job", *job_args, **options)
        self.arrivals = read_deliveries(spark, str(self._inbox), job_class.reads)

    def drop_off(self, *rows):
        staging_file = self._inbox / "_unfinished"
        pq.write_table(create_arrow_table(self.job.reads, list(rows)), staging_file)
        staging_file.rename(self._inbox / f"{next(self._numbers)}.parquet")

    def deliver(self, *rows):
        """Write rows to the inbox, process all available input and return the sorted result."""
        self.drop_off(*rows)
        return sorted(to_tuples(self.job.catch_up(self.arrivals)))


@pytest.fixture
def store(spark, tmp_path):
    parquet_store = ParquetStore(spark, f"{tmp_path}/store")
    parquet_store.overwrite(
        {"accounts": create_df(spark, "accounts", [{"id": 1}, {"id": 2}])}
    )
    return parquet_store


def make_message(number, minute, **overrides):
    metadata = {"message_id": number, "received_at": f"2026-03-08 02:{minute:02}:00"}
    return {"reference_id": "R", "amount": 5, **metadata, **overrides}


def make_extract_row(number, reference_id, month=1, amount=5):
    txn_date = f"2026-{month:02}-01"
    return {
        "id": number,
        "reference_id": reference_id,
        "amount": amount,
        "transaction_date": txn_date,
    }


@pytest.mark.parametrize("by_month", [False, True])
def test_streaming_load_updates_store_after_each_batch(spark, tmp_path, by_month):
    store = ParquetStore(spark, f"{tmp_path}/store", by_month)
    store.overwrite(
        {
            "transactions": create_df(
                spark, "transactions", [make_extract_row(50, "LOADED")]
            )
        }
    )
    writer = InboxWriter(spark, tmp_path, jobs.TransactionLoad, store)
    scratch_entries_before = set(os.listdir(get_shared_folder(spark)))
    batches = [
        (
            [
                make_extract_row(7, "R"),
                make_extract_row(7, "R"),
                make_extract_row(8, None),
            ],
            [7, 8, 50],
        ),
        (
            [
                make_extract_row(1, "R", amount=-5),
                make_extract_row(9, None),
                make_extract_row(51, "LOADED"),
            ],
            [7, 8, 50],
        ),
        ([make_extract_row(3, " R ", month=2), make_extract_row(8, None)], [3, 8, 50]),
    ]
    query = writer.job.start(writer.arrivals)
    try:
        for rows, expected_ids in batches:
            writer.drop_off(*rows)
            query.processAllAvailable()
            assert column(store.read("transactions"), "id") == expected_ids
    finally:
        query.stop()
    assert set(os.listdir(get_shared_folder(spark))) == scratch_entries_before


def test_interrupted_merge_recovers_and_replay_rewrites_no_files(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), by_month=True)
    merge_extract(
        store,
        create_df(
            spark,
            "transactions",
            [make_extract_row(7, "R"), make_extract_row(8, "S", 3)],
        ),
    )
    unaffected_files = set(tmp_path.glob("transactions/*2026-03/*.parquet"))
    late_df = create_df(
        spark,
        "transactions",
        [make_extract_row(3, "R", month=2), make_extract_row(9, "T")],
    )
    with stopping_at_move(2), pytest.raises(SimulatedCrashError):
        merge_extract(store, late_df)
    merge_extract(store, late_df)
    files = set(tmp_path.glob("transactions/*/*.parquet"))
    merge_extract(store, late_df)
    assert column(store.read("transactions"), "id") == [3, 8, 9]
    assert unaffected_files < files == set(tmp_path.glob("transactions/*/*.parquet"))


def test_uses_rocksdb_state_store_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    for key in STREAM_SETTINGS:
        session.conf.unset(key)
    InboxWriter(session, tmp_path, jobs.PendingSettlement).deliver(
        make_message(1, 0, status="pending")
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert not any(session.conf.get(key, None) for key in STREAM_SETTINGS)


def test_account_summary_does_not_reaggregate_history(
    spark, tmp_path, store, monkeypatch
):
    def make_transaction(message_id, reference_id, amount):
        fields = {
            "account_id": 1,
            "transaction_type": "credit",
            "transaction_date": "2026-01-01",
        }
        return make_message(
            message_id,
            message_id,
            reference_id=str(reference_id),
            amount=amount,
            **fields,
        )

    def spy_activity_by_account(df):
        input_row_counts.append(df.count())
        return activity_by_account(df)

    writer = InboxWriter(spark, tmp_path, jobs.AccountSummary, store)
    input_row_counts = []
    writer.deliver(*(make_transaction(n, n, 1) for n in range(40)))
    monkeypatch.setattr(jobs, "activity_by_account", spy_activity_by_account)
    assert writer.deliver(
        make_transaction(50, 0, 100), make_transaction(51, "new", 1000)
    )[0][3:5] == (41, 1139)
    assert input_row_counts == [2, 1]


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before it is stored", "after it is stored"]
)
def test_failed_batch_is_counted_exactly_once(spark, tmp_path, stored):
    def make_row(row_id, timestamp):
        return {"id": row_id, "amount": 5, "transaction_date": timestamp}

    writer = InboxWriter(spark, tmp_path, jobs.DailyTotals, EXTRACT_DAY)
    writer.deliver(
        make_row(1, "2026-04-11"),
        make_row(2, "2999-01-01"),
        make_row(3, "2026-04-10 23:59:59"),
    )
    with stopping_at_move(0, once_done=stored), pytest.raises(StreamingQueryException):
        writer.deliver(make_row(1, "2026-04-11"), make_row(4, "2026-04-11"))
    totals = writer.deliver(make_row(4, "2026-04-11"), make_row(5, "2026-04-11"))
    assert [(str(day), *rest) for day, *rest in totals] == [
        ("2026-04-11", 3, 15),
        ("2999-01-01", 1, 5),
    ]


@pytest.mark.parametrize("every", [1, 2])
def test_correction_retracts_transaction_from_previous_account(
    spark, tmp_path, store, every
):
    def extract_summaries(rows):
        return [
            (account_id, n, credit, debit, last.day)
            for account_id, _, _, n, credit, debit, last in rows
        ]

    def make_transaction(message_id, reference_id, account_id, txn_type, day):
        fields = {
            "account_id": account_id,
            "transaction_type": txn_type,
            "reference_id": reference_id,
        }
        return make_message(
            message_id, message_id, transaction_date=f"2026-01-0{day}", **fields
        )

    writer = InboxWriter(
        spark, tmp_path, jobs.AccountSummary, store, snapshot_every=every
    )
    initial = writer.deliver(
        make_transaction(2, "R", 1, "credit", 9),
        make_transaction(3, "S", 1, "debit", 4),
    )
    assert extract_summaries(initial) == [(1, 2, 5, 5, 9)]
    reassigned = writer.deliver(make_transaction(4, "R", 2, "debit", 1))
    assert extract_summaries(reassigned) == [(1, 1, 0, 5, 4), (2, 1, 0, 5, 1)]
    retracted = writer.deliver(
        make_transaction(1, "R", 1, "credit", 8),
        make_transaction(5, "S", None, "debit", 4),
    )
    assert extract_summaries(retracted) == [(2, 1, 0, 5, 1)]


def test_hourly_violation_counts_accumulate_across_batches(spark, tmp_path, store):
    writer = InboxWriter(spark, tmp_path, jobs.QualityMonitor, store)
    valid_message = make_message(1, 0, account_id=1)
    invalid_message = make_message(2, 59, account_id=3, amount=0, status="odd")
    assert [row[1:] for row in writer.deliver(valid_message)] == [
        (1, 0, 0, 0, 0, 0, 0, True)
    ]
    with stopping_at_move(0, once_done=True), pytest.raises(StreamingQueryException):
        writer.deliver(invalid_message)
    assert [row[1:] for row in writer.deliver(invalid_message)] == [
        (3, 2, 0, 2, 0, 0, 2, False)
    ]


def test_quality_monitor_picks_up_new_accounts_without_restart(spark, tmp_path, store):
    writer = InboxWriter(spark, tmp_path, jobs.QualityMonitor, store)
    query = writer.job.start(writer.arrivals)
    try:
        writer.drop_off(make_message(1, 0, account_id=3))
        query.processAllAvailable()
        store.overwrite({"accounts": create_df(spark, "accounts", [{"id": 3}])})
        writer.drop_off(make_message(2, 0, account_id=3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(
        writer.job.result().select("element_count", "unknown_account")
    ) == [(2, 1)]


def test_pending_settlement_uses_earliest_received_outcome(spark, tmp_path):
    def extract_outcomes(rows):
        return [
            (reference_id, outcome, seconds)
            for reference_id, _, outcome, _, seconds in rows
        ]

    writer = InboxWriter(spark, tmp_path, jobs.PendingSettlement)
    never_pending = make_message(9, 0, status="failed", reference_id="S")
    initial = writer.deliver(make_message(1, 10, status="pending "), never_pending)
    assert extract_outcomes(initial) == [("R", "open", None)]
    assert extract_outcomes(writer.deliver(make_message(2, 30, status="failed"))) == [
        ("R", "failed", 1200)
    ]
    assert extract_outcomes(writer.deliver(make_message(3, 9, status="completed"))) == [
        ("R", "completed", -60)
    ]


def test_file_is_loaded_regardless_of_modification_time(spark, tmp_path, store):
    writer = InboxWriter(spark, tmp_path, jobs.TransactionLoad, store)
    writer.deliver({"id": 1, "reference_id": "R", "amount": 5})
    writer.drop_off({"id": 2, "reference_id": "S", "amount": 5})
    os.utime(tmp_path / "inbox/1.parquet", (1, 1))
    assert writer.job.catch_up(writer.arrivals).count() == 2


def test_csv_stream_parses_strictly_and_quarantines_malformed_records(
    spark, tmp_path, store
):
    (tmp_path / "inbox").mkdir()
    header = ",".join(RAW_SCHEMAS["transactions"].names)
    records = (
        '1,2,debit,5.5,,,"two\nlines",pending,R\n2,2,debit,"12,50",,,,pending,S\r\n'
    )
    (tmp_path / "inbox/a [1].csv").write_bytes(f"{header}\r\n{records}".encode())
    stream = CsvIngestStream(
        spark, f"{tmp_path}/inbox", "raw_transactions", f"{tmp_path}/intake"
    )
    stream.start(availableNow=True).awaitTermination()
    job = jobs.TransactionLoad(spark, f"{tmp_path}/job", store)
    (row,) = job.catch_up(stream.arrivals()).collect()
    assert (row.amount, row.currency, row.description) == (5.5, "USD", "two\nlines")
    quarantined_df = spark.read.parquet(f"{tmp_path}/intake/unreadable/batch-*")
    assert to_tuples(quarantined_df.select("line", "failed_columns")) == [(4, "amount")]
