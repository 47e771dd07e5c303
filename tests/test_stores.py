import logging
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tallyhouse.loading.full_load import store_bank
from tallyhouse.operators.cleanse import conform_to_schema
from tallyhouse.plans.inputs import Inputs
from tallyhouse.schema import STORED_SCHEMAS
from tallyhouse.sources import scratch
from tallyhouse.sources.database import DatabaseStore
from tallyhouse.sources.store import ParquetStore
from tests.support import (
    SimulatedCrashError,
    to_multiset,
    column,
    create_df,
    stopping_at_move,
    to_tuples,
)


@pytest.fixture(params=["parquet", "parquet by month", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        return DatabaseStore.in_process(spark)
    return ParquetStore(spark, str(tmp_path), by_month=request.param != "parquet")


def create_df_with_ids(spark, table, *ids):
    return create_df(spark, table, [{"id": row_id, "status": "new"} for row_id in ids])


def test_round_trip_preserves_values_and_types(spark, awkward_dir, store):
    bank = Inputs(spark, awkward_dir).bank
    for table, df in store_bank(bank, store).items():
        assert df.dtypes == bank[table].dtypes
        assert to_multiset(df) == to_multiset(bank[table])


def test_overwrite_replaces_rows_and_append_adds_rows(spark, store):
    store.overwrite({"transactions": create_df_with_ids(spark, "transactions", 1, 2)})
    store.overwrite({"transactions": create_df_with_ids(spark, "transactions", 3)})
    store.append(
        "transactions", create_df_with_ids(spark, "transactions", 2**63 - 1, -(2**63))
    )
    stored_df = store.read("transactions").where(col("status") == "new")
    assert column(stored_df, "id") == [-(2**63), 3, 2**63 - 1]


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.overwrite(
        {table: create_df_with_ids(spark, table, 1) for table in ("customers", "loans")}
    )
    failing_df = store.read("loans").withColumn(
        "id", raise_error("made to fail").cast("bigint")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        store.overwrite(
            {
                "customers": create_df_with_ids(spark, "customers", 2),
                "loans": failing_df,
            }
        )
    assert (
        column(store.read("customers"), "id")
        == column(store.read("loans"), "id")
        == [1]
    )


@pytest.mark.parametrize("move", range(6))
def test_overwrite_is_atomic_when_interrupted_at_any_step(spark, tmp_path, move):
    tables = ("customers", "accounts")
    store = ParquetStore(spark, str(tmp_path))
    store.overwrite({table: create_df_with_ids(spark, table, 1) for table in tables})
    with stopping_at_move(move), pytest.raises(SimulatedCrashError):
        store.overwrite(
            {t: store.read(t).withColumn("id", col("id") + 1) for t in tables}
        )

    committed = move > 0
    reopened = ParquetStore(spark, str(tmp_path))
    if committed:
        with pytest.raises(RuntimeError, match="half replaced"):
            reopened.read("customers")
    reopened.recover()
    assert [column(reopened.read(table), "id") for table in tables] == [
        [1 + committed]
    ] * 2


def test_read_months_prunes_other_partitions(spark, tmp_path):
    rows = [{"id": 1, "transaction_date": "2026-01-31 23:59:59"}, {"id": 2}]
    ParquetStore(spark, str(tmp_path), by_month=True).overwrite(
        {"transactions": create_df(spark, "transactions", rows)}
    )
    (tmp_path / "transactions/month_key=unknown/unreadable.parquet").write_text(
        "not Parquet"
    )
    assert column(
        ParquetStore(spark, str(tmp_path)).read_months(["2026-01"]), "id"
    ) == [1]


def test_overwrite_months_can_clear_multiple_partitions(spark, tmp_path):
    rows = [{"id": n, "transaction_date": f"2026-0{n}-01"} for n in (1, 2, 3)]
    store = ParquetStore(spark, str(tmp_path), by_month=True)
    store.overwrite({"transactions": create_df(spark, "transactions", rows)})
    store.overwrite_months(["2026-01", "2026-03"], create_df(spark, "transactions", []))
    assert column(store.read("transactions"), "id") == [2]


def test_database_writes_are_logged(spark, caplog):
    database = DatabaseStore.in_process(spark)
    with caplog.at_level(logging.INFO, "tallyhouse"):
        database.overwrite({"loans": create_df_with_ids(spark, "loans", 1, 2)})
        database.append("loans", create_df_with_ids(spark, "loans", 3))
    assert caplog.messages == [
        "loans: overwrite wrote 2 rows",
        "loans: append wrote 1 rows",
    ]


def test_database_append_is_idempotent_and_rejects_id_conflicts(spark):
    database = DatabaseStore.in_process(spark)
    database.overwrite({"loans": create_df_with_ids(spark, "loans", 1, 2)})
    database.append("loans", create_df_with_ids(spark, "loans", 2, 3))
    assert column(database.read("loans"), "id") == [1, 2, 3]
    with pytest.raises(ValueError, match="share an id"):
        database.append(
            "loans", create_df(spark, "loans", [{"id": 3, "status": "different"}])
        )


def test_jdbc_url_and_credentials_are_read_from_spark_conf(spark, configure):
    # The URL and password are dummy test values.
    configure(
        {
            "spark.tallyhouse.jdbc.url": "jdbc:x://db",
            "spark.tallyhouse.jdbc.password": "sesame",
        }
    )
    database = DatabaseStore.from_settings(spark)
    assert (database.url, database.options) == ("jdbc:x://db", {"password": "sesame"})
    assert "sesame" not in repr(database)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def session_without_shared_folder(master):
    session = mock.Mock(conf={"spark.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_never_falls_back_to_local_storage():
    cluster_session = session_without_shared_folder("yarn")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_shared_folder(cluster_session)
    with pytest.raises(ValueError, match="in-process"):
        DatabaseStore.in_process(cluster_session)
    assert Path(
        scratch.get_shared_folder(session_without_shared_folder("local[2]"))
    ).is_dir()


def test_jdbc_connection_count_is_configurable(spark, configure):
    configure({"spark.tallyhouse.jdbc.connections": "64"})
    database = DatabaseStore.from_settings(spark, "jdbc:derby:memory:unused")
    assert (database.connections, database.options) == (64, {})


def test_partition_pruning_keeps_far_future_dates_and_drops_null_dates(spark, tmp_path):
    timestamps = [
        "2026-03-31 23:59:59",
        "2026-04-01 00:00:00",
        "+10000-01-01 00:00:00",
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(timestamps)), "id long, transaction_date string"
    )
    store = ParquetStore(spark, str(tmp_path), by_month=True)
    store.overwrite(
        {"transactions": conform_to_schema(df, STORED_SCHEMAS["transactions"])}
    )
    assert sorted(to_tuples(store.read_period("2026-04-01", None).select("id"))) == [
        (1,),
        (2,),
    ]
    assert sorted(to_tuples(store.read_period("", "2026-04-01").select("id"))) == [
        (0,),
        (1,),
    ]
    assert store.read_period(None, None).count() == 4
