import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.plans.inputs import Inputs
from tallyhouse.session import TASK_SIZE_SETTINGS
from tallyhouse.sources.csv_extracts import read_extract, write_extract
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.store import ParquetStore
from tests.support import create_arrow_table, write_landing

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def plain(spark):
    """Return a session with the task size settings unset and a minimum of one scan partition."""
    session = spark.newSession()
    for key in TASK_SIZE_SETTINGS:
        session.conf.unset(key)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def test_rows_per_scan_task_do_not_grow_with_table_size(plain, tmp_path):
    def get_max_task_rows(num_files):
        table_path = tmp_path / str(num_files) / "raw_transactions.parquet"
        table_path.mkdir(parents=True)
        for n in range(num_files):
            pq.write_table(
                create_arrow_table("raw_transactions", [{"id": n}]),
                table_path / f"{n}.parquet",
            )
        df = read_landing(plain, str(table_path.parent), "raw_transactions")
        partition_counts_df = df.groupBy(spark_partition_id()).count()
        return max(row["count"] for row in partition_counts_df.collect())

    assert get_max_task_rows(30) == get_max_task_rows(6)
    assert {
        key: plain.conf.get(key) for key in TASK_SIZE_SETTINGS
    } == TASK_SIZE_SETTINGS


def test_preserves_user_configured_task_size(plain, empty_dir):
    plain.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    read_landing(plain, empty_dir, "raw_transactions")
    assert plain.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


@pytest.fixture
def miniature(plain, monkeypatch):
    """Return a session with two shuffle partitions, sized for a few hundred rows per task."""
    monkeypatch.setattr("tallyhouse.session._BYTES_PER_PARTITION", 8000, raising=False)
    plain.conf.set("spark.sql.shuffle.partitions", "2")
    plain.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    plain.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    plain.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return plain


def landed(session, base_dir, num_rows):
    rows = [
        {"id": n, "account_id": n, "amount": 1, "reference_id": f"R{n}"}
        for n in range(num_rows)
    ]
    return Inputs(
        session, write_landing(base_dir / str(num_rows), {"raw_transactions": rows})
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_rows_per_shuffle_partition_do_not_grow_with_table_size(miniature, tmp_path):
    small_max, large_max = (
        max_partition_rows(landed(miniature, tmp_path, n).transactions)
        for n in (2000, 12_000)
    )
    assert large_max < 1.5 * small_max


def test_reading_small_table_does_not_reduce_initial_partitions(miniature, tmp_path):
    inputs = landed(miniature, tmp_path, 4000)
    inputs.raw("transactions")
    num_partitions = int(miniature.conf.get(INITIAL_PARTITIONS))
    inputs.raw("loans")
    assert int(miniature.conf.get(INITIAL_PARTITIONS)) == num_partitions > 2


def test_preserves_user_configured_initial_partitions(miniature, tmp_path):
    miniature.conf.set(INITIAL_PARTITIONS, "3")
    landed(miniature, tmp_path, 4000).raw("transactions")
    assert miniature.conf.get(INITIAL_PARTITIONS) == "3"


def test_shuffle_partitions_scale_with_csv_extract_size(spark, miniature, tmp_path):
    df = landed(spark, tmp_path, 12_000).raw("transactions")
    write_extract(df, str(tmp_path), "transactions")
    assert (
        max_partition_rows(
            read_extract(miniature, str(tmp_path), "transactions").distinct()
        )
        < 2000
    )


def max_file_rows(store_dir):
    """Return the maximum row count per transactions file; each file is one sort task's output."""
    return max(
        pq.read_metadata(path).num_rows
        for path in store_dir.glob("transactions/*.parquet")
    )


def test_rows_read_from_store_are_sorted_in_small_partitions(
    spark, miniature, tmp_path
):
    df = landed(spark, tmp_path, 12_000).transactions
    ParquetStore(spark, str(tmp_path)).overwrite({"transactions": df})
    store = ParquetStore(miniature, str(tmp_path))
    store.overwrite({"transactions": store.read("transactions")})
    assert max_file_rows(tmp_path) < 4000
