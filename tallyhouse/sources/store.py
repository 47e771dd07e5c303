"""Parquet table storage, with one directory per table."""

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.times import month_key
from tallyhouse.operators.filters import TimeBound, filter_months, filter_time_range
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.sieve import Sieve
from tallyhouse.schema import STORED_SCHEMAS, TABLES, TEXT
from tallyhouse.session import (
    COMPRESSION_SETTINGS,
    PARQUET_CODEC_KEY,
    tune_shuffle_partitions,
    run_concurrently,
)
from tallyhouse.sources.files import Location
from tallyhouse.sources.swap import FolderSwap

MONTH_PARTITION_COLUMN = "month_key"


class Store(Protocol):
    """Storage interface for the four tables, written by loads and read by checks and queries."""

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored schema."""

    def read_period(self, start: TimeBound, end: TimeBound) -> DataFrame:
        """Read transactions within optional inclusive bounds, minimizing the data scanned."""

    def overwrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, parent tables first."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""


def month_partition(transaction_date: Column) -> Column:
    """Return the month partition value for a transaction date, or ``unknown`` if it is null."""
    return coalesce(month_key(transaction_date), lit("unknown"))


class ParquetStore:
    """Stores plain Parquet tables at ``<root>/<table>``. Supports one writer at a time.

    Transactions are clustered by account and date, and other tables' files are sorted by id, so
    selective reads can skip most data using Parquet statistics.

    Overwritten data is retained under ``<root>/_swap/*/replaced`` until it is expired.

    Args:
        by_month: partition transactions by month on the next overwrite. A store that is already
            partitioned stays partitioned.
    """

    def __init__(self, spark: SparkSession, root: str, by_month: bool = False):
        self._spark = spark
        self._root = Location(spark, root)
        self._wants_months = by_month
        self._tables = FolderSwap(self._root, self._root / "_swap/tables", order=TABLES)
        self._months = FolderSwap(
            self._root / "transactions", self._root / "_swap/months"
        )

    @property
    def by_month(self) -> bool:
        """Whether the transactions table is partitioned by month."""
        table_dir = self._root / "transactions"
        return table_dir.holds(f"{MONTH_PARTITION_COLUMN}=*") or (
            self._wants_months and not table_dir.holds("*.parquet")
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return (self._root / table).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self._scan(table).drop(MONTH_PARTITION_COLUMN)

    def read_period(self, start: TimeBound, end: TimeBound) -> DataFrame:
        """Read transactions within optional inclusive bounds, pruning any month partitions."""
        df = filter_time_range(
            self._scan("transactions"), "transaction_date", start, end
        )
        return (
            filter_months(df, MONTH_PARTITION_COLUMN, start, end).drop(
                MONTH_PARTITION_COLUMN
            )
            if self.by_month
            else df
        )

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read transactions for the given months, using partition pruning."""
        return (
            self._scan("transactions")
            .where(col(MONTH_PARTITION_COLUMN).isin(*months))
            .drop(MONTH_PARTITION_COLUMN)
        )

    def overwrite(
        self, tables: Mapping[str, DataFrame], retained_df: DataFrame | None = None
    ) -> None:
        """Atomically overwrite the given tables. The inputs may read from the tables they replace.

        Args:
            retained_df: existing transactions to keep alongside the new ones, without reclustering.
        """
        self.recover()
        by_month = self._wants_months or self.by_month
        with self._tables.replacing() as staging_dir:

            def write_table(table: str) -> None:
                _build_writer(table, tables[table], by_month).parquet(
                    (staging_dir / table).uri
                )

            run_concurrently(self._spark, write_table, tables)
            _append_retained_rows(retained_df, staging_dir / "transactions", by_month)

    def overwrite_months(
        self,
        months: Collection[str],
        transactions_df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Like ``overwrite``, for these month partitions only. Months with no rows are emptied."""
        self.recover()
        empty_writer = _build_writer(
            "transactions", transactions_df.limit(0), by_month=False
        )
        with self._months.replacing() as staging_dir:
            _build_writer("transactions", transactions_df, by_month=True).parquet(
                staging_dir.uri
            )
            _append_retained_rows(retained_df, staging_dir, by_month=True)
            for partition_dir in (
                staging_dir / f"{MONTH_PARTITION_COLUMN}={month}" for month in months
            ):
                if not partition_dir.exists():
                    empty_writer.parquet(partition_dir.uri)

    def amend(
        self, deletes_df: DataFrame, inserts_df: DataFrame, months: Collection[str]
    ) -> None:
        """Atomically delete transactions by the ids in ``deletes_df`` and insert ``inserts_df``.

        Unaffected rows are copied without a shuffle. A partitioned store rewrites only ``months``,
        which must cover all deleted and inserted rows.
        """
        self.recover()
        existing_df = (
            self.read_months(months) if self.by_month else self.read("transactions")
        )
        candidates_df, retained_df = Sieve.of(deletes_df, "id").split(existing_df, "id")
        recluster_df = union_all(
            [candidates_df.join(deletes_df, "id", "left_anti"), inserts_df]
        )
        if self.by_month:
            self.overwrite_months(months, recluster_df, retained_df)
        else:
            self.overwrite({"transactions": recluster_df}, retained_df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self.recover()
        _build_writer(table, df, self.by_month).parquet(
            (self._root / table).uri, "append"
        )

    def recover(self) -> None:
        """Complete an interrupted overwrite. Jobs call this before reading."""
        self._tables.finish()
        self._months.finish()

    def _scan(self, table: str) -> DataFrame:
        if self._tables.is_unfinished() or self._months.is_unfinished():
            raise RuntimeError(
                f"{self._root.uri} is half replaced; rerun the job or recover() it"
            )
        schema = StructType(list(STORED_SCHEMAS[table]))
        if table == "transactions" and self.by_month:
            schema.add(MONTH_PARTITION_COLUMN, TEXT)
        tune_shuffle_partitions(self._spark, (self._root / table).size())
        return self._spark.read.schema(schema).parquet((self._root / table).uri)


def _append_retained_rows(
    retained_df: DataFrame | None, target_dir: Location, by_month: bool
) -> None:
    if retained_df is not None:
        _build_writer("transactions", retained_df, by_month, cluster=False).parquet(
            target_dir.uri, "append"
        )


def _build_writer(
    table: str, df: DataFrame, by_month: bool, cluster: bool = True
) -> DataFrameWriter:
    df = df.to(STORED_SCHEMAS[table])
    if table != "transactions":
        return df.sortWithinPartitions("id").write
    partition_cols = (
        {MONTH_PARTITION_COLUMN: month_partition(col("transaction_date"))}
        if by_month
        else {}
    )
    sort_cols = ["account_id", "transaction_date", "id"]
    if cluster:
        # Range partition on the full sort key to balance file sizes despite month or account skew.
        df = df.repartitionByRange(*partition_cols.values(), *sort_cols)
    writer = (
        df.withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .write
    )
    # Each merge rewrites changed months and retains the old files, so compression is worth the cost.
    codec = df.sparkSession.conf.get(
        PARQUET_CODEC_KEY, COMPRESSION_SETTINGS[PARQUET_CODEC_KEY]
    )
    return writer.partitionBy(*partition_cols).option("compression", codec)
