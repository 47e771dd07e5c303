"""Structured Streaming job definitions.

Late banking records must never be dropped, so no job uses a watermark. Results depend only on
which rows have arrived, regardless of batch boundaries, ordering or restarts.
"""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from datetime import date
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.basics import any_of
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.times import hour_start, whole_seconds
from tallyhouse.loading.feed import last_per_reference, get_valid_messages
from tallyhouse.loading.late_extracts import merge_extract
from tallyhouse.operators.cleanse import filter_positive, trim_strings
from tallyhouse.operators.filters import filter_trailing_days
from tallyhouse.operators.joins import sharing_key, with_parent
from tallyhouse.operators.reshape import union_with_label, union_all
from tallyhouse.quality.rules import Between, InSet, NotNull
from tallyhouse.reports.views import accounts_with_activity, activity_by_account
from tallyhouse.schema import ARRIVAL_ORDER, STATUSES, TYPES
from tallyhouse.session import STREAM_SETTINGS, unless_set
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import ParquetStore, Store
from tallyhouse.streaming.batch_table import (
    BATCH_ID,
    BatchTable,
    Combine,
    keep_latest_batch_per_key,
)


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that checkpoint to ``folder`` and resume from it."""

    reads: ClassVar[str]

    spark: SparkSession
    folder: str

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start processing a stream of the ``reads`` table with the given Spark trigger options.

        State is stored on disk unless the session configures its own state store provider.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._write(batch_df, batch_id)

        writer = (
            self._prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(write_batch)
        )
        with unless_set(stream_df.sparkSession, STREAM_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last processed batch."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result. Must be idempotent, as a restart may replay a batch."""


@dataclass
class TransactionLoad(StreamJob):
    """Merges transaction extracts into ``store`` as they arrive.

    After each batch, the store matches a full load of all data received so far, including its
    pre-existing rows.
    """

    reads = "raw_transactions"
    store: ParquetStore
    keep_null_keys: bool = False

    def result(self) -> DataFrame:
        return self.store.read("transactions")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_extract(self.store, batch_df, self.keep_null_keys)


@dataclass
class IncrementalAggregationJob(StreamJob):
    """Base class for jobs that write per-batch results to ``folder`` and merge them on read."""

    _: KW_ONLY
    snapshot_every: int = 50

    def result(self) -> DataFrame:
        return self._table().read()

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge the stored rows of multiple batches into the final result."""

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().write(batch_df, batch_id)

    def _table(
        self, name: str = "result", combine: Combine | None = None
    ) -> BatchTable:
        table_dir = f"{self.folder}/{name}"
        return BatchTable(
            self.spark, table_dir, combine or self._combine, self.snapshot_every
        )


@dataclass
class DailyTotals(IncrementalAggregationJob):
    """Counts and sums deduplicated transactions by day, starting 30 days before ``today``."""

    reads = "raw_transactions"
    today: date

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        day = col("transaction_date").cast("date").alias("transaction_day")
        # dropDuplicates would shuffle every copy of an id to one task; partial aggregation avoids it.
        # current_timestamp is constant within a batch, so it identifies ids seen in earlier batches.
        return (
            filter_trailing_days(
                filter_positive(stream_df), "transaction_date", self.today
            )
            .withColumn("batch_time", current_timestamp())
            .groupBy("id", day, "amount")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .withColumns({"transaction_count": lit(1), "amount_sum": col("amount")})
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._write(self._combine(batch_df), batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("transaction_day").agg(
            F.sum("transaction_count").alias("transaction_count"),
            money_sum(col("amount_sum")).alias("amount_sum"),
        )


@dataclass
class PendingSettlement(IncrementalAggregationJob):
    """Tracks the first outcome of each pending reference in the feed, or ``open`` if unsettled."""

    reads = "transaction_feed"

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        is_pending = col("status") == "pending"
        settled_at = col("settled.received_at")
        return (
            trim_strings(stream_df)
            .where(
                (col("reference_id") != "")
                & col("status").isin(*STATUSES["transactions"])
            )
            .groupBy("reference_id")
            .agg(
                F.min(when(is_pending, col("received_at"))).alias("pending_at"),
                F.min(when(~is_pending, struct(*ARRIVAL_ORDER, "status"))).alias(
                    "settled"
                ),
            )
            .where(col("pending_at").isNotNull())
            .select(
                "reference_id",
                "pending_at",
                coalesce("settled.status", lit("open")).alias("outcome"),
                settled_at.alias("settled_at"),
                whole_seconds(col("pending_at"), settled_at).alias("seconds_to_settle"),
            )
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        return keep_latest_batch_per_key(rows, "reference_id")


@dataclass
class AccountSummary(IncrementalAggregationJob):
    """Maintains each account's credits, debits and last transaction date from the feed.

    Each batch adds its messages to the stored totals and retracts the messages they supersede. The
    last transaction date cannot be retracted that way, so when a correction invalidates it, it is
    recomputed from the account's message history.
    """

    reads = "transaction_feed"
    store: Store

    def result(self) -> DataFrame:
        return accounts_with_activity(
            self.store.read("accounts"), super().result(), "inner"
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_messages(stream_df).drop("currency", "description", "status")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_table = self._table("messages", last_per_reference)
        incoming_df = messages_table.write(last_per_reference(batch_df), batch_id)
        is_prior_batch = col(BATCH_ID) < batch_id
        history_df = sharing_key(
            messages_table.versions().where(is_prior_batch), "reference_id", incoming_df
        )
        previous_df = materialize(
            last_per_reference(history_df).drop(BATCH_ID), "earlier-messages"
        )
        current_df = last_per_reference(previous_df.unionByName(incoming_df))
        parts = {
            "added": activity_by_account(current_df),
            "withdrawn": activity_by_account(previous_df),
        }
        if batch_id > 0:
            affected_df = union_all([previous_df, incoming_df])
            stored_df = sharing_key(
                self._table().versions().where(is_prior_batch),
                "account_id",
                affected_df,
            )
            parts["stored"] = self._combine(stored_df)
        summaries_df = materialize(
            self._netted(union_with_label(parts, "part")), "summaries"
        )
        super()._write(self._with_lost_dates(summaries_df, messages_table), batch_id)

    @staticmethod
    def _netted(parts: DataFrame) -> DataFrame:
        stored_date, added_date, retracted_date = (
            F.max(when(col("part") == part, col("last_transaction_date")))
            for part in ("stored", "added", "withdrawn")
        )
        sign = when(col("part") == "withdrawn", -1).otherwise(1)
        by_account = parts.dropna(subset="account_id").groupBy("account_id")
        return by_account.agg(
            F.sum(sign * col("transaction_count")).alias("transaction_count"),
            money_sum(sign * col("total_credits")).alias("total_credits"),
            money_sum(sign * col("total_debits")).alias("total_debits"),
            greatest(stored_date, added_date).alias("last_transaction_date"),
            (
                any_of([retracted_date == stored_date])
                & ~any_of([added_date >= stored_date])
            ).alias("date_in_doubt"),
        )

    @staticmethod
    def _with_lost_dates(
        summaries_df: DataFrame, messages_table: BatchTable
    ) -> DataFrame:
        stale_df = summaries_df.where("date_in_doubt").drop("last_transaction_date")
        if not stale_df.isEmpty():
            history_df = messages_table.versions()
            account_history_df = sharing_key(history_df, "account_id", stale_df)
            current_df = last_per_reference(
                sharing_key(history_df, "reference_id", account_history_df)
            )
            last_dates_df = activity_by_account(current_df).select(
                "account_id", "last_transaction_date"
            )
            valid_df = summaries_df.where(~col("date_in_doubt"))
            summaries_df = valid_df.unionByName(
                stale_df.join(last_dates_df, "account_id", "left")
            )
        return summaries_df.drop("date_in_doubt")

    def _combine(self, rows: DataFrame) -> DataFrame:
        return keep_latest_batch_per_key(rows, "account_id").where(
            col("transaction_count") > 0
        )


@dataclass
class QualityMonitor(IncrementalAggregationJob):
    """Counts data quality violations in incoming messages per clock hour, including duplicates.

    Each batch is validated against the accounts in ``store`` at processing time.
    """

    reads = "transaction_feed"
    store: Store

    @staticmethod
    def _faults() -> dict[str, Column]:
        return {
            "bad_amount": Between("amount", low=Decimal("0.01")).flags(),
            "bad_type": InSet("transaction_type", TYPES["transactions"]).flags(),
            "bad_status": InSet("status", STATUSES["transactions"]).flags(),
            "future_date": col("transaction_date") > col("received_at"),
            "null_account": NotNull("account_id").flags(),
        }

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return trim_strings(stream_df).withColumn(
            "hour_start", hour_start(col("received_at"))
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per account and hour so that hot accounts do not skew the join.
        counts_df = batch_df.groupBy("hour_start", "account_id").agg(
            count("*").alias("element_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in self._faults().items()
            ),
        )
        is_unknown_account = col("account_id").isNotNull() & col("known").isNull()
        accounts_df = self.store.read("accounts")
        joined_df = with_parent(
            counts_df, "account_id", accounts_df, "left", known="id"
        ).withColumn(
            "unknown_account",
            when(is_unknown_account, col("element_count")).otherwise(0),
        )
        super()._write(self._combine(joined_df), batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        violation_cols = [*self._faults(), "unknown_account"]
        return (
            rows.groupBy("hour_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("element_count", *violation_cols)
                )
            )
            .withColumn("success", greatest(*violation_cols) == 0)
        )
