"""Full load of the four CSV extracts into their stored tables."""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.money import money_sum
from tallyhouse.loading.cleaning import clean_bank
from tallyhouse.operators.reshape import union_with_label, union_all
from tallyhouse.schema import Bank
from tallyhouse.sources.csv_extracts import read_extracts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)

# The column whose sum serves as each table's control total.
CONTROL_AMOUNTS = {
    "accounts": "balance",
    "transactions": "amount",
    "loans": "principal_amount",
}


def build_load_report(raw: Bank, stored: Bank) -> DataFrame:
    """Report the rows read, written and dropped for each table, along with its control total.

    The metrics are computed from the data. Observing them during the write would save a pass,
    but would double-count rows when a stage is retried after an executor is lost.
    """

    def aggregate_written(table: str) -> DataFrame:
        amount = col(CONTROL_AMOUNTS[table]) if table in CONTROL_AMOUNTS else lit(0)
        return stored[table].agg(
            count("*").alias("written"), money_sum(amount).alias("money")
        )

    metrics = {
        table: union_all([rows.agg(count("*").alias("read")), aggregate_written(table)])
        for table, rows in raw.items()
    }
    return (
        union_with_label(metrics)
        .groupBy("table_name")
        .agg(
            F.sum("read").alias("rows_read"),
            F.sum("written").alias("rows_written"),
            (F.sum("read") - F.sum("written")).alias("rows_dropped"),
            money_sum(col("money")).alias("money_written"),
        )
    )


def store_bank(bank: Bank, store: Store) -> Bank:
    """Overwrite the four stored tables, parents first, and read them back."""
    store.overwrite(dict(bank.items()))
    return Bank.of(store.read)


def load_bank(raw: Bank, store: Store, keep_null_keys: bool = False) -> DataFrame:
    """Clean the extracts, overwrite the stored tables and return the load report.

    The load does not depend on existing data, so it is safe to rerun after an interruption.
    """
    start_time = time.monotonic()
    stored = store_bank(
        clean_bank(raw, keep_null_keys, in_place=["transactions"]), store
    )
    report = materialize(build_load_report(raw, stored), "load-report")
    for row in report.collect():
        log.info(
            "%s: read %d rows, wrote %d",
            row.table_name,
            row.rows_read,
            row.rows_written,
        )
    log.info("load finished in %.1f s", time.monotonic() - start_time)
    return report


def load_extracts(
    spark: SparkSession, folder: str, store: Store, loaded_at: datetime | None = None
) -> DataFrame:
    """Run ``load_bank`` on a folder of CSV extracts. All four must exist and be fully readable."""
    return load_bank(read_extracts(spark, folder, loaded_at), store)
