"""Load the branch offices' dirty CSV files and report the outcome of every record."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    size,
    split,
    when,
)

from tallyhouse.functions.basics import any_of
from tallyhouse.loading.cleaning import get_load_candidates
from tallyhouse.loading.full_load import CONTROL_AMOUNTS
from tallyhouse.loading.quarantine import quarantine_records
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.schema import BUSINESS_KEYS, MONEY, RAW_SCHEMAS, TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_records
from tallyhouse.sources.csv_lines import read_csv_files
from tallyhouse.sources.csv_records import MALFORMED, UNCONVERTIBLE
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)


def read_branch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the records of all files in ``folder``, regardless of name or header.

    Each file is assigned to the table whose schema shares the most columns with its header. If
    there is no single best match, its entity is ``unknown``.
    """
    files = read_csv_files(spark, {"unknown": folder})
    columns = split("header", ",")
    overlap = {
        t: size(array_intersect(columns, lit(RAW_SCHEMAS[t].names))) for t in TABLES
    }
    best_matches = (
        when(
            count > greatest(*(overlap[other] for other in TABLES if other != table)),
            table,
        )
        for table, count in overlap.items()
    )
    entities = files.headers.select(
        "file_name", coalesce(*best_matches, "entity").alias("entity")
    )
    return files.records.drop("entity").join(entities, "file_name")


def _classify_outcomes(table: str, typed: DataFrame, loaded: DataFrame) -> DataFrame:
    amount = (
        col(CONTROL_AMOUNTS[table])
        if table in CONTROL_AMOUNTS
        else lit(None).cast(MONEY)
    )
    is_bad_amount = (
        ~any_of([col("values.amount") > 0]) if table == "transactions" else lit(False)
    )
    cleaning_outcome = when(isnotnull("id"), "loaded").when(is_bad_amount, "bad_amount")
    outcome = coalesce("fault", cleaning_outcome, lit("duplicate")).alias("fate")
    stored = loaded.select("record_id", "id", amount.alias("money"))
    return typed.join(stored, "record_id", "left").select(
        "record_id", "entity", outcome, "failed_columns", "id", "money"
    )


def _log_totals(outcomes: DataFrame) -> None:
    entity = when(col("entity").isin(*TABLES), col("entity")).otherwise("other")
    outcome_groups = [
        ["loaded"],
        ["bad_amount", "duplicate"],
        [MALFORMED, UNCONVERTIBLE],
    ]
    counts = (count_if(col("fate").isin(group)) for group in outcome_groups)
    for totals in sorted(outcomes.groupBy(entity).agg(F.count("*"), *counts).collect()):
        log.info("%s: read %d records, loaded %d, dropped %d, quarantined %d", *totals)


def load_branch_records(
    records: DataFrame, store: Store, quarantine_path: str, loaded_at: datetime
) -> DataFrame:
    """Overwrite the stored tables with the cleaned ``records`` and quarantine unparseable ones.

    Branch ids may not be unique: among records with the same key and id, the first is kept.

    Returns:
        Each record's ``fate``: ``malformed``, ``unconvertible`` (with its ``failed_columns``),
        ``bad_amount``, ``duplicate`` or ``loaded`` (with its stored ``id`` and ``money``).
    """
    spark = records.sparkSession

    def parse_and_clean(table: str) -> tuple[DataFrame, DataFrame]:
        table_records = records.where(col("entity") == table)
        defaults = csv_records.column_defaults(table, loaded_at)
        typed = materialize(
            csv_records.parse_records(table_records, RAW_SCHEMAS[table], defaults),
            table,
        )
        candidates = get_load_candidates(table, csv_records.get_parsed_rows(typed))
        deduplicated = first_per_key(
            candidates, [BUSINESS_KEYS.get(table, "id")], ["id", "record_id"]
        )
        return typed, materialize(deduplicated, table)

    typed, loaded = zip(*run_concurrently(spark, parse_and_clean, TABLES), strict=True)
    unknown_records = records.where(~col("entity").isin(*TABLES)).withColumn(
        "fault", lit(MALFORMED)
    )
    quarantine_records(
        union_all([*map(csv_records.unreadable, typed), unknown_records]),
        quarantine_path,
    )
    store.overwrite(dict(zip(TABLES, loaded, strict=True)))
    unknown_outcomes = unknown_records.select(
        "record_id", "entity", col("fault").alias("fate")
    )
    outcomes = materialize(
        union_all([*map(_classify_outcomes, TABLES, typed, loaded), unknown_outcomes]),
        "fates",
    )
    _log_totals(outcomes)
    return outcomes
