"""Audit the rows dropped by a load and repair the resulting orphans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.times import month_start
from tallyhouse.loading.cleaning import clean, get_load_candidates, standardise
from tallyhouse.operators.dedupe import distinct_rows, find_dropped_duplicates
from tallyhouse.operators.joins import find_suspect_foreign_keys, with_parent
from tallyhouse.operators.reshape import (
    explode_matching_cases,
    union_with_label,
    union_all,
)
from tallyhouse.operators.sieve import Sieve
from tallyhouse.schema import BUSINESS_KEYS, FOREIGN_KEYS, Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store


def dedupe_audit(raw: Bank) -> DataFrame:
    """Return every id dropped by deduplication, with its business key and the surviving id."""
    return union_with_label(
        {
            table: find_dropped_duplicates(get_load_candidates(table, raw[table]), key)
            for table, key in BUSINESS_KEYS.items()
        }
    )


def _with_reconciliation_columns(
    df: DataFrame, duplicates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the distinct rows with ``copies``, ``kept_id`` (if any) and ``known_account`` added.

    Rows that occur once, are not dropped as duplicates and have a known account are not shuffled.
    """
    flagged = Sieve.of_repeats(df, "id").mark(df, "id", "_copy")
    flagged = Sieve.of(duplicates, "id").mark(flagged, "id", "_dropped")
    flagged = find_suspect_foreign_keys(df, "account_id", accounts).mark(
        flagged, "account_id", "_orphan"
    )
    is_suspect = col("_copy") | col("_dropped") | col("_orphan")
    checked = (
        distinct_rows(flagged.where(is_suspect).select(*df.columns))
        .transform(with_parent, "id", duplicates, "left", kept_id="kept_id")
        .transform(with_parent, "account_id", accounts, "left", known_account="id")
    )
    unflagged = flagged.where(~is_suspect).select(
        *df.columns, lit(1).alias("copies"), col("account_id").alias("known_account")
    )
    return union_all([checked, unflagged])


def reconcile_transactions(
    raw_transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile the extract's row counts and amounts by month, currency and load outcome.

    A row's outcome (``fate``) is the first match among ``repeated``, ``bad_amount``,
    ``duplicate_reference``, ``loaded_orphan`` and ``loaded``.
    """
    month = month_start(col("transaction_date")).alias("month_start")
    projected = standardise("transactions", raw_transactions).select(
        "id", "account_id", "amount", "currency", month
    )
    duplicates = find_dropped_duplicates(
        get_load_candidates("transactions", raw_transactions), "reference_id"
    )
    enriched = _with_reconciliation_columns(projected, duplicates, accounts)
    outcome = (
        when(coalesce(col("amount") <= 0, lit(True)), "bad_amount")
        .when(col("kept_id").isNotNull(), "duplicate_reference")
        .when(col("known_account").isNull(), "loaded_orphan")
        .otherwise("loaded")
    )
    extra_copies = col("copies") - 1
    outcomes = explode_matching_cases(
        enriched,
        ["month_start", "currency", "amount"],
        [
            (lit(True), make_struct(fate=outcome, copies=1)),
            (extra_copies > 0, make_struct(fate="repeated", copies=extra_copies)),
        ],
    )
    return outcomes.groupBy("month_start", "currency", "fate").agg(
        F.sum("copies").alias("row_count"),
        money_sum(col("amount") * col("copies")).alias("amount_sum"),
    )


def _with_new_parent(raw: Bank, table: str) -> DataFrame:
    """Clean the table and set ``new_parent_id`` on rows whose parent was dropped as a duplicate."""
    foreign_key, parent_table = FOREIGN_KEYS[table]
    business_key = BUSINESS_KEYS[parent_table]
    # Two rows that both lack a business key are not necessarily the same customer or account.
    keyed_parents = get_load_candidates(parent_table, raw[parent_table]).where(
        col(business_key) != ""
    )
    survivors = materialize(
        find_dropped_duplicates(keyed_parents, business_key), "survivors"
    )
    cleaned = clean(table, raw[table], in_place=table == "transactions")
    candidates, unaffected = Sieve.of(survivors, "id").split(cleaned, foreign_key)
    checked = with_parent(
        candidates, foreign_key, survivors, "left", new_parent_id="kept_id"
    )
    return union_all([checked, unaffected])


def reparent_orphans(raw: Bank, store: Store) -> DataFrame:
    """Write the three child tables, remapping foreign keys from dropped duplicates to survivors.

    Returns:
        ``table_name``, ``id``, ``old_parent_id`` and ``new_parent_id`` of every repaired row.
    """
    repaired_tables, repair_logs = {}, {}
    for table, (foreign_key, _) in FOREIGN_KEYS.items():
        df = _with_new_parent(raw, table)
        repaired_tables[table] = df.withColumn(
            foreign_key, coalesce("new_parent_id", foreign_key)
        )
        repair_logs[table] = df.where(col("new_parent_id").isNotNull()).select(
            "id", col(foreign_key).alias("old_parent_id"), "new_parent_id"
        )
    store.overwrite(repaired_tables)
    return union_with_label(repair_logs)
