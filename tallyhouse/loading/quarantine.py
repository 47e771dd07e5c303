"""Strict load that stores rows satisfying every constraint and quarantines the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tallyhouse.functions.basics import any_of, make_struct
from tallyhouse.functions.text import matching_condition_names
from tallyhouse.loading.cleaning import standardise
from tallyhouse.operators.dedupe import first_per_key, with_repeats
from tallyhouse.operators.joins import filter_by_parent, find_orphans, with_parent
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.sieve import Sieve
from tallyhouse.quality.constraints import RejectionCode, row_violation_conditions
from tallyhouse.schema import BUSINESS_KEYS, FOREIGN_KEYS, TABLES, Bank
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store
from tallyhouse.sources.swap import FolderSwap


def filter_valid_rows(bank: Bank, today: date) -> Bank:
    """Return the cleaned rows that ``load_with_quarantine`` would accept."""
    accepted: dict[str, DataFrame] = {}
    for table, rows in bank.items():
        accepted[table] = rows.where(
            ~any_of(row_violation_conditions(table, today).values())
        )
        if table in FOREIGN_KEYS:
            fk_column, parent = FOREIGN_KEYS[table]
            accepted[table] = filter_by_parent(
                accepted[table], fk_column, accepted[parent]
            )
    return Bank(**accepted)


def _amount_error_code(table: str) -> Column:
    if table != "transactions":
        return lit(None)
    amount = col("amount")
    return when(amount.isNull(), RejectionCode.NOT_NULL).when(
        amount <= 0, RejectionCode.CHECK
    )


def _contenders(table: str, raw: DataFrame) -> DataFrame:
    """Standardise rows, adding the original values (``_raw``) and a dedupe key (``_contest``)."""
    rows = standardise(table, raw.withColumn("_raw", struct(*raw.columns)))
    # A row with an invalid amount must not supersede another row, so its key includes its own id.
    invalid_amount_id = when(_amount_error_code(table).isNotNull(), col("id"))
    dedupe_key = make_struct(
        key=col(BUSINESS_KEYS.get(table, "id")), outsider=invalid_amount_id
    )
    return rows.withColumn("_contest", dedupe_key)


def judge_rows(table: str, raw: DataFrame, store: Store, today: date) -> DataFrame:
    """Validate raw rows and return them unchanged with rejection ``codes``, empty if accepted.

    Foreign keys are checked against the parent tables in ``store``. ``contested`` flags rows that
    share their key with another row; only these can be exact duplicates.
    """
    rows = with_repeats(_contenders(table, raw), "_contest", "left")

    violations = row_violation_conditions(table, today)
    # Rows that cleaning would drop report only the reason for that drop.
    duplicate_code = when(col("id") > col("kept_id"), RejectionCode.DUPLICATE)
    rows = rows.select(
        "_raw.*",
        isnotnull("kept_id").alias("contested"),
        coalesce(_amount_error_code(table), duplicate_code).alias("_dropped"),
        make_struct(**violations).alias("_faults"),
    )
    violations = {code: col("_faults")[code] for code in violations}
    if table in FOREIGN_KEYS:
        fk_column, parent = FOREIGN_KEYS[table]
        rows = with_parent(
            rows, fk_column, store.read(parent), "left", _accepted_parent="id"
        )
        violations[RejectionCode.FOREIGN_KEY] = (
            col(fk_column).isNotNull() & col("_accepted_parent").isNull()
        )
    codes = coalesce(
        "_dropped", matching_condition_names(dict(sorted(violations.items())))
    )
    return rows.select(*raw.columns, codes.alias("codes"), "contested")


def _validate_large_table(
    table: str, raw: DataFrame, store: Store, today: date
) -> DataFrame:
    """Validate a large child table like ``judge_rows``, shuffling only likely duplicates or orphans."""
    fk_column, parent = FOREIGN_KEYS[table]
    rows = _contenders(table, raw)
    orphan_keys = find_orphans(
        rows.select(fk_column).distinct(), fk_column, store.read(parent)
    )
    rows = Sieve.of_repeats(rows, "_contest").mark(rows, "_contest", "_rival")
    rows = Sieve.of(orphan_keys, fk_column).mark(rows, fk_column, "_orphan")
    needs_key_checks = col("_rival") | col("_orphan")
    violation_codes = matching_condition_names(
        dict(sorted(row_violation_conditions(table, today).items()))
    )
    fast_path_rows = rows.where(~needs_key_checks).select(
        "_raw.*",
        coalesce(_amount_error_code(table), violation_codes).alias("codes"),
        lit(False).alias("contested"),
    )
    return fast_path_rows.unionByName(
        judge_rows(table, rows.where(needs_key_checks).select("_raw.*"), store, today)
    )


def _deduplicate_validated(validated: DataFrame) -> DataFrame:
    """Remove exact duplicates, shuffling only the few rows flagged as ``contested``."""
    deduplicated = first_per_key(validated.where("contested"), ["id"], ["id"])
    return validated.where(~col("contested")).union(deduplicated).drop("contested")


def load_with_quarantine(
    raw: Bank, store: Store, quarantine_path: str, today: date
) -> DataFrame:
    """Store the valid rows and write the rejected ones to ``<quarantine_path>/<table>``.

    Parent tables are stored first and child tables are validated against them, so rejections
    cascade from customers to transactions. A rerun overwrites both outputs.

    Returns:
        ``table_name``, ``id`` and the comma-separated ``codes`` of every rejected row.
    """
    rejected = {}
    for table, rows in raw.items():
        validate = _validate_large_table if table == "transactions" else judge_rows
        validated = materialize(validate(table, rows, store, today), table)
        store.overwrite(
            {
                table: standardise(
                    table, _deduplicate_validated(validated.where(col("codes") == ""))
                )
            }
        )
        rejected[table] = _deduplicate_validated(validated.where(col("codes") != ""))

    spark = raw.customers.sparkSession
    with FolderSwap(Location(spark, quarantine_path)).replacing() as staging:
        run_concurrently(
            spark,
            lambda table: rejected[table].write.parquet((staging / table).uri),
            TABLES,
        )
    reader = spark.read.schema("id bigint, codes string")
    return union_with_label(
        {table: reader.parquet(f"{quarantine_path}/{table}") for table in TABLES}
    )


def quarantine_records(malformed: DataFrame, quarantine_path: str) -> None:
    """Overwrite ``<quarantine_path>/records`` with the CSV records that could not be parsed."""
    with FolderSwap(
        Location(malformed.sparkSession, quarantine_path)
    ).replacing() as staging:
        malformed.write.parquet((staging / "records").uri)
