"""Query plans for data quality suites, constraint checks and profiling."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.full_load import store_bank
from tallyhouse.loading.quarantine import filter_valid_rows
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.inputs import EXTRACT_DAY, Inputs, resolve_output_folder
from tallyhouse.quality import constraints, history, identities, profile, rules
from tallyhouse.quality.suites import standard_suites
from tallyhouse.sources.store import ParquetStore


def _suite(spark: SparkSession, data_dir: str, table: str, today: date) -> DataFrame:
    return standard_suites(today)[table].evaluate(
        Inputs(spark, data_dir).cleaned(table)
    )


def dq_customers_suite(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Evaluate the seven data quality rules for customers."""
    return _suite(spark, data_dir, "customers", today)


def dq_accounts_suite(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Evaluate the six data quality rules for accounts."""
    return _suite(spark, data_dir, "accounts", today)


def dq_transactions_suite(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Evaluate the seven data quality rules for transactions."""
    return _suite(spark, data_dir, "transactions", today)


def dq_loans_suite(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Evaluate the eight data quality rules for loans."""
    return _suite(spark, data_dir, "loans", today)


def _evaluate_rules_of_kind(
    spark: SparkSession,
    data_dir: str,
    kind: type[rules.Rule],
    today: date = EXTRACT_DAY,
) -> DataFrame:
    suites = (suite.only(kind) for suite in standard_suites(today).values())
    return history.evaluate_bank(
        Inputs(spark, data_dir).bank, (s for s in suites if s.rules)
    )


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table has the expected row count."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.RowCount)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the not-null rules across all suites."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.NotNull)


def dq_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the allowed-value rules for types and statuses across all suites."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.InSet)


def dq_between(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Evaluate the range rules for amounts, rates and dates across all suites."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.Between, today)


def dq_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regex format rules across all suites."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.Regex)


def dq_pair_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the column-pair comparison rules across all suites."""
    return _evaluate_rules_of_kind(spark, data_dir, rules.PairGreater)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check business key uniqueness in the raw extracts, before the load deduplicates them."""
    return profile.key_uniqueness(Inputs(spark, data_dir).raw_bank)


def dq_failed_rows(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return all violating rows for each failed rule."""
    bank = Inputs(spark, data_dir).bank_in_place()
    return history.failed_rows(bank, standard_suites(today).values())


def dq_checkpoint(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    suites: Iterable[rules.Suite] | None = None,
    label: str = "checkpoint",
) -> DataFrame:
    """Load the tables, validate the stored data, save the results and return the outcomes."""
    folder = resolve_output_folder(spark, target)
    stored_bank = store_bank(
        Inputs(spark, data_dir).bank, ParquetStore(spark, f"{folder}/tables")
    )
    run_history = history.QualityHistory(spark, f"{folder}/quality")
    return run_history.run(
        stored_bank, suites or standard_suites(EXTRACT_DAY).values(), label
    )


def dq_run_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = EXTRACT_DAY,
) -> DataFrame:
    """Report results by category for all cleaned rows (``dq_bad``) and valid rows (``dq_good``)."""
    bank = Inputs(spark, data_dir).bank_in_place()
    suites = standard_suites(today).values()
    run_history = history.QualityHistory(spark, resolve_output_folder(spark, target))
    run_history.run(bank, suites, "dq_bad")
    run_history.run(filter_valid_rows(bank, today), suites, "dq_good")
    return run_history.by_category()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and lengths for each column of the four extracts."""
    raw_bank = Inputs(spark, data_dir).raw_bank
    return union_with_label(
        {table: profile.profile_columns(df) for table, df in raw_bank.items()}
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows that violate a NOT NULL constraint."""
    return constraints.null_violations(Inputs(spark, data_dir).bank)


def check_violations(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return the loaded rows that violate a CHECK constraint."""
    return constraints.check_violations(Inputs(spark, data_dir).bank, today)


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded strings that exceed their column's maximum length."""
    return constraints.width_violations(Inputs(spark, data_dir).bank)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that would violate a primary key or unique constraint."""
    return constraints.key_violations(Inputs(spark, data_dir).raw_bank)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows whose parent row is missing, with the reason."""
    inputs = Inputs(spark, data_dir)
    return constraints.orphan_rows(inputs.bank_in_place(), inputs.raw_bank)


def cross_table_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows that are inconsistent with their account or customer."""
    return constraints.cross_table_conflicts(Inputs(spark, data_dir).bank)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customer records linked by shared emails or phone numbers."""
    return identities.duplicate_customer_groups(
        Inputs(spark, data_dir).raw("customers")
    )
