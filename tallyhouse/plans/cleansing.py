"""Queries for the cleaned tables and for inspecting each cleansing step in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.loans import instalment_count
from tallyhouse.loading.cleaning import clean, standardise
from tallyhouse.operators import cleanse, dedupe
from tallyhouse.plans.inputs import EXTRACT_TIME, Inputs
from tallyhouse.schema import CUSTOMER_STATUS_CODES, DEFAULT_CURRENCY, STORED_SCHEMAS


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer per email, with uppercase names, parsed birth dates and status labels."""
    return Inputs(spark, data_dir).customers


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts deduplicated by account number, with missing currencies defaulted."""
    return Inputs(spark, data_dir).accounts


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive-amount transactions deduplicated by reference, with currencies filled in."""
    return Inputs(spark, data_dir).transactions


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with parsed dates, duration and monthly instalment."""
    return Inputs(spark, data_dir).loans


def trim_strings(
    spark: SparkSession, data_dir: str, table: str = "customers"
) -> DataFrame:
    """Trim the string columns of a raw extract."""
    return cleanse.trim_strings(Inputs(spark, data_dir).raw(table))


def uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names in the customer extract to uppercase."""
    return cleanse.uppercase(Inputs(spark, data_dir).raw("customers"), "name")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the loan extract and parse its day-first dates."""
    return cleanse.parse_dates(
        trim_strings(spark, data_dir, "loans"), "start_date", "end_date"
    )


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map known status codes in the customer extract to their labels."""
    customers = Inputs(spark, data_dir).raw("customers")
    return cleanse.decode_codes(customers, "status_code", CUSTOMER_STATUS_CODES)


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null currencies in the account extract with the default currency."""
    accounts = Inputs(spark, data_dir).raw("accounts")
    return cleanse.fill_default(accounts, "currency", DEFAULT_CURRENCY)


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the transaction extract to rows with a positive amount."""
    return cleanse.filter_positive(Inputs(spark, data_dir).raw("transactions"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the customer extract to the stored schema, without deduplicating it."""
    customers = standardise("customers", Inputs(spark, data_dir).raw("customers"))
    return cleanse.conform_to_schema(customers, STORED_SCHEMAS["customers"])


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by email. Unlike the load, this keeps all those with a null email."""
    return clean(
        "customers", Inputs(spark, data_dir).raw("customers"), keep_null_keys=True
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of the transaction extract with their occurrence counts."""
    return dedupe.distinct_rows(
        Inputs(spark, data_dir).raw("transactions"), sift_by="id"
    )


def flag_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each email in the customer extract passes strict and loose validation."""
    emails = trim_strings(spark, data_dir, "customers").select("id", "email").distinct()
    return cleanse.flag_email(emails)


def stamp_load_time(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = EXTRACT_TIME
) -> DataFrame:
    """Add the ``loaded_at`` audit column to cleaned accounts. ``None`` uses the current time."""
    return cleanse.add_load_timestamp(Inputs(spark, data_dir).accounts, loaded_at)


def loan_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's duration in days and its number of instalments."""
    instalments = instalment_count(col("loan_duration_days")).alias("instalments")
    loans = Inputs(spark, data_dir).loans
    return loans.select(
        "id", "start_date", "end_date", "loan_duration_days", instalments
    )


def loan_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's equated monthly instalment (EMI) and the inputs used to compute it."""
    input_cols = ["principal_amount", "interest_rate", "loan_duration_days"]
    return Inputs(spark, data_dir).loans.select("id", *input_cols, "emi_amount")
