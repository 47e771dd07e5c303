"""The landing zone: one Parquet table, ``<name>.parquet``, for each of the bank's inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tallyhouse.schema import (
    ACCOUNT_VALUES,
    ID,
    RAW_SCHEMAS,
    TEXT,
    TIMESTAMP,
    TRANSACTION_VALUES,
    struct_of,
)
from tallyhouse.session import TASK_SIZE_SETTINGS, tune_shuffle_partitions, set_defaults
from tallyhouse.sources.files import Location

LANDING_SCHEMAS = {
    **{f"raw_{name}": schema for name, schema in RAW_SCHEMAS.items()},
    "csv_records": struct_of(
        record_id=ID, file_name=TEXT, entity=TEXT, header=TEXT, record_text=TEXT
    ),
    "transaction_feed": struct_of(
        message_id=ID, received_at=TIMESTAMP, **TRANSACTION_VALUES, reference_id=TEXT
    ),
    "account_changes": struct_of(
        change_id=ID,
        changed_at=TIMESTAMP,
        is_deleted=BooleanType(),
        account_id=ID,
        **ACCOUNT_VALUES,
    ),
    "portal_requests": struct_of(
        request_id=ID,
        endpoint=TEXT,
        customer_id=ID,
        account_id=ID,
        transaction_id=ID,
        loan_id=ID,
        status=TEXT,
        kind=TEXT,
        search_term=TEXT,
        from_date=TEXT,
        to_date=TEXT,
        min_amount=TEXT,
        max_amount=TEXT,
        page=TEXT,
        page_limit=TEXT,
    ),
    "customer_deletions": struct_of(customer_id=ID, requested_at=TIMESTAMP),
}


def read_landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landing table with its declared schema.

    Also applies ``TASK_SIZE_SETTINGS`` where not already set and scales the shuffle partition
    count to the table's size. Both changes persist for the rest of the session.
    """
    location = Location(spark, f"{data_dir}/{table}.parquet")
    set_defaults(spark, TASK_SIZE_SETTINGS)
    tune_shuffle_partitions(spark, location.size())
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(location.uri)
