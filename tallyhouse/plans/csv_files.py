"""Queries over the unparsed CSV records from the branch offices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inputs import EXTRACT_TIME, Inputs, resolve_output_folder
from tallyhouse.quality import profile
from tallyhouse.schema import TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_records


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).landed("csv_records")


def csv_scan(
    spark: SparkSession, data_dir: str, entity: str = "customers"
) -> DataFrame:
    """Parse an entity's records into string columns by header name, flagging malformed records."""
    return csv_records.scan_records(_read_csv_records(spark, data_dir), entity)


def conform_schema(
    spark: SparkSession, data_dir: str, entity: str = "transactions"
) -> DataFrame:
    """Cast an entity's records to typed columns, listing the fields that fail to cast."""
    return csv_records.conform_records(_read_csv_records(spark, data_dir), entity)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect drift from the declared schema."""
    return profile.infer_csv_types(_read_csv_records(spark, data_dir))


def number_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money and rate fields that are non-numeric or overflow their stored type."""
    return profile.number_violations(_read_csv_records(spark, data_dir))


def apply_defaults(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write each entity with missing columns defaulted, and return an audit of those defaults."""
    records = _read_csv_records(spark, data_dir)
    folder = resolve_output_folder(spark, target)

    def write_entity(entity: str) -> None:
        csv_records.fill_omitted_columns(records, entity, loaded_at).write.parquet(
            f"{folder}/{entity}"
        )

    run_concurrently(spark, write_entity, TABLES)
    return csv_records.audit_defaults(records, loaded_at)
