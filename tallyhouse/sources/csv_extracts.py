"""CSV extracts: ``<folder>/<table>.csv``, either one file or a folder of part files with headers.

Records are never silently dropped or repaired: each is parsed exactly or reported as unreadable.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, initcap, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.operators.reshape import union_all
from tallyhouse.schema import RAW_SCHEMAS, TABLES, Bank
from tallyhouse.session import COMPRESSION_SETTINGS, run_concurrently, unless_set
from tallyhouse.sources.csv_lines import read_csv_files
from tallyhouse.sources.csv_records import (
    FULL_RANGE_PATTERNS,
    column_defaults,
    get_parsed_rows,
    parse_records,
    unreadable,
)
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ParsedExtracts:
    """Parse results: the typed rows of each table, and the records that failed to parse."""

    tables: Mapping[str, DataFrame]
    unreadable: DataFrame

    def complete(self) -> Mapping[str, DataFrame]:
        """Return the tables, or raise a ``ValueError`` describing the first unreadable record."""
        first_error = self.unreadable.orderBy("record_id").first()
        if first_error:
            reason = f"{first_error.fault} {first_error.failed_columns or 'record'}"
            raise ValueError(
                f"{self.unreadable.count()} unreadable record(s); {reason} in {first_error.file_name}, "
                f"line {first_error.line}: {first_error.record_text[:200]!r}"
            )
        return self.tables


def extract_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.csv"


def _validate_headers(
    table: str, header_rows: list[Row], required_cols: list[str]
) -> list[str]:
    table_headers = [row for row in header_rows if row.entity == table]
    if not table_headers:
        raise ValueError(f"the {table} extract is empty, without even a header")
    for row in table_headers:
        if missing := [
            name for name in required_cols if name not in row.header.split(",")
        ]:
            raise ValueError(f"{row.file} lacks the columns {', '.join(missing)}")
    return [row.header for row in table_headers]


def parse_files(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    schemas: Mapping[str, StructType] = RAW_SCHEMAS,
    loaded_at: datetime | None = None,
) -> ParsedExtracts:
    """Parse each table's files once into its schema, matching columns by header name.

    Only columns that have a default may be omitted. Empty lines are skipped.
    """
    loaded_at = loaded_at or datetime.now()
    with unless_set(spark, COMPRESSION_SETTINGS):
        files = read_csv_files(spark, paths)
    distinct_headers = files.headers.groupBy("entity", "header").agg(
        F.min("file_name").alias("file")
    )
    distinct_headers = distinct_headers.collect()

    def parse_table(table: str) -> DataFrame:
        schema = schemas[table]
        defaults = column_defaults(table, loaded_at)
        headers = _validate_headers(
            table, distinct_headers, [n for n in schema.names if n not in defaults]
        )
        records = files.records.where(
            (col("entity") == table) & (col("record_text") != "")
        )
        if len(headers) == 1:
            # A literal header lets Spark resolve column positions once instead of per row.
            records = records.withColumn("header", lit(headers[0]))
        return materialize(
            parse_records(records, schema, defaults, FULL_RANGE_PATTERNS), table
        )

    with unless_set(spark, COMPRESSION_SETTINGS):
        parsed_tables = dict(
            zip(paths, run_concurrently(spark, parse_table, paths), strict=True)
        )
    return ParsedExtracts(
        {
            table: get_parsed_rows(df).drop("record_id")
            for table, df in parsed_tables.items()
        },
        union_all(map(unreadable, parsed_tables.values())),
    )


def parse_extracts(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime | None = None,
    tables: Sequence[str] = TABLES,
) -> ParsedExtracts:
    """Run ``parse_files`` on a folder of extracts, failing fast if any is missing."""
    paths = {table: extract_path(folder, table) for table in tables}
    missing = [path for path in paths.values() if not Location(spark, path).exists()]
    if missing:
        raise FileNotFoundError(f"missing extracts: {', '.join(missing)}")
    return parse_files(spark, paths, loaded_at=loaded_at)


def read_extract(
    spark: SparkSession, folder: str, table: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Read one extract into its raw schema, raising if any record is unreadable."""
    return parse_extracts(spark, folder, loaded_at, [table]).complete()[table]


def read_extracts(
    spark: SparkSession, folder: str, loaded_at: datetime | None = None
) -> Bank:
    """Read all four extracts, raising if any is missing or has an unreadable record."""
    return Bank(**parse_extracts(spark, folder, loaded_at).complete())


def _format_as_text(column: StructField) -> Column:
    text = col(column.name).cast("string")
    return (initcap(text) if column.dataType == BooleanType() else text).alias(
        column.name
    )


def write_extract(
    df: DataFrame, folder: str, table: str, compression: str = "none"
) -> None:
    """Write a new extract as part files, using the source systems' value formats."""
    formatted_df = df.select(*map(_format_as_text, df.schema))
    writer = formatted_df.write.options(**CSV_DIALECT)
    writer.csv(extract_path(folder, table), compression=compression, emptyValue="")


def write_extracts(raw: Bank, folder: str, compression: str = "none") -> None:
    """Write all four extracts. The readers also support compressed part files, such as ``gzip``."""
    spark = raw.customers.sparkSession
    run_concurrently(
        spark,
        lambda table: write_extract(raw[table], folder, table, compression),
        TABLES,
    )
