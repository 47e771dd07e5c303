"""Test helpers for building small tables and comparing results against reference SQL."""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema import STORED_SCHEMAS
from tallyhouse.sources.files import Location
from tallyhouse.sources.landing import LANDING_SCHEMAS

_SCHEMAS = {**LANDING_SCHEMAS, **STORED_SCHEMAS}


def _coerce_value(value: object, data_type: DataType) -> object:
    """Coerce a value so tests can write decimals, dates and timestamps as plain literals."""
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with a landing or stored schema. Omitted columns are null."""
    schema = _SCHEMAS[table_name]
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    columns = {
        f.name: [_coerce_value(row.get(f.name), f.dataType) for row in rows]
        for f in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``create_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), _SCHEMAS[table_name]
    )


def write_landing(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all landing tables as Parquet files. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name in LANDING_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(to_tuples(data))


def column(df: DataFrame, name: str, order: str = "id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
        for a, b in zip(one, other, strict=True)
    )


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual_table)
    expected_rows = to_multiset(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing = sorted((expected_rows - actual_rows).elements(), key=repr)
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    types: str,
    cases: list[tuple],
) -> list:
    """Apply a column function to each case after casting its values from strings to ``types``."""
    data_types = types.split()
    string_cases = [
        [None if value is None else str(value) for value in case] for case in cases
    ]
    df = spark.createDataFrame(
        pa.table({"case": pa.array(string_cases, pa.list_(pa.string()))})
    )
    arguments = (
        col("case")[i].cast(data_type) for i, data_type in enumerate(data_types)
    )
    return [row[0] for row in df.select(column_fn(*arguments)).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total size in bytes of the shuffle files it wrote."""
    disk_block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirs():
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


class SimulatedCrashError(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stopping_at_move(number: int, once_done: bool = False) -> Iterator[None]:
    """Simulate a crash before directory move ``number`` (0-based), or after it if ``once_done``."""
    move_counter = itertools.count()
    original_move_to = Location.move_to

    def move_to(self: Location, target: Location) -> None:
        should_crash = next(move_counter) == number
        if once_done or not should_crash:
            original_move_to(self, target)
        if should_crash:
            raise SimulatedCrashError

    with mock.patch.object(Location, "move_to", move_to):
        yield
