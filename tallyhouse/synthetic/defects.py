"""Inject twelve known defect types into raw extracts to verify that quality checks detect them."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_format,
    date_sub,
    lit,
    row_number,
    trim,
    try_add,
    try_subtract,
    when,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.draws import RandomGenerator
from tallyhouse.functions.times import DAY_FIRST_FORMAT, strict_date
from tallyhouse.operators.reshape import explode_matching_cases, union_with_label
from tallyhouse.schema import RAW_SCHEMAS, Bank
from tallyhouse.sources.scratch import materialize

# Values that are outside their column's domain.
_BAD_STATUS_CODES = [4, 5, 99]
_BAD_ACCOUNT_TYPES = ["checking", "investment", "loan"]


class _Defect(NamedTuple):
    """Sets ``column`` to ``value`` in row numbers ``first`` through ``last``, ordered by id."""

    first: int
    last: int
    column: str
    value: Column | None
    only: Column | bool = True

    def hits(self) -> Column:
        return col("_number").between(self.first, self.last) & lit(self.only)


class DefectInjectionResult(NamedTuple):
    """The corrupted extracts and a DataFrame with one row per injected defect."""

    raw: Bank
    defects: DataFrame


def _unused_id(parent_df: DataFrame, offset: Column) -> Column:
    """Return an id above the maximum, or below the minimum on 64-bit overflow."""
    above_max = try_add(parent_df.agg(F.max("id")).scalar(), offset)
    below_min = try_subtract(parent_df.agg(F.min("id")).scalar(), offset)
    return coalesce(above_max, below_min, offset)


def _build_defect_catalogue(
    raw: Bank, today: date, seed: int
) -> dict[str, list[_Defect]]:
    draws = RandomGenerator(seed, "defects")
    offset_days = draws.integer("days", 1, 365).cast("int")
    future_date = date_add(lit(today), offset_days)
    date_before_start = date_sub(strict_date(trim("start_date")), offset_days)
    unknown_account_id = _unused_id(raw.accounts, draws.integer("account", 1, 1_000))
    return {
        "customers": [
            _Defect(1, 50, "email", None),
            _Defect(51, 80, "status_code", draws.choice("code", _BAD_STATUS_CODES)),
            _Defect(
                81, 100, "date_of_birth", date_format(future_date, DAY_FIRST_FORMAT)
            ),
        ],
        "accounts": [
            _Defect(
                1,
                40,
                "balance",
                draws.amount("balance", -5_000, -100),
                only=col("account_type") == "savings",
            ),
            _Defect(41, 65, "account_type", draws.choice("type", _BAD_ACCOUNT_TYPES)),
        ],
        "transactions": [
            _Defect(1, 200, "amount", draws.amount("amount", -1_000, -10)),
            _Defect(201, 350, "transaction_date", future_date),
            _Defect(351, 450, "account_id", unknown_account_id),
            _Defect(
                451,
                530,
                "reference_id",
                F.first("reference_id").over(Window.orderBy("id")),
            ),
        ],
        "loans": [
            _Defect(1, 35, "interest_rate", draws.amount("rate", 95, 99)),
            _Defect(
                36, 60, "end_date", date_format(date_before_start, DAY_FIRST_FORMAT)
            ),
            _Defect(61, 105, "outstanding_amount", None),
        ],
    }


def _select_defect_rows(df: DataFrame, defects: list[_Defect]) -> DataFrame:
    """Return ``id``, ``column_name`` and ``new_value`` for a table's few hundred defects."""
    lowest_ids_df = (
        df.select("id").distinct().orderBy("id").limit(max(d.last for d in defects))
    )
    target_df = df.join(broadcast(lowest_ids_df), "id", "left_semi").dropDuplicates(
        ["id"]
    )
    new_value_cols = {
        f"_new_{d.column}": lit(d.value)
        .cast(df.schema[d.column].dataType)
        .cast("string")
        for d in defects
    }
    numbered_df = target_df.withColumns(
        {"_number": row_number().over(Window.orderBy("id")), **new_value_cols}
    )
    cases = [
        (d.hits(), make_struct(column_name=d.column, new_value=col(f"_new_{d.column}")))
        for d in defects
    ]
    return explode_matching_cases(numbered_df, ["id"], cases)


def inject_defects(raw: Bank, today: date, seed: int = 42) -> DefectInjectionResult:
    """Corrupt one value in each of the lowest-id rows. Duplicate rows get the same defect."""
    catalogue = _build_defect_catalogue(raw, today, seed)
    defects_by_table = {
        table: _select_defect_rows(df, catalogue[table]) for table, df in raw.items()
    }
    defects_df = materialize(union_with_label(defects_by_table), "defects")

    def apply_defects(table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        new_values = {
            d.column: when(
                col("column_name") == d.column,
                col("new_value").cast(schema[d.column].dataType),
            ).otherwise(col(d.column))
            for d in catalogue[table]
        }
        table_defects_df = broadcast(defects_df.where(col("table_name") == table))
        return (
            raw[table]
            .join(table_defects_df, "id", "left")
            .withColumns(new_values)
            .select(*schema.names)
        )

    return DefectInjectionResult(Bank.of(apply_defects), defects_df)
