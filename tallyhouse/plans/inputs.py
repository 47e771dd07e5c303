"""Input tables and output locations for the predefined queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import end_of_day
from tallyhouse.loading.cleaning import clean, clean_bank, clean_where
from tallyhouse.schema import Bank
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import ParquetStore

# The current extract's snapshot date and the start date of its two-year history.
EXTRACT_DAY = date(2026, 5, 11)
EXTRACT_TIME = end_of_day(EXTRACT_DAY)
FIRST_DAY = date(2024, 5, 12)


@dataclass(frozen=True)
class Inputs:
    """Reader for a landing folder. The four properties named after tables return cleaned data."""

    spark: SparkSession
    data_dir: str

    def landed(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.data_dir, name)

    def raw(self, table: str) -> DataFrame:
        return self.landed(f"raw_{table}")

    def cleaned(self, table: str, in_place: bool = False) -> DataFrame:
        return clean(table, self.raw(table), in_place=in_place)

    def transactions_where(
        self, keep: Callable[..., DataFrame], *args, **kwargs
    ) -> DataFrame:
        """Return cleaned transactions that pass the ``keep`` filter, applied at read time."""
        raw_df = self.raw("transactions")
        return clean_where("transactions", raw_df, lambda df: keep(df, *args, **kwargs))

    @property
    def customers(self) -> DataFrame:
        return self.cleaned("customers")

    @property
    def accounts(self) -> DataFrame:
        return self.cleaned("accounts")

    @property
    def transactions(self) -> DataFrame:
        return self.cleaned("transactions")

    @property
    def loans(self) -> DataFrame:
        return self.cleaned("loans")

    @property
    def bank(self) -> Bank:
        return Bank.of(self.cleaned)

    def bank_in_place(self) -> Bank:
        """Like ``bank``, but deduplicate transactions eagerly to avoid sorting unique rows."""
        return clean_bank(self.raw_bank, in_place=["transactions"])

    @property
    def raw_bank(self) -> Bank:
        return Bank.of(self.raw)


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if provided, otherwise a new shared scratch folder."""
    return target or new_scratch_path(spark, "output")


def create_output_store(
    spark: SparkSession, target: str | None, by_month: bool = False
) -> ParquetStore:
    """Create a Parquet store in the folder returned by ``resolve_output_folder``."""
    return ParquetStore(spark, resolve_output_folder(spark, target), by_month)
