"""Plans that build test datasets by synthetic generation, defect injection or sampling."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.ownership import sample_bank
from tallyhouse.plans.inputs import (
    EXTRACT_DAY,
    Inputs,
    resolve_output_folder,
    create_output_store,
)
from tallyhouse.quality.profile import key_summary
from tallyhouse.sources.csv_extracts import read_extracts, write_extracts
from tallyhouse.synthetic import defects
from tallyhouse.synthetic.generate import generate_bank


def generate_test_extracts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sizes: Mapping[str, int] | None = None,
    seed: int = 42,
    today: date = EXTRACT_DAY,
) -> DataFrame:
    """Write synthetic CSV extracts, then read them back and check their keys.

    Row counts default to those of the landing tables.
    """
    raw_bank = Inputs(spark, data_dir).raw_bank
    sizes = sizes or {table: df.count() for table, df in raw_bank.items()}
    folder = resolve_output_folder(spark, target)
    write_extracts(generate_bank(spark, today, sizes, seed), folder)
    return key_summary(read_extracts(spark, folder))


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = 42,
    today: date = EXTRACT_DAY,
) -> DataFrame:
    """Write the raw extracts as CSV with known defects injected, and return the defects."""
    corrupted = defects.inject_defects(Inputs(spark, data_dir).raw_bank, today, seed)
    write_extracts(corrupted.raw, resolve_output_folder(spark, target))
    return corrupted.defects


def sample_linked_subset(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Store a sample of customers with all their dependent rows, and list the sampled rows."""
    return sample_bank(
        Inputs(spark, data_dir).bank, create_output_store(spark, target), fraction, seed
    )
