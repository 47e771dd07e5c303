"""Quality runs: evaluating the suites, keeping their results and reporting on them."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit

from tallyhouse.operators.reshape import union_all
from tallyhouse.quality.rules import Suite
from tallyhouse.schema import Bank
from tallyhouse.sources.files import Location
from tallyhouse.sources.swap import FolderSwap, run_name

ALL_SUITES = "all"


def evaluate_bank(bank: Bank, suites: Iterable[Suite]) -> DataFrame:
    """The result of every rule. A failed rule never stops the others."""
    return union_all(suite.evaluate(bank[suite.table]) for suite in suites)


def failed_rows(bank: Bank, suites: Iterable[Suite]) -> DataFrame:
    """Every row behind every failed rule."""
    return union_all(suite.failed_rows(bank[suite.table]) for suite in suites)


def summarize_results(results: DataFrame) -> DataFrame:
    """Sum rule results up for each suite, and for ``all`` suites together."""
    return (
        results.rollup("suite")
        .agg(
            count("*").alias("rules_evaluated"),
            count_if("success").alias("rules_passed"),
            F.sum("unexpected_count").alias("unexpected_count"),
            bool_and("success").alias("success"),
        )
        .fillna({"suite": ALL_SUITES})
    )


class QualityHistory:
    """A folder with every run's results in ``runs/``, and the latest ``reports/<label>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def run(self, bank: Bank, suites: Iterable[Suite], label: str) -> DataFrame:
        """Check the bank, add the results to the history and replace the report of ``label``.

        Returns:
            The run's ``verdicts``.
        """
        if not re.fullmatch("[0-9A-Za-z][0-9A-Za-z_-]*", label):
            raise ValueError(f"a label must be a plain folder name, not {label!r}")
        name = run_name(label)
        path = f"{self._folder}/runs/run_name={name}"
        results = evaluate_bank(bank, suites).withColumn("run_label", lit(label))
        results.write.parquet(path)

        stored = self._spark.read.schema(results.schema).parquet(path)
        report = stored.withColumn("run_name", lit(name)).coalesce(1)
        failures_first = report.sortWithinPartitions(
            "success", "suite", "rule", "column_name"
        )
        with FolderSwap(
            Location(self._spark, self._folder) / "reports"
        ).replacing() as new:
            failures_first.write.csv((new / label).uri, header=True)
        return summarize_results(stored)

    def results(self) -> DataFrame:
        """The rule results of all runs, with ``run_label`` and ``run_name``."""
        return self._spark.read.parquet(f"{self._folder}/runs")

    def by_category(self) -> DataFrame:
        """How each category of rules fared, for every run and suite."""
        return (
            self.results()
            .groupBy("run_label", "run_name", "suite", "category")
            .agg(
                count("*").alias("rules_evaluated"),
                count_if(~col("success")).alias("rules_failed"),
                F.sum("unexpected_count").alias("unexpected_count"),
            )
        )
