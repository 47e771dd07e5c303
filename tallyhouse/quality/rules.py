"""Declarative data quality rules, evaluated as Spark aggregates.

Bounds are inclusive, a single invalid row fails a rule, and nulls violate only ``NotNull``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from tallyhouse.functions.basics import make_struct, sum_or_zero
from tallyhouse.functions.text import full_match
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.dedupe import find_duplicate_candidates, with_repeats
from tallyhouse.operators.reshape import explode_matching_cases, union_all

Bound = int | Decimal | date | datetime | str | None


class Rule(ABC):
    """Base class for a data quality check on a column. ``category`` groups rules in reports."""

    kind: ClassVar[str]
    column: str
    category: str

    def missing(self) -> Column:
        """Return a predicate for rows where the checked column is null."""
        return col(self.column).isNull()

    @abstractmethod
    def flags(self) -> Column:
        """Return a predicate for rows counted toward ``unexpected``, usually the invalid ones."""

    def unexpected(self, flagged_count: Column) -> Column:
        """Aggregate per-group flagged row counts into the total failure count."""
        return sum_or_zero(flagged_count)


@dataclass(frozen=True)
class NotNull(Rule):
    """Check that the column contains no nulls."""

    kind = "not_null"
    column: str
    category: str = "not_null"

    def flags(self) -> Column:
        return self.missing()


@dataclass(frozen=True)
class InSet(Rule):
    """Check that every value is in ``values``."""

    kind = "in_set"
    column: str
    values: Sequence[object]
    category: str = "referential_integrity"

    def flags(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Between(Rule):
    """Check that every number, date or timestamp is in range. Either bound may be omitted."""

    kind = "between"
    column: str
    low: Bound = None
    high: Bound = None
    category: str = "value_range"

    def flags(self) -> Column:
        low, high = (
            timestamp_literal(bound) if isinstance(bound, datetime) else lit(bound)
            for bound in (self.low, self.high)
        )
        return (col(self.column) < low) | (col(self.column) > high)


@dataclass(frozen=True)
class Regex(Rule):
    """Check that every value fully matches ``pattern``."""

    kind = "regex"
    column: str
    pattern: str
    category: str = "format"

    def flags(self) -> Column:
        return ~full_match(col(self.column), self.pattern)


@dataclass(frozen=True)
class PairGreater(Rule):
    """Check that ``column`` is strictly greater than the ``than`` column in every row."""

    kind = "pair_greater"
    column: str
    than: str
    category: str = "referential_integrity"

    def flags(self) -> Column:
        return col(self.column) <= col(self.than)


@dataclass(frozen=True)
class Unique(Rule):
    """Check that values are unique. Every occurrence of a duplicate fails, including the first."""

    kind = "unique"
    column: str
    category: str = "uniqueness"

    def flags(self) -> Column:
        return ~self.missing()

    def unexpected(self, flagged_count: Column) -> Column:
        return sum_or_zero(when(flagged_count > 1, flagged_count))

    def repeated(self, df: DataFrame) -> DataFrame:
        """Return the rows with duplicate values, without shuffling the remaining rows."""
        return with_repeats(find_duplicate_candidates(df, self.column), self.column)


@dataclass(frozen=True)
class RowCount(Rule):
    """Check that the row count is between ``low`` and ``high``. A violation is one failure."""

    kind = "row_count"
    low: int
    high: int
    category: str = "row_count"
    column: str = field(default="*", init=False)

    def missing(self) -> Column:
        return lit(False)

    def flags(self) -> Column:
        return lit(True)

    def unexpected(self, flagged_count: Column) -> Column:
        return (~sum_or_zero(flagged_count).between(self.low, self.high)).cast("bigint")


@dataclass(frozen=True)
class Suite:
    """The data quality rules for one table."""

    table: str
    rules: Sequence[Rule]

    @property
    def name(self) -> str:
        return f"{self.table}_suite"

    def only(self, rule_type: type[Rule]) -> "Suite":
        """Return a suite containing only the rules of the given type."""
        return Suite(
            self.table, [rule for rule in self.rules if isinstance(rule, rule_type)]
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return one row per rule with its counts and ``success`` flag.

        Each ``Unique`` rule groups by its own column. All other rules share a single scan and
        shuffle no input rows.
        """
        shared_scan_rules = [
            rule for rule in self.rules if not isinstance(rule, Unique)
        ]
        results = [self._count(df, shared_scan_rules)] if shared_scan_rules else []
        results += [
            self._count(df, [rule], rule.column) for rule in self.only(Unique).rules
        ]
        return union_all(results).withColumn("success", col("unexpected_count") == 0)

    def failed_rows(self, df: DataFrame) -> DataFrame:
        """Return the ``id`` of each failing row, once per violated rule."""
        row_level_cases = [
            (
                lit(False) if isinstance(rule, RowCount | Unique) else rule.flags(),
                self._tag(rule),
            )
            for rule in self.rules
        ]
        duplicate_dfs = [
            explode_matching_cases(
                rule.repeated(df), ["id"], [(rule.flags(), self._tag(rule))]
            )
            for rule in self.only(Unique).rules
        ]
        failures = union_all(
            [explode_matching_cases(df, ["id"], row_level_cases), *duplicate_dfs]
        )
        return failures.select("suite", "rule", "column_name", "category", "id")

    def _tag(self, rule: Rule, **counts: Column) -> Column:
        labels = {"suite": self.name, "rule": rule.kind, "column_name": rule.column}
        return make_struct(**labels, category=rule.category, **counts)

    def _count(
        self, df: DataFrame, rules: Sequence[Rule], *group_cols: str
    ) -> DataFrame:
        """Compute each rule's counts by ``group_cols`` (globally if empty), then total them."""
        group_counts = df.groupBy(*group_cols).agg(
            count("*").alias("_rows"),
            *(
                count_if(rule.missing()).alias(f"_missing{i}")
                for i, rule in enumerate(rules)
            ),
            *(
                count_if(rule.flags()).alias(f"_flagged{i}")
                for i, rule in enumerate(rules)
            ),
        )
        results = (
            self._tag(
                rule,
                element_count=sum_or_zero(col("_rows")),
                missing_count=sum_or_zero(col(f"_missing{i}")),
                unexpected_count=rule.unexpected(col(f"_flagged{i}")),
            )
            for i, rule in enumerate(rules)
        )
        return group_counts.agg(array(*results).alias("results")).select(
            inline("results")
        )
