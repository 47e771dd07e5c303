"""Deterministic pseudorandom values derived from a seed and a row's id.

Unlike ``rand()``, they do not depend on partitioning, input order or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions.money import from_cents


@dataclass(frozen=True)
class RandomGenerator:
    """Random column generator for one table. Different names produce independent values."""

    seed: int
    table: str

    def _hash(self, name: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{self.table}/{name}"), "id")

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from ``[0, 1)``."""
        return shiftrightunsigned(self._hash(name), 11) / float(2**53)

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self._hash(name), lit(high - low + 1)) + low

    def amount(self, name: str, low: int, high: int) -> Column:
        """Sample an amount with two decimal places uniformly from ``low`` to ``high``."""
        return from_cents(self.integer(name, low * 100, high * 100))

    def choice(self, name: str, values: Sequence[object]) -> Column:
        """Sample one of ``values`` with equal probability."""
        index = self.integer(name, 0, len(values) - 1).cast("int")
        return get(array(*map(lit, values)), index)

    def weighted(self, name: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        random_value = self.integer(name, 1, sum(weights.values()))
        selected, cumulative_weight = lit(None), 0
        for value, weight in weights.items():
            selected = when(random_value > cumulative_weight, value).otherwise(selected)
            cumulative_weight += weight
        return selected
