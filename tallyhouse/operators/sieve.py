"""Pre-filtering to avoid shuffling rows that a join or deduplication cannot affect.

``Sieve`` is a Bloom filter stored as a broadcast table of 64-bit words. It has no false negatives
but may have false positives, so the exact operation must still run on the candidate rows. Its size
is bounded: very large key sets raise the false positive rate but do not change the results.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.functions.basics import coalesce_zero
from tallyhouse.sources.scratch import materialize

# The low bits of a key's hash select a word; three groups of high bits select bits within it.
_WORDS = 2**21
_HASH_BIT_OFFSETS = (46, 52, 58)


def _hash(key: str | Column) -> Column:
    # Cast to string so that equal numbers hash identically regardless of type width.
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def _word_index() -> Column:
    return pmod("_hash", lit(_WORDS))


def _bit_mask() -> Column:
    positions = (
        shiftright("_hash", shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter for testing key membership without a shuffle. Null is a regular key."""

    _words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str | Column) -> "Sieve":
        """Eagerly build a filter from the keys in ``df``."""
        return cls._of_hashes(df.select(_hash(key).alias("_hash")))

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str | Column) -> "Sieve":
        """Eagerly build a filter from the duplicate keys in ``df``, shuffling only key hashes."""
        hash_counts = df.groupBy(_hash(key).alias("_hash")).count()
        return cls._of_hashes(hash_counts.where(col("count") > 1))

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> "Sieve":
        words = hashes.groupBy(_word_index().alias("_word")).agg(
            bit_or(_bit_mask()).alias("_set")
        )
        return cls(materialize(words, "sieve"))

    def mark(self, df: DataFrame, key: str | Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the key is definitely absent."""
        return (
            df.withColumn("_hash", _hash(key))
            .join(broadcast(self._words), _word_index() == col("_word"), "left")
            .withColumn(
                output_col, coalesce_zero("_set").bitwiseAND(_bit_mask()) == _bit_mask()
            )
            .drop("_hash", "_word", "_set")
        )

    def split(self, df: DataFrame, key: str | Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each part rescans ``df``."""
        flagged = self.mark(df, key, "_maybe")
        return flagged.where("_maybe").drop("_maybe"), flagged.where("NOT _maybe").drop(
            "_maybe"
        )
