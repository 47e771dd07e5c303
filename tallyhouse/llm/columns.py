"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the arguments to a uniform value in ``[0, 1)`` that is stable across task retries."""
    hash_value = xxhash64(lit(f"{seed}/{salt}"), *key_cols)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unnest_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo ``nest_columns`` and append ``extra_cols``, dropping nested fields of the same name."""
    fields = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return rows.select(
        *(col("row").getField(name).alias(name) for name in fields), *extra_cols
    )


def nest_except_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``nest_columns``, moving ``text`` and copying ``extra_cols`` to the top level.

    An operator can then add any column without overwriting an input column.
    """
    nested_df = nest_columns(
        docs, **{name: col(name) for name in ("text", *extra_cols)}
    )
    return nested_df.withColumn("row", col("row").withField("text", lit("")))


def unnest_with_text(rows: DataFrame) -> DataFrame:
    """Undo ``nest_except_text``, returning only the original columns with the current ``text``."""
    return unnest_columns(
        rows.select(col("row").withField("text", col("text")).alias("row"))
    )


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly, or return all if there are fewer. ``key`` must be unique.

    Rows with high random values are filtered out first, so the final merge processes about twice
    ``size`` rows regardless of the number of tasks.
    """
    random_value = uniform(seed, "sample", key)
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return rows.where(random_value < fraction).orderBy(random_value, key).limit(size)
