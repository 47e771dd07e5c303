"""Feature engineering helpers that tolerate dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, signum, when


def signed_log(value: Column) -> Column:
    """Log-transform a heavy-tailed value, preserving its sign and mapping zero to zero."""
    value = value.cast("double")
    return signum(value) * log1p(F.abs(value))


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def default_holdout() -> Column:
    """Return the default holdout condition. Unlike a random split, it is deterministic."""
    return col("id") % 5 == 0
