"""Run multiple text searches in a single table scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from tallyhouse.functions.basics import any_of, make_struct
from tallyhouse.operators.reshape import explode_matching_cases


def match_patterns(
    df: DataFrame, columns: list[str], patterns_df: DataFrame, keep: list[str]
) -> DataFrame:
    """Return each row's ``keep`` columns once per distinct ``pattern`` that the row matches.

    The patterns come from the portal's small vocabulary, which does not grow with the data. They
    are compiled into a single scan, so rows are not shuffled and no pattern becomes a hot key.
    """
    patterns = [
        row.pattern
        for row in patterns_df.select("pattern").dropna().distinct().collect()
    ]
    lowercase_df = df.select(
        *keep, *(lower(name).alias(f"_{name}") for name in columns)
    )
    cases = [
        (
            any_of(col(f"_{name}").like(pattern) for name in columns),
            make_struct(pattern=pattern),
        )
        for pattern in patterns
    ]
    return explode_matching_cases(
        lowercase_df, keep, cases or [(lit(False), make_struct(pattern=""))]
    )
