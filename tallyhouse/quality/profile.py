"""Raw data profiling, used to choose quality rules, column widths and types before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    length,
    lit,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType

from tallyhouse.functions.basics import make_struct, sum_or_zero
from tallyhouse.functions.money import strict_decimal
from tallyhouse.functions.text import INTEGER, NUMBER, full_match
from tallyhouse.functions.times import ISO_DATE_OR_TIME, strict_timestamp
from tallyhouse.operators.joins import with_parent
from tallyhouse.operators.reshape import (
    explode_matching_cases,
    union_with_label,
    union_all,
)
from tallyhouse.quality.constraints import RejectionCode
from tallyhouse.schema import (
    BUSINESS_KEYS,
    DATE,
    FOREIGN_KEYS,
    RAW_SCHEMAS,
    TABLES,
    Bank,
)
from tallyhouse.sources.csv_records import strict_cast, get_field, split_records


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts for each column.

    String columns also report the number of space-padded values and the min and max length.
    Each column is scanned and aggregated separately, so a task holds only one column's values.
    """
    value, count = col("value"), col("count")

    def profile_column(name: str, is_string: bool) -> DataFrame:
        text = value if is_string else lit(None).cast("string")
        padded_count = sum_or_zero(
            when(text.startswith(" ") | text.endswith(" "), count)
        )
        value_counts = df.groupBy(col(name).alias("value")).count()
        return value_counts.agg(
            lit(name).alias("column_name"),
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            when(lit(is_string), padded_count).alias("padded_count"),
            F.min(length(text)).alias("min_length"),
            F.max(length(text)).alias("max_length"),
        )

    return union_all(
        profile_column(name, dtype == "string") for name, dtype in df.dtypes
    )


def key_uniqueness(raw_bank: Bank) -> DataFrame:
    """Report null and duplicate counts for each extract's trimmed business key."""

    def check_uniqueness(df: DataFrame, key: str) -> DataFrame:
        value, count = col("value"), col("count")
        is_duplicate = value.isNotNull() & (count > 1)
        return (
            df.groupBy(trim(key).alias("value"))
            .count()
            .agg(
                lit(key).alias("column_name"),
                sum_or_zero(count).alias("element_count"),
                sum_or_zero(when(value.isNull(), count)).alias("missing_count"),
                count_if(is_duplicate).alias("repeated_values"),
                sum_or_zero(when(is_duplicate, count)).alias("unexpected_count"),
                (count_if(is_duplicate) == 0).alias("success"),
            )
        )

    return union_with_label(
        {
            table: check_uniqueness(raw_bank[table], key)
            for table, key in BUSINESS_KEYS.items()
        }
    )


def key_summary(bank: Bank) -> DataFrame:
    """Count the rows, distinct ids, distinct business keys and orphan rows in each table.

    Ids, business keys and foreign keys are aggregated separately, and only the foreign key counts
    are joined to the parent table.
    """

    def count_distinct(table: str, column: str, alias: str) -> DataFrame:
        return bank[table].agg(F.count_distinct(column).alias(alias))

    def count_rows_and_orphans(table: str) -> DataFrame:
        if table not in FOREIGN_KEYS:
            return bank[table].agg(
                F.count("*").alias("row_count"), lit(0).alias("orphan_count")
            )
        foreign_key, parent = FOREIGN_KEYS[table]
        fk_counts = bank[table].groupBy(foreign_key).count()
        count = col("count")
        return with_parent(
            fk_counts, foreign_key, bank[parent], "left", found_parent="id"
        ).agg(
            F.sum(count).alias("row_count"),
            F.sum(when(isnull("found_parent"), count)).alias("orphan_count"),
        )

    def summarise_table(table: str) -> DataFrame:
        id_counts = count_distinct(table, "id", "distinct_ids")
        key_counts = count_distinct(
            table, BUSINESS_KEYS.get(table, "id"), "distinct_keys"
        )
        metric_names = ["row_count", "distinct_ids", "distinct_keys", "orphan_count"]
        totals = (sum_or_zero(name).alias(name) for name in metric_names)
        return union_all([id_counts, key_counts, count_rows_and_orphans(table)]).agg(
            *totals
        )

    return union_with_label({table: summarise_table(table) for table in TABLES})


def infer_csv_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, for each CSV file and column."""
    header = col("names")
    fields = (
        split_records(records)
        .select("file_name", header, posexplode("fields").alias("place", "text"))
        .withColumn("column_name", get(header, "place"))
        .where(array_position(header, col("column_name")) == col("place") + 1)
    )
    text = col("text")
    type_checks = {
        "bigint": full_match(text, INTEGER),
        "double": full_match(text, NUMBER),
        "boolean": strict_cast(text, BooleanType()).isNotNull(),
        "date": strict_cast(text, DATE).isNotNull(),
        "timestamp": strict_timestamp(text, ISO_DATE_OR_TIME).isNotNull(),
    }
    value_count = F.count(text)
    candidate_types = (
        when((value_count > 0) & (count_if(check) == value_count), dtype)
        for dtype, check in type_checks.items()
    )
    return fields.groupBy("file_name", "column_name").agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        value_count.alias("value_count"),
        count_if(text.isNull()).alias("null_count"),
    )


def number_violations(records: DataFrame) -> DataFrame:
    """Find CSV money and rate fields that a typed read would silently convert to null."""

    def build_case(entity: str, name: str, dtype: DecimalType) -> tuple[Column, Column]:
        text = get_field(name)
        cast_failed = text.isNotNull() & strict_decimal(trim(text), dtype).isNull()
        code = when(full_match(trim(text), NUMBER), RejectionCode.WIDTH).otherwise(
            RejectionCode.NOT_A_NUMBER
        )
        violation = make_struct(column_name=name, field_text=text, code=code)
        return (col("entity") == entity) & cast_failed, violation

    cases = [
        build_case(entity, column.name, column.dataType)
        for entity, schema in RAW_SCHEMAS.items()
        for column in schema
        if isinstance(column.dataType, DecimalType)
    ]
    return explode_matching_cases(
        split_records(records), ["record_id", "entity"], cases
    )
