"""Parse raw CSV records, each paired with the header of its file.

Columns differ between branch office files, so fields are resolved by name for each record.
Spark's ``from_csv`` needs one fixed schema and silently repairs stray quotes. Malformed records
must be detected here, so records are tokenised with a regex instead.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    col,
    concat,
    explode_outer,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.money import strict_decimal
from tallyhouse.functions.text import (
    INTEGER,
    empty_to_null,
    full_match,
    matching_condition_names,
)
from tallyhouse.functions.times import ISO_DATE, ISO_TIME, strict_timestamp
from tallyhouse.operators.reshape import explode_matching_cases
from tallyhouse.schema import DEFAULT_CURRENCY, RAW_SCHEMAS, TABLES, TEXT

MALFORMED = "malformed"
UNCONVERTIBLE = "unconvertible"

# Matches a field and its trailing comma, anchored to the end of the previous match. Possessive
# quantifiers keep matching time linear and stack depth constant, however long the field is.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


class ValuePatterns(NamedTuple):
    """Regex patterns that a string must match before it is cast."""

    integer: str
    date: str
    time: str


# Branches send whole-second timestamps and short ids. Core systems export each type's full range.
BRANCH_PATTERNS = ValuePatterns(INTEGER, ISO_DATE, ISO_TIME)
_ANY_DATE = r"[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}"
FULL_RANGE_PATTERNS = ValuePatterns(
    "-?[0-9]+",
    _ANY_DATE,
    _ANY_DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
)


def column_defaults(table: str, loaded_at: datetime) -> dict[str, str]:
    """Return the default value, as a string, for each optional column of a table."""
    if table == "customers":
        return {
            "created_date": f"{loaded_at:%Y-%m-%d %H:%M:%S}",
            "kyc_verified": "False",
        }
    if table in ("accounts", "transactions"):
        return {"currency": DEFAULT_CURRENCY}
    return {}


def _unquote(token: Column) -> Column:
    inner = substr(token, lit(2), length(token) - 2)
    unescaped = when(token.startswith('"'), replace(inner, lit('""'), lit('"')))
    return empty_to_null(unescaped.otherwise(token))


def split_records(records: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Add the array columns ``names`` (from the header) and ``fields`` (empty fields become null).

    A record is well formed if it has one field for each name, and every field is either free of
    double quotes or fully quoted. Malformed records are dropped unless ``keep_malformed`` is set,
    in which case their ``fields`` is null.
    """
    text = col("record_text")
    tokens = col("_tokens")
    has_quotes = text.contains('"')
    regex_tokens = regexp_extract_all(concat(text, lit(",")), lit(_FIELD))
    tokenised = records.withColumns(
        {
            "names": split("header", ","),
            "_tokens": when(has_quotes, regex_tokens).otherwise(split(text, ",")),
        }
    )
    is_well_formed = (size(tokens) == size("names")) & (array_join(tokens, ",") == text)
    # Use a generator: a filter would be pushed below the projection and tokenise each record again.
    explode = explode_outer if keep_malformed else F.explode
    fields = explode(when(is_well_formed, array(transform(tokens, _unquote))))
    return tokenised.withColumn("fields", fields).drop("_tokens")


def get_field(name: str) -> Column:
    """Return a tokenised record's first field called ``name``, or null if empty or missing."""
    return get("fields", (array_position("names", name) - 1).cast("int"))


def _is_column_omitted(name: str) -> Column:
    return ~array_contains("names", name)


def _split_entity_records(
    records: DataFrame, entity: str, keep_malformed: bool = False
) -> DataFrame:
    return split_records(records.where(col("entity") == entity), keep_malformed)


def scan_records(records: DataFrame, entity: str) -> DataFrame:
    """Return every record of an entity as raw string columns, with a ``malformed`` flag."""
    return _split_entity_records(records, entity, keep_malformed=True).select(
        "record_id",
        col("fields").isNull().alias("malformed"),
        *(get_field(name).alias(name) for name in RAW_SCHEMAS[entity].names),
    )


def strict_cast(
    text: Column, dtype: DataType, patterns: ValuePatterns = BRANCH_PATTERNS
) -> Column:
    """Cast ``text`` to ``dtype``, or null if invalid. Unlike Spark's cast, this rejects ``1e3``."""
    match dtype:
        case IntegralType():
            return when(full_match(text, patterns.integer), text.try_cast(dtype))
        case DecimalType():
            return strict_decimal(text, dtype)
        case BooleanType():
            return when(full_match(text, "(?i)true|false"), text.try_cast(dtype))
        case DateType():
            return strict_timestamp(text, patterns.date).cast(dtype)
        case TimestampNTZType():
            return strict_timestamp(text, patterns.time)
    return text.cast(dtype)


def conform_records(records: DataFrame, entity: str) -> DataFrame:
    """Cast an entity's well-formed records to its raw schema, listing any ``failed_columns``."""
    schema = RAW_SCHEMAS[entity]
    trimmed_values = make_struct(
        **{name: trim(get_field(name)) for name in schema.names}
    )
    typed = (
        _split_entity_records(records, entity)
        .select("record_id", trimmed_values.alias("_text"))
        .withColumns(
            {f.name: strict_cast(col("_text")[f.name], f.dataType) for f in schema}
        )
    )
    cast_failures = {
        f.name: col("_text")[f.name].isNotNull() & col(f.name).isNull()
        for f in schema
        if f.dataType != TEXT
    }
    return typed.withColumn(
        "failed_columns", matching_condition_names(cast_failures)
    ).drop("_text")


def _field_or_default(name: str, default: str | None) -> Column:
    return when(_is_column_omitted(name), lit(default)).otherwise(get_field(name))


def parse_records(
    records: DataFrame,
    schema: StructType,
    defaults: Mapping[str, str],
    patterns: ValuePatterns = BRANCH_PATTERNS,
) -> DataFrame:
    """Parse each record into a ``values`` struct, setting ``fault`` and ``source`` on failure.

    String fields are left unchanged, and other fields are trimmed and cast. A record is
    unconvertible if any cast fails or if its id, the schema's first column, is missing.
    """
    raw_values = make_struct(
        **{name: _field_or_default(name, defaults.get(name)) for name in schema.names}
    )

    def cast_field(field: StructField) -> Column:
        text = col("_texts")[field.name]
        return (
            text
            if field.dataType == TEXT
            else strict_cast(trim(text), field.dataType, patterns)
        )

    def is_unconvertible(name: str) -> Column:
        expects_value = col("_texts")[name].isNotNull() | lit(name == schema.names[0])
        return expects_value & col("values")[name].isNull()

    cast_columns = sorted(field.name for field in schema if field.dataType != TEXT)
    failed_columns = empty_to_null(
        matching_condition_names(
            {name: is_unconvertible(name) for name in cast_columns}
        )
    )
    error_type = when(isnull("fields"), MALFORMED).when(
        isnotnull("failed_columns"), UNCONVERTIBLE
    )
    return (
        split_records(records, keep_malformed=True)
        .withColumn("_texts", raw_values)
        .withColumn(
            "values", make_struct(**{field.name: cast_field(field) for field in schema})
        )
        .withColumn("failed_columns", when(isnotnull("fields"), failed_columns))
        .withColumn("fault", error_type)
        .withColumn("source", when(isnotnull("fault"), struct(*records.columns)))
        .select("record_id", "entity", "values", "fault", "failed_columns", "source")
    )


def get_parsed_rows(typed: DataFrame) -> DataFrame:
    """Return the rows that ``parse_records`` parsed successfully, each with its ``record_id``."""
    return typed.where(isnull("fault")).select("record_id", "values.*")


def unreadable(typed: DataFrame) -> DataFrame:
    """Return the raw records that failed to parse, with ``fault`` and any ``failed_columns``."""
    return typed.where(isnotnull("fault")).select("source.*", "fault", "failed_columns")


def fill_omitted_columns(
    records: DataFrame, entity: str, loaded_at: datetime
) -> DataFrame:
    """Return an entity's well-formed records with all columns as strings and defaults applied.

    Defaults apply only to columns that the file omits. An empty field is an explicit null.
    """
    defaults = column_defaults(entity, loaded_at)
    names = RAW_SCHEMAS[entity].names
    return _split_entity_records(records, entity).select(
        "record_id",
        *(_field_or_default(name, defaults.get(name)).alias(name) for name in names),
    )


def audit_defaults(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return a row per record and optional column, with its value and a ``defaulted`` flag."""
    cases = [
        (
            col("entity") == entity,
            make_struct(
                column_name=name,
                column_value=_field_or_default(name, default),
                defaulted=_is_column_omitted(name),
            ),
        )
        for entity in TABLES
        for name, default in column_defaults(entity, loaded_at).items()
    ]
    return explode_matching_cases(
        split_records(records), ["record_id", "entity"], cases
    )
