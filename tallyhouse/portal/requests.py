"""Batch processing of a portal request log, producing expected results for testing the portal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    regexp_extract,
    upper,
    when,
)

from tallyhouse.functions.basics import coalesce_zero
from tallyhouse.functions.text import empty_to_null, full_match, search_pattern
from tallyhouse.functions.times import ISO_DATE_OR_TIME, strict_timestamp
from tallyhouse.operators.joins import filter_by_ids, with_parent
from tallyhouse.operators.paging import DEFAULT_LIMIT, LEADING_INTEGER, MAX_LIMIT
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.search import match_patterns
from tallyhouse.portal.details import with_account
from tallyhouse.schema import MONEY, TABLES, Bank

_AMOUNT_BOUND = r"[0-9]{1,13}(?:\.[0-9]{1,2})?"


def _parse_paging_parameter(name: str, default: int) -> Column:
    number = regexp_extract(name, LEADING_INTEGER, 1).try_cast("int")
    return coalesce(nullif(number, lit(0)), lit(default))


def _parse_amount_bound(name: str) -> Column:
    return when(full_match(col(name), _AMOUNT_BOUND), col(name).try_cast(MONEY))


def parse_list_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate the parameters of the list requests.

    ``page`` and ``page_limit`` become integers, and the parsed bounds are added as ``earliest``,
    ``latest``, ``least`` and ``most``. ``error`` names the first failed validation, and
    ``row_offset`` is set only for valid requests.
    """
    parsed = requests.where(
        col("endpoint").isin(*(f"list_{table}" for table in TABLES))
    )
    parsed = parsed.withColumns(
        {
            "page": _parse_paging_parameter("page", 1),
            "page_limit": _parse_paging_parameter("page_limit", DEFAULT_LIMIT),
            "earliest": strict_timestamp(col("from_date"), ISO_DATE_OR_TIME),
            "latest": strict_timestamp(col("to_date"), ISO_DATE_OR_TIME),
            "least": _parse_amount_bound("min_amount"),
            "most": _parse_amount_bound("max_amount"),
        }
    )

    def is_malformed(raw_column: str, parsed_column: str) -> Column:
        return (col(raw_column) != "") & col(parsed_column).isNull()

    error = (
        when(col("page") < 1, "page")
        .when(~col("page_limit").between(1, MAX_LIMIT), "page_limit")
        .when(col("endpoint") != "list_transactions", None)
        .when(is_malformed("from_date", "earliest"), "from_date")
        .when(is_malformed("to_date", "latest"), "to_date")
        .when(col("earliest") > col("latest"), "date_order")
        .when(is_malformed("min_amount", "least"), "min_amount")
        .when(is_malformed("max_amount", "most"), "max_amount")
        .when(col("least") > col("most"), "amount_order")
    )
    offset = (col("page").cast("bigint") - 1) * col("page_limit")
    validated = parsed.withColumn("error", error)
    return validated.withColumn("row_offset", when(col("error").isNull(), offset))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each list request's resolved pagination parameters and validation error, if any."""
    parsed = parse_list_requests(requests)
    return parsed.select("request_id", "page", "page_limit", "row_offset", "error")


def lookup_by_id(requests: DataFrame, bank: Bank) -> DataFrame:
    """Process get-by-id requests. A row is ``found`` if it exists and resolves to a customer."""
    entities = [table.removesuffix("s") for table in TABLES]
    lookups = {
        entity: requests.where(col("endpoint") == f"get_{entity}").select(
            "request_id", "endpoint", col(f"{entity}_id").alias("id")
        )
        for entity in entities
    }
    matches = {
        entity: filter_by_ids(bank[f"{entity}s"], lookups[entity])
        for entity in entities
    }
    matches["customer"] = matches["customer"].withColumn("customer_id", col("id"))
    matches["transaction"] = with_account(matches["transaction"], bank.accounts)
    owner_ids = union_with_label(
        {entity: df.select("id", "customer_id") for entity, df in matches.items()},
        "entity",
    )
    resolved = with_parent(
        owner_ids, "customer_id", bank.customers, customer_name="name"
    )

    is_found = col("customer_id").isNotNull()
    return (
        union_with_label(lookups, "entity")
        .join(resolved, ["entity", "id"], "left")
        .select(
            "request_id",
            "endpoint",
            col("id").alias("wanted_id"),
            is_found.alias("found"),
            "customer_id",
            "customer_name",
            when(~is_found, concat(upper("entity"), lit("_NOT_FOUND"))).alias("code"),
        )
    )


def customer_search_totals(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Count requests and matching customers for each requested search term and status."""
    status = coalesce("status", lit(""))
    searches = (
        requests.where(col("endpoint") == "list_customers")
        .where(empty_to_null(col("search_term")).isNotNull())
        .groupBy("search_term", status.alias("status"))
        .agg(count("*").alias("request_count"))
        .withColumn("pattern", search_pattern(col("search_term")))
    )
    # Count each match under the customer's status and under the empty status (no filter).
    totals = (
        match_patterns(customers, ["name", "email"], searches, keep=["status"])
        .withColumn("status", explode(array_distinct(array(status, lit("")))))
        .groupBy("pattern", "status")
        .count()
    )
    return searches.join(totals, ["pattern", "status"], "left").select(
        "search_term", "status", "request_count", coalesce_zero("count").alias("total")
    )
