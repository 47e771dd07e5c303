"""Batch processing of account and loan list requests.

These lists have three optional equality filters, so a row matches at most eight filter
combinations. Each requested list is numbered once, and pages are looked up by row number.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.joins import with_parent
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.portal.requests import parse_list_requests
from tallyhouse.portal.shared_lists import paginate_shared_lists


def _list_key(
    customer_id: Column | None, status: Column | None, kind: Column | None
) -> Column:
    """Build the composite key of a list. A null field means that the filter was not supplied."""
    return make_struct(
        endpoint=col("endpoint"), customer_id=customer_id, status=status, kind=kind
    )


def _build_queries(requests: DataFrame) -> DataFrame:
    valid_requests = parse_list_requests(requests).where(
        col("endpoint").isin("list_accounts", "list_loans") & col("error").isNull()
    )
    status, kind = (empty_to_null(col(name)) for name in ("status", "kind"))
    list_key = _list_key(col("customer_id"), status, kind).alias("list")
    return valid_requests.select("request_id", list_key, "page_limit", "row_offset")


def _build_list_entries(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Explode each account and loan into one row per matching ``list``, with ``owner`` if known."""

    def normalize_columns(
        df: DataFrame, type_column: str, date_column: str
    ) -> DataFrame:
        renamed = df.withColumnsRenamed({type_column: "kind", date_column: "dated"})
        return renamed.select("id", "customer_id", "status", "kind", "dated")

    holdings = {
        "list_accounts": normalize_columns(accounts, "account_type", "opened_date"),
        "list_loans": normalize_columns(loans, "loan_type", "start_date"),
    }
    filter_options = ((col(name), None) for name in ("customer_id", "status", "kind"))
    list_keys = array_distinct(
        array(*itertools.starmap(_list_key, itertools.product(*filter_options)))
    )
    return (
        union_with_label(holdings, "endpoint")
        .transform(with_parent, "customer_id", customers, "left", owner="id")
        .select("id", "dated", "owner", explode(list_keys).alias("list"))
    )


def answer_holding_requests(
    requests: DataFrame, customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return the totals and the page's ``ids`` for each valid account or loan list request.

    As in the list endpoints, rows with no matching customer are counted but not listed.
    """
    entries = _build_list_entries(customers, accounts, loans)
    return paginate_shared_lists(
        _build_queries(requests), entries, shown=col("owner").isNotNull()
    )
