"""Batch processing of customer list requests, with per-request status and search filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.text import empty_to_null, search_pattern
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.search import match_patterns
from tallyhouse.portal.requests import parse_list_requests
from tallyhouse.portal.shared_lists import paginate_shared_lists


def answer_customer_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the totals and the page's ``customer_ids`` for each valid customer list request."""
    valid_requests = parse_list_requests(requests).where(
        (col("endpoint") == "list_customers") & col("error").isNull()
    )
    # A null field in the list key means that the filter was not supplied.
    list_key = make_struct(
        pattern=search_pattern(empty_to_null(col("search_term"))),
        status=empty_to_null(col("status")),
    )
    queries = valid_requests.select(
        "request_id", list_key.alias("list"), "page_limit", "row_offset"
    )

    columns = ["id", "created_date", "status"]
    matches = match_patterns(
        customers, ["name", "email"], queries.select("list.pattern"), columns
    )
    entries = (
        union_all([customers.select(*columns), matches])
        .withColumn("status", explode(array_distinct(array("status", lit(None)))))
        .select("id", "created_date", struct("pattern", "status"))
        .toDF("id", "dated", "list")
    )
    responses = paginate_shared_lists(queries, entries, shown=lit(True))
    return responses.withColumnRenamed("ids", "customer_ids")
