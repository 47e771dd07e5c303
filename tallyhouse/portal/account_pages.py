"""Batch processing of paginated transaction requests, each with its own filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.basics import coalesce_zero, sum_or_zero
from tallyhouse.functions.money import to_hundredths
from tallyhouse.functions.text import join_with_commas, empty_to_null
from tallyhouse.operators.joins import sharing_key, skew_join_condition, with_parent
from tallyhouse.operators.paging import (
    collect_page_ids,
    latest_first_order,
    get_page_count,
)
from tallyhouse.portal import busy_accounts
from tallyhouse.portal.requests import parse_list_requests
from tallyhouse.session import COMPRESSION_SETTINGS, unless_set
from tallyhouse.sources.scratch import materialize

# Maximum comparisons per account for joining its requests directly to its transactions.
# Accounts above this threshold are hot keys and are paginated using sorted lists instead.
MAX_COMPARISONS = 1_000_000

_MAX_BROADCAST_IDS = 2_000_000


def _normalize_requests(requests: DataFrame, scope: Column) -> DataFrame:
    """Pack the query parameters of each valid request into a ``question`` struct.

    Unset filters are null, and amounts are in cents.
    """
    valid_requests = parse_list_requests(requests).where(
        (col("endpoint") == "list_transactions") & scope & col("error").isNull()
    )
    query = struct(
        "account_id",
        empty_to_null(col("kind")).alias("wanted_type"),
        empty_to_null(col("status")).alias("wanted_status"),
        "earliest",
        "latest",
        to_hundredths(col("least")).alias("from_cents"),
        (to_hundredths(col("most")) + 1).alias("until_cents"),
        "page_limit",
        "row_offset",
    )
    return valid_requests.select("request_id", query.alias("question"))


def _deduplicate_queries(requests: DataFrame) -> DataFrame:
    """Return one row per distinct query, keyed by its lowest ``request_id``."""
    queries = requests.groupBy("question").agg(F.min("request_id").alias("request_id"))
    return materialize(queries, "questions").select(
        "request_id", "question", "question.*"
    )


def _join_results_to_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each query's ``total`` and ``ids`` back to all requests with the same ``question``."""
    results = results.select(col("question").alias("answered"), "total", "ids")
    total = coalesce_zero("total")
    return requests.join(
        results, skew_join_condition("question", "answered"), "left"
    ).select(
        "request_id",
        total.alias("total"),
        get_page_count(total, col("question.page_limit")).alias("total_pages"),
        join_with_commas(col("ids")).alias("transaction_ids"),
    )


def _select_filter_columns(transactions: DataFrame) -> DataFrame:
    cents = to_hundredths(col("amount")).alias("cents")
    filter_cols = [
        "account_id",
        "transaction_type",
        "status",
        "transaction_date",
        cents,
    ]
    return transactions.select("id", *filter_cols)


def _find_hot_accounts(
    queries: DataFrame, postings: DataFrame, max_comparisons: int
) -> DataFrame:
    query_counts = queries.groupBy("account_id").agg(count("*").alias("asked"))
    counts = query_counts.join(postings.groupBy("account_id").count(), "account_id")
    return counts.where(col("count") > max_comparisons / col("asked")).select(
        "account_id"
    )


def _filter_conditions() -> list[Column]:
    filters = {
        "wanted_type": col("transaction_type") == col("wanted_type"),
        "wanted_status": col("status") == col("wanted_status"),
        "earliest": col("transaction_date") >= col("earliest"),
        "latest": col("transaction_date") <= col("latest"),
        "from_cents": col("cents") >= col("from_cents"),
        "until_cents": col("cents") < col("until_cents"),
    }
    return [col(name).isNull() | predicate for name, predicate in filters.items()]


def _paginate_by_direct_join(queries: DataFrame, postings: DataFrame) -> DataFrame:
    same_account = col("account_id") == col("posted_to")
    matches = queries.join(
        postings.withColumnRenamed("account_id", "posted_to"),
        [same_account, *_filter_conditions()],
    )
    window = Window.partitionBy("request_id").orderBy(
        *latest_first_order("transaction_date")
    )
    return (
        matches.withColumn("place", row_number().over(window))
        .groupBy("request_id")
        .agg(count("*").alias("total"), collect_page_ids("place").alias("ids"))
    )


def answer_account_requests(
    requests: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Return totals and the page's ``transaction_ids`` for each valid single-account request.

    As in ``list_transactions``, rows of an unknown account are counted but excluded from the page.
    """
    normalized_requests = _normalize_requests(requests, col("account_id").isNotNull())
    queries = _deduplicate_queries(normalized_requests)
    postings = sharing_key(_select_filter_columns(transactions), "account_id", queries)
    postings = materialize(postings, "postings")
    hot_keys = materialize(
        _find_hot_accounts(queries, postings, max_comparisons), "busy-accounts"
    )
    hot_key_count = hot_keys.count()
    if hot_key_count <= _MAX_BROADCAST_IDS:
        hot_keys = broadcast(hot_keys)

    def split(how: str) -> list[DataFrame]:
        join_inputs = queries.drop("question"), postings
        return [df.join(hot_keys, "account_id", how) for df in join_inputs]

    if hot_key_count == 0:
        pages = _paginate_by_direct_join(queries, postings)
    else:
        direct_pages = _paginate_by_direct_join(*split("left_anti"))
        pages = direct_pages.unionByName(
            busy_accounts.paginate_hot_accounts(*split("left_semi"))
        )

    results = with_parent(
        queries, "account_id", accounts, "left", known_account="id"
    ).join(pages, "request_id")
    visible_ids = when(col("known_account").isNotNull(), col("ids"))
    return _join_results_to_requests(
        normalized_requests, results.withColumn("ids", visible_ids)
    )


def answer_bank_wide_requests(
    requests: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return totals and the page's ``transaction_ids`` for each valid request without an account.

    Transactions are mapped to two synthetic hot accounts: 1 for those with a known account and 0
    for orphans. Each query runs against both. Totals are summed, and the page comes from 1 only.
    """
    normalized_requests = _normalize_requests(requests, col("account_id").isNull())
    is_known = col("account_id") == 1
    exploded = _deduplicate_queries(normalized_requests).withColumn(
        "account_id", explode(lit([0, 1]))
    )
    paging = {
        n: when(is_known, col(n)).otherwise(0) for n in ("page_limit", "row_offset")
    }
    rekeyed = exploded.withColumns(
        {"request_id": monotonically_increasing_id(), **paging}
    )
    queries = materialize(rekeyed, "questions")
    postings = with_parent(
        _select_filter_columns(transactions),
        "account_id",
        accounts,
        "left",
        known_account="id",
    ).withColumn("account_id", col("known_account").isNotNull().cast("int"))
    with unless_set(requests.sparkSession, COMPRESSION_SETTINGS):
        postings = materialize(postings.drop("known_account"), "postings")
        partial_results = busy_accounts.paginate_hot_accounts(
            queries.drop("question"), postings
        )
    results = (
        partial_results.join(queries, "request_id")
        .groupBy("question")
        .agg(sum_or_zero("total").alias("total"), F.max("ids").alias("ids"))
    )
    return _join_results_to_requests(normalized_requests, results)
