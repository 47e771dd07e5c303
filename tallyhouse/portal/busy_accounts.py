"""Pagination for hot accounts, which have both many transactions and many requests.

Joining every request to every transaction would be quadratic. Instead, transactions are indexed
in shared sorted lists, and each request only looks up its position in them:

1. The amount bounds in an account's requests split its amounts into numbered *bands*. Any range
   of bands decomposes into a few aligned *blocks* of 1, 16, 256, ... bands, as in a segment tree.
2. A *list* holds the transactions for one account, type, status and block, latest first. Ignoring
   its date filters, a request is a union of a few lists.
3. The date bounds in an account's requests split its timeline into *periods*, and high-volume
   days are split further. Each list is pre-aggregated into row counts, one *cell* per period.
4. A request's date bounds are inserted into its lists as marker rows. The marker ranks define a
   *span* in each list, and the span sizes sum to the request's total.
5. Only the cells between the start of a span and the end of its page are expanded into entries.
   The page is built by merging the leading entries of the spans, which are looked up by rank.

Each transaction is shuffled once, plus once for each list in which a request needs it. In the
worst case that is all of its lists, whose count is logarithmic in the number of bands.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    log2,
    minute,
    monotonically_increasing_id,
    nullif,
    row_number,
    second,
    sequence,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.basics import coalesce_zero, make_struct, integer_divide
from tallyhouse.operators import running
from tallyhouse.operators.cuts import Cuts
from tallyhouse.operators.paging import collect_page_ids, latest_first_order
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.sieve import Sieve
from tallyhouse.sources.scratch import materialize

_LIST_KEY = ["account_id", "transaction_type", "status", "level", "block"]
_PERIOD_KEY = ["day", "period"]
_RANGE_BOUNDS = ["from", "until"]

# Sentinel for "any type" or "any status" in a list key. It is never a valid filter value.
_WILDCARD = ""

# Wider blocks mean fewer lists per transaction but more lists per request. Transactions
# outnumber requests, so favor wide blocks.
_BLOCK_WIDTH = 16

# Longer periods mean fewer cells to count but more entries to expand for each span.
_TRANSACTIONS_PER_PERIOD = 2048

_BUCKETS_PER_DOUBLING = 64
_SECONDS_PER_DAY = 86_400
_MAX_BROADCAST_KINDS = 1_000_000


def _assign_amount_bands(
    queries: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the postings and the requests' amount bounds, each with a ``band`` column."""
    bounds = array(
        *(make_struct(end=end, cents=col(f"{end}_cents")) for end in _RANGE_BOUNDS)
    )
    boundaries = queries.select("account_id", "request_id", inline(bounds)).dropna()
    log_bucket = floor(log2(greatest("cents", lit(1))) * _BUCKETS_PER_DOUBLING)
    cuts = Cuts.of(boundaries, postings, "account_id", "cents", log_bucket)
    return cuts.place(postings, "band").drop("cents", "bucket_rows"), cuts.place(
        boundaries, "band"
    )


def _assign_periods(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``day`` and ``period`` to the postings so that no date bound falls inside a period."""
    ts = col("transaction_date")
    bounds = array("earliest", col("latest") + expr("INTERVAL 1 MICROSECOND"))
    boundaries = queries.select("account_id", explode(bounds).alias("transaction_date"))
    day = coalesce(unix_date(ts.cast("date")), lit(-(2**31)))
    cuts = Cuts.of(boundaries, postings, "account_id", "transaction_date", day)
    second_of_day = (hour(ts) * 60 + minute(ts)) * 60 + second(ts)
    subperiod = integer_divide(
        second_of_day * col("bucket_rows"), _SECONDS_PER_DAY * _TRANSACTIONS_PER_PERIOD
    )
    bucketed = cuts.place(postings, "period").withColumns(
        {"day": day, "period": col("period") + coalesce_zero(subperiod)}
    )
    # Co-locate each period's postings so that its cells are counted map-side, before any shuffle.
    keys = ["account_id", *_PERIOD_KEY]
    partitioned = (
        bucketed.drop("bucket_rows").repartition(*keys).sortWithinPartitions(*keys, ts)
    )
    return materialize(partitioned, "periods")


def _block_size(level: Column) -> Column:
    return F.pow(_BLOCK_WIDTH, level).cast("bigint")


def _decompose_queries(queries: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Decompose each query into the lists that cover it, with one row per query and list key."""
    ranges = boundaries.groupBy("request_id").pivot("end", _RANGE_BOUNDS).max("band")
    max_band = boundaries.agg(coalesce_zero(F.max("band"))).first()[0]
    max_level = next(
        level for level in itertools.count() if _BLOCK_WIDTH**level > max_band
    )
    start = coalesce_zero("from")
    stop = coalesce("until", lit(_BLOCK_WIDTH**max_level))

    def is_within_range(block: Column, size: Column) -> Column:
        return (block * size >= start) & ((block + 1) * size <= stop)

    # A block is needed if it lies within the range and its parent block does not. Such blocks
    # only occur near the two ends of the range.
    block = col("block")
    size = _block_size(col("level"))
    low = integer_divide(start, size)
    high = integer_divide(stop, size)
    candidate_blocks = array_union(
        sequence(low, low + _BLOCK_WIDTH), sequence(high - _BLOCK_WIDTH, high)
    )
    parent_in_range = is_within_range(
        integer_divide(block, _BLOCK_WIDTH), size * _BLOCK_WIDTH
    )
    return (
        queries.join(ranges, "request_id", "left")
        .withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .withColumn("block", explode(candidate_blocks))
        .where(
            is_within_range(block, size) & ~parent_in_range & (block * size <= max_band)
        )
        .withColumnsRenamed(
            {"wanted_type": "transaction_type", "wanted_status": "status"}
        )
        .fillna({"transaction_type": _WILDCARD, "status": _WILDCARD})
    )


def _build_list_entries(postings: DataFrame, lists: DataFrame) -> DataFrame:
    """Key each transaction once per level and wildcard combination requested for its account."""
    key_patterns = lists.select(
        "account_id",
        "level",
        (col("transaction_type") == _WILDCARD).alias("any_transaction_type"),
        (col("status") == _WILDCARD).alias("any_status"),
    ).distinct()
    if key_patterns.count() <= _MAX_BROADCAST_KINDS:
        key_patterns = broadcast(key_patterns)

    def build_key_column(name: str) -> Column:
        return when(col(f"any_{name}"), _WILDCARD).otherwise(
            nullif(col(name), lit(_WILDCARD))
        )

    keys = {name: build_key_column(name) for name in ("transaction_type", "status")}
    return postings.join(key_patterns, "account_id").withColumns(
        {**keys, "block": integer_divide(col("band"), _block_size("level"))}
    )


def _rank_entries(entries: DataFrame, query_lists: DataFrame) -> running.Sequences:
    """Insert request markers into the lists and compute ``rank``, the running sum of ``weight``."""
    earliest = col("earliest")
    latest = col("latest")
    # A marker sorts before (-1) or after (1) entries with the same timestamp. Null dates sort
    # first and fail any date filter, so a request with only a lower bound starts after them.
    start_side = when(latest.isNull() & earliest.isNotNull(), 1).otherwise(-1)
    page_end = col("row_offset") + col("page_limit")
    markers = array(
        make_struct(
            at_end=False, transaction_date=latest, side=start_side, depth=page_end
        ),
        make_struct(
            at_end=earliest.isNull(), transaction_date=earliest, side=1, depth=0
        ),
    )
    combined = union_all(
        [
            entries.withColumns({"at_end": lit(False), "side": lit(0)}),
            query_lists.select("list", col("request_id").alias("id"), inline(markers)),
        ]
    )
    order = ["at_end", desc_nulls_first("transaction_date"), "side", "id"]
    return running.Sequences.of(combined, ["list"], order).measure(
        rank=running.total(col("weight"))
    )


def _compute_spans(ranked: DataFrame) -> DataFrame:
    """Compute each request's span per list as an exclusive start rank (``after``) and ``size``."""
    return (
        ranked.where(col("side") != 0)
        .groupBy(col("id").alias("request_id"), "list")
        .agg(
            F.min("rank").alias("after"), (F.max("rank") - F.min("rank")).alias("size")
        )
    )


def _count(
    entries: DataFrame, lists: DataFrame, query_lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each request's ``total`` and the entries of the cells needed to reach any page's end.

    The entries may include a few false positives. These are harmless because they sort after the
    page in every span that contains them.
    """
    cell_hash = xxhash64(col("account_id").cast("bigint"), *_LIST_KEY[1:], *_PERIOD_KEY)
    cells = (
        entries.groupBy(*_LIST_KEY, *_PERIOD_KEY)
        .agg(
            count("*").alias("weight"),
            F.max("transaction_date").alias("transaction_date"),
        )
        .join(lists, _LIST_KEY)
        .select("list", *_PERIOD_KEY, "weight", "transaction_date")
    )
    ranked = _rank_entries(cells, query_lists).kept()
    totals = (
        _compute_spans(ranked.rows())
        .groupBy("request_id")
        .agg(F.sum("size").alias("total"))
    )
    required_cells = (
        ranked.measure(reach=running.preceding_max(col("rank") + col("depth")))
        .rows()
        .where(col("rank") - col("weight") < col("reach"))
        .join(lists, "list")
    )
    return totals, Sieve.of(required_cells, cell_hash).split(entries, cell_hash)[0]


def _merge_spans(
    spans: DataFrame, ranked: DataFrame, step: Column, limit: Column
) -> DataFrame:
    """Merge every ``step``-th entry of each span, taking at most ``limit`` entries per span.

    ``place`` is the entry's position among the merged entries of its request.
    """
    entry_count = least(limit, integer_divide(col("size"), step))
    ranks = sequence(col("after") + step, col("after") + entry_count * step, step)
    window = Window.partitionBy("request_id").orderBy(
        *latest_first_order("transaction_date")
    )
    return (
        spans.where(entry_count > 0)
        .withColumn("rank", explode(ranks))
        .join(ranked, ["list", "rank"])
        .withColumn("place", row_number().over(window))
    )


def _advance_spans_to_page(spans: DataFrame, ranked: DataFrame) -> DataFrame:
    """Advance the spans past entries guaranteed to precede the page, and reduce ``row_offset``.

    Only every ``step``-th entry is merged. Each other span has fewer than ``step`` unsampled
    entries between two consecutive samples, which bounds their true positions. The cost per
    request is therefore about sqrt(offset), and a single-span request seeks directly to its page.
    """
    request_window = Window.partitionBy("request_id")
    offset = col("row_offset")
    other_spans = col("others")
    step = col("step")
    stride = when(other_spans == 0, offset).otherwise(
        ceil(sqrt(offset / (other_spans + 1)))
    )
    strided_spans = (
        spans.withColumn("others", count("*").over(request_window) - 1)
        .withColumn("step", greatest(stride, lit(1)))
        .withColumn(
            "safe_steps", integer_divide(offset - other_spans * (step - 1), step)
        )
    )
    skip_counts = (
        _merge_spans(strided_spans, ranked, step, col("safe_steps"))
        .where(col("place") <= col("safe_steps"))
        .groupBy("request_id", "list")
        .agg(F.sum(step).alias("skipped"))
    )
    skipped = coalesce_zero("skipped")
    return spans.join(skip_counts, ["request_id", "list"], "left").withColumns(
        {
            "after": col("after") + skipped,
            "size": col("size") - skipped,
            "row_offset": offset - F.sum(skipped).over(request_window),
        }
    )


def paginate_hot_accounts(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``total`` and page ``ids`` for each ``request_id`` that could match any rows."""
    banded, boundaries = _assign_amount_bands(queries, postings)
    subqueries = materialize(_decompose_queries(queries, boundaries), "parts")
    # A numeric surrogate key sorts and joins much faster than the five-column list key.
    keys = subqueries.select(*_LIST_KEY).distinct()
    lists = materialize(keys.withColumn("list", monotonically_increasing_id()), "lists")
    query_lists = subqueries.join(lists, _LIST_KEY)
    totals, candidates = _count(
        _build_list_entries(_assign_periods(queries, banded), lists), lists, query_lists
    )

    candidates = candidates.join(lists, _LIST_KEY).select(
        "list", "transaction_date", "id"
    )
    with_markers = materialize(
        _rank_entries(candidates.withColumn("weight", lit(1)), query_lists).rows(),
        "ranks",
    )
    ranked = with_markers.where(col("side") == 0).select(
        "list", "rank", "transaction_date", "id"
    )
    spans = _compute_spans(with_markers)
    paging = queries.select("request_id", "page_limit", "row_offset")
    page_spans = _advance_spans_to_page(
        spans.where(col("size") > 0).join(paging, "request_id"), ranked
    )
    pages = (
        _merge_spans(page_spans, ranked, lit(1), col("row_offset") + col("page_limit"))
        .groupBy("request_id")
        .agg(collect_page_ids("place").alias("ids"))
    )
    return totals.join(pages, "request_id", "left")
