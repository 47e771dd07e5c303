"""The portal's four filtered, paginated lists.

Totals are counted before rows are joined to their parents, so orphans are counted but not listed.
Invalid parameters raise ``ValueError`` before any data is read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    when,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.filters import (
    AmountBound,
    TimeBound,
    filter_amount_range,
    filter_equals,
    filter_time_range,
    search_text,
)
from tallyhouse.operators.paging import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    Paging,
    latest_first_order,
    get_page_count,
    page_totals,
    paginate,
)
from tallyhouse.operators.reshape import union_with_label, union_all
from tallyhouse.operators.running import add_row_numbers
from tallyhouse.portal.details import with_account, with_customer
from tallyhouse.schema import STATUSES, TABLES, TYPE_COLUMNS, TYPES, Bank
from tallyhouse.session import COMPRESSION_SETTINGS, unless_set

PageParameter = int | str | None

_NO_FILTER = "any"


@dataclass(frozen=True)
class Page:
    """The ``rows`` of one page, and the single-row ``totals`` of the whole list."""

    rows: DataFrame
    totals: DataFrame

    def rows_with_totals(self) -> DataFrame:
        """Return the page's rows with ``total`` and ``total_pages`` added."""
        # Union the totals as an extra row, so they are computed concurrently with the page.
        totals = self.totals.select("total", "total_pages")
        page_window = Window.orderBy("list_position")
        return (
            union_all([self.rows, totals])
            .withColumns(
                {name: first(name).over(page_window) for name in totals.columns}
            )
            .dropna(subset="list_position")
        )


def _build_page(
    matches: DataFrame, display_rows: DataFrame, date_column: str, paging: Paging
) -> Page:
    return Page(
        paginate(display_rows, latest_first_order(date_column), paging),
        page_totals(matches, paging),
    )


def list_customers(
    customers: DataFrame,
    *,
    status: str | None = None,
    search: str | None = None,
    page: PageParameter = None,
    limit: PageParameter = None,
) -> Page:
    """List customers, most recently created first. ``search`` matches on name or email."""
    matches = search_text(
        filter_equals(customers, status=status), search, "name", "email"
    )
    return _build_page(matches, matches, "created_date", Paging.parse(page, limit))


def list_accounts(
    accounts: DataFrame,
    customers: DataFrame,
    *,
    customer_id: int | None = None,
    status: str | None = None,
    account_type: str | None = None,
    page: PageParameter = None,
    limit: PageParameter = None,
) -> Page:
    """List accounts with owners, most recently opened first. ``status`` is the account status."""
    matches = filter_equals(
        accounts, customer_id=customer_id, status=status, account_type=account_type
    )
    display_rows = with_customer(matches, customers)
    return _build_page(matches, display_rows, "opened_date", Paging.parse(page, limit))


def filter_transactions(
    transactions: DataFrame,
    *,
    account_id: int | None = None,
    transaction_type: str | None = None,
    status: str | None = None,
    from_date: TimeBound = None,
    to_date: TimeBound = None,
    min_amount: AmountBound = None,
    max_amount: AmountBound = None,
) -> DataFrame:
    """Return the transactions that match all supplied filters."""
    return (
        filter_equals(
            transactions,
            account_id=account_id,
            transaction_type=transaction_type,
            status=status,
        )
        .transform(filter_time_range, "transaction_date", from_date, to_date)
        .transform(filter_amount_range, "amount", min_amount, max_amount)
    )


def list_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    *,
    page: PageParameter = None,
    limit: PageParameter = None,
    **filters: object,
) -> Page:
    """List the results of ``filter_transactions`` joined to their accounts, latest first."""
    matches = filter_transactions(transactions, **filters)
    display_rows = with_account(matches, accounts)
    return _build_page(
        matches, display_rows, "transaction_date", Paging.parse(page, limit)
    )


def list_loans(
    loans: DataFrame,
    customers: DataFrame,
    *,
    customer_id: int | None = None,
    status: str | None = None,
    loan_type: str | None = None,
    page: PageParameter = None,
    limit: PageParameter = None,
) -> Page:
    """List loans with borrowers, most recently started first. ``status`` is the loan status."""
    matches = filter_equals(
        loans, customer_id=customer_id, status=status, loan_type=loan_type
    )
    display_rows = with_customer(matches, customers)
    return _build_page(matches, display_rows, "start_date", Paging.parse(page, limit))


def filter_choice_totals(bank: Bank, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Count each list's rows and pages for every status and type option, including ``any``."""

    def count_by_status_and_type(table: str) -> DataFrame:
        """Count rows by status and type, mapping values that are not filter options to null."""
        df = bank[table]
        statuses = list(STATUSES[table])
        kinds = list(TYPES.get(table, [None]))
        status = col("status")
        kind = col(TYPE_COLUMNS[table]) if table in TYPES else lit(None)
        counts = df.groupBy(
            when(status.isin(statuses), status).alias("status"),
            when(kind.isin(kinds), kind).alias("kind"),
        ).count()
        zero_counts = (
            df.sparkSession.range(1, numPartitions=1)
            .select(explode(lit(statuses)).alias("status"), lit(0).alias("count"))
            .withColumn("kind", explode(lit(kinds)))
        )
        return counts.unionByName(zero_counts)

    def explode_filter_options(column: str) -> Column:
        return explode(array_compact(array(column, lit(_NO_FILTER))))

    return (
        union_with_label(
            {table: count_by_status_and_type(table) for table in TABLES}, "list_name"
        )
        .withColumn("status_filter", explode_filter_options("status"))
        .withColumn("type_filter", explode_filter_options("kind"))
        .groupBy("list_name", "status_filter", "type_filter")
        .agg(F.sum("count").alias("total"))
        .withColumn("total_pages", get_page_count(col("total"), limit))
    )


def export_transaction_pages(
    transactions: DataFrame, accounts: DataFrame, target: str, limit: int = MAX_LIMIT
) -> DataFrame:
    """Write the full transaction list to a new Parquet directory, with ``page`` and ``position``.

    Returns:
        An index of the written pages: row count, total amount, and first and last id and date.
    """
    order = latest_first_order("transaction_date")
    with unless_set(transactions.sparkSession, COMPRESSION_SETTINGS):
        numbered = add_row_numbers(
            with_account(transactions, accounts), order, "list_position"
        )
    list_position = col("list_position")
    paginated = numbered.withColumns(
        {
            "page": get_page_count(list_position, limit),
            "position": (list_position - 1) % limit + 1,
        }
    )
    paginated.write.parquet(target)
    exported = transactions.sparkSession.read.schema(paginated.schema).parquet(target)
    return exported.groupBy("page").agg(
        count("*").alias("row_count"),
        money_sum(col("amount")).alias("amount_sum"),
        min_by("id", "position").alias("first_id"),
        min_by("transaction_date", "position").alias("first_date"),
        max_by("id", "position").alias("last_id"),
        max_by("transaction_date", "position").alias("last_date"),
    )
