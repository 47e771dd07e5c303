"""Read-only portal endpoints over the current state of the stored tables."""

import inspect
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from tallyhouse.operators.filters import TRAILING_DAYS, TimeBound
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.portal import dashboard, details, lists, profiles
from tallyhouse.portal.details import Ids
from tallyhouse.schema import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

# Maps each list endpoint to the detail endpoint that its rows link to.
_DETAIL_ENDPOINTS = {
    "list_customers": "customer_profile",
    "list_accounts": "account_detail",
    "list_transactions": "transaction_detail",
    "list_loans": "loan_detail",
}


@dataclass(frozen=True)
class Portal:
    """One public method per endpoint. List endpoints accept the filters and paging of ``lists``."""

    store: Store
    today: date

    def list_customers(self, **params: object) -> DataFrame:
        return lists.list_customers(
            self.store.read("customers"), **params
        ).rows_with_totals()

    def list_accounts(self, **params: object) -> DataFrame:
        return lists.list_accounts(
            *self._read("accounts", "customers"), **params
        ).rows_with_totals()

    def list_transactions(
        self, from_date: TimeBound = None, to_date: TimeBound = None, **params: object
    ) -> DataFrame:
        transactions = self.store.read_period(from_date, to_date)
        page = lists.list_transactions(
            transactions, self.store.read("accounts"), **params
        )
        return page.rows_with_totals()

    def list_loans(self, **params: object) -> DataFrame:
        return lists.list_loans(
            *self._read("loans", "customers"), **params
        ).rows_with_totals()

    def customer_profile(self, ids: Ids = None) -> DataFrame:
        return profiles.customer_profiles(
            *self._read("customers", "accounts", "transactions"), ids
        )

    def account_detail(self, ids: Ids = None) -> DataFrame:
        return details.account_detail(*self._read("accounts", "customers"), ids)

    def transaction_detail(self, ids: Ids = None) -> DataFrame:
        return details.transaction_detail(
            *self._read("transactions", "accounts", "customers"), ids
        )

    def loan_detail(self, ids: Ids = None) -> DataFrame:
        return details.loan_detail(*self._read("loans", "customers"), ids)

    def dashboard_summary(self) -> DataFrame:
        customers, accounts, loans = self._read("customers", "accounts", "loans")
        transactions = self.store.read_period(
            self.today, self.today + timedelta(days=1)
        )
        return dashboard.get_summary_counts(
            Bank(customers, accounts, transactions, loans), self.today
        )

    def transactions_by_day(self) -> DataFrame:
        transactions = self.store.read_period(
            self.today - timedelta(days=TRAILING_DAYS), None
        )
        return dashboard.transactions_by_day(transactions, self.today)

    def loan_status_distribution(self) -> DataFrame:
        return dashboard.loan_status_distribution(self.store.read("loans"))

    def _read(self, *tables: str) -> list[DataFrame]:
        return [self.store.read(table) for table in tables]


ENDPOINTS = [
    name for name, _ in inspect.getmembers(Portal, inspect.isfunction) if name[0] != "_"
]


def exercise_endpoints(portal: Portal, **list_params: dict[str, object]) -> DataFrame:
    """Query each list, its rows' details and the dashboard, returning one ``figure`` per item.

    ``list_params`` holds optional filters for the lists, keyed by endpoint name.
    """

    def select_metric(
        df: DataFrame, item_column: str, metric: Column | str, *extra_columns: Column
    ) -> DataFrame:
        metric = col(metric) if isinstance(metric, str) else metric
        return df.select(
            col(item_column).cast("string").alias("item"),
            metric.alias("figure"),
            *extra_columns
        )

    responses = {}
    for list_name, detail_name in _DETAIL_ENDPOINTS.items():
        page = materialize(
            getattr(portal, list_name)(**list_params.get(list_name, {})), list_name
        )
        responses[list_name] = select_metric(
            page, "id", "total", col("list_position").cast("int")
        )
        detail_rows = getattr(portal, detail_name)(page)
        if detail_name == "customer_profile":
            responses[detail_name] = select_metric(
                detail_rows, "customer.id", size("accounts")
            )
        else:
            responses[detail_name] = select_metric(detail_rows, "id", "customer_id")
    summary_counts = portal.dashboard_summary().unpivot([], None, "name", "count")
    daily_counts = portal.transactions_by_day()
    status_counts = portal.loan_status_distribution()
    responses["dashboard_summary"] = select_metric(summary_counts, "name", "count")
    responses["transactions_by_day"] = select_metric(
        daily_counts, "transaction_day", "transaction_count"
    )
    responses["loan_status_distribution"] = select_metric(
        status_counts, "status", "loan_count"
    )
    return union_with_label(responses, "endpoint").select(
        "endpoint", "item", "list_position", "figure"
    )
