"""Loan amortisation schedules and payoff projections, exact to the cent.

Interest is rounded every month, so balances have no closed-form solution. They are computed
month by month in integer cents, using Spark's higher-order array functions.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    concat,
    date_add,
    element_at,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.basics import make_struct, integer_divide
from tallyhouse.functions.loans import DAYS_PER_INSTALMENT, instalment_count
from tallyhouse.functions.money import from_cents, to_hundredths
from tallyhouse.schema import INTEREST_RATE_RANGE, MONEY_TOTAL
from tallyhouse.session import get_shuffle_partitions

# Monthly interest in cents = balance in cents * annual rate in basis points / _RATE_SCALE.
_RATE_SCALE = 12 * 100 * 100
_HALF_CENT = _RATE_SCALE // 2

# Appending to an array copies it, so build schedules in chunks. Some loans run to the year 9999.
_MONTHS_PER_CHUNK = 60

# Wide enough for a final payment of the full principal plus one month's interest.
_PAYMENT_TYPE = DecimalType(16, 2)

Step = Callable[[Column], Column]


def _prepare_active_loans(loans: DataFrame, debt_col: str) -> DataFrame:
    """Select valid active loans, with ``debt`` and ``emi`` in cents and ``rate`` in bps."""
    is_eligible = (
        (col("status") == "active")
        & (col(debt_col) > 0)
        & col("interest_rate").between(*INTEREST_RATE_RANGE)
        & (col("emi_amount") > 0)
    )
    return loans.where(is_eligible).select(
        col("id").alias("loan_id"),
        to_hundredths(col(debt_col)).alias("debt"),
        to_hundredths(col("emi_amount")).alias("emi"),
        to_hundredths(col("interest_rate")).alias("rate"),
        instalment_count(col("loan_duration_days")).alias("months"),
        "start_date",
        "end_date",
    )


def _monthly_interest(balance: Column) -> Column:
    return integer_divide(balance * col("rate") + _HALF_CENT, _RATE_SCALE)


def _balance_after_payment(balance: Column) -> Column:
    """Return next month's balance. Payments always cover interest, so it never increases."""
    principal_paid = greatest(col("emi") - _monthly_interest(balance), lit(0))
    return greatest(balance - principal_paid, lit(0))


def _iterate(initial: Column, step: Step, num_steps: Column) -> Column:
    """Apply ``step`` repeatedly, ``num_steps`` times, starting from ``initial``."""
    return aggregate(array_repeat(lit(0), num_steps), initial, lambda acc, _: step(acc))


def _iterate_to_array(initial: Column, step: Step, length: Column) -> Column:
    """Build the array ``[initial, step(initial), ...]`` with ``length`` elements."""

    def append_next(values: Column) -> Column:
        return concat(values, array(step(element_at(values, -1))))

    return _iterate(array(initial), append_next, length.cast("int") - 1)


def amortisation_schedule(loans: DataFrame) -> DataFrame:
    """Return one row per active loan instalment. The final payment absorbs rounding differences."""
    months = col("months")
    instalment_number = col("instalment_number")
    balance = col("balance")
    chunk_opening_balances = _iterate_to_array(
        col("debt"),
        lambda opening: _iterate(
            opening, _balance_after_payment, lit(_MONTHS_PER_CHUNK)
        ),
        ceil(months / _MONTHS_PER_CHUNK),
    )
    chunk_offset = col("stretch") * _MONTHS_PER_CHUNK
    balances = _iterate_to_array(
        col("opening"),
        _balance_after_payment,
        least(months - chunk_offset, lit(_MONTHS_PER_CHUNK)),
    )
    interest = _monthly_interest(balance)
    closing_balance = when(
        instalment_number < months, _balance_after_payment(balance)
    ).otherwise(0)
    return (
        _prepare_active_loans(loans, "principal_amount")
        .select("*", posexplode(chunk_opening_balances).alias("stretch", "opening"))
        # Repartition by chunk to balance the work. Spark would otherwise size tasks by bytes.
        .repartition(get_shuffle_partitions(loans.sparkSession), "loan_id", "stretch")
        .select("*", posexplode(balances).alias("month", "balance"))
        .withColumn("instalment_number", chunk_offset + col("month") + 1)
        .select(
            "loan_id",
            instalment_number,
            date_add("start_date", instalment_number * DAYS_PER_INSTALMENT).alias(
                "due_date"
            ),
            from_cents(balance - closing_balance + interest, _PAYMENT_TYPE).alias(
                "payment"
            ),
            from_cents(interest).alias("interest"),
            from_cents(balance - closing_balance).alias("principal_paid"),
            from_cents(closing_balance).alias("closing_balance"),
        )
    )


def _max_payment_count() -> Column:
    """Return an upper bound on the number of payments for a loan that can be paid off.

    Rounding adds at most half a cent per month, so the balance falls at least as fast as that of
    an unrounded annuity whose instalment is half a cent lower.
    """
    instalment = col("emi").cast("decimal(20,0)") * _RATE_SCALE - _HALF_CENT
    first_principal_payment = instalment - col("debt") * col("rate")
    growth_factor = instalment.cast("double") / first_principal_payment
    return ceil(log(growth_factor) / log1p(col("rate") / _RATE_SCALE)).cast("int") + 1


def payoff_projection(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Project each active loan's payoff date and remaining interest from its outstanding balance.

    ``pays_off`` is false when the instalment does not exceed the monthly interest.
    """

    def apply_payment(state: Column) -> Column:
        balance = state["balance"]
        return make_struct(
            balance=_balance_after_payment(balance),
            payments=state["payments"] + (balance > 0).cast("int"),
            interest=(state["interest"] + _monthly_interest(balance)).cast(
                "decimal(25,0)"
            ),
        )

    initial_state = make_struct(
        balance=col("debt"), payments=0, interest=lit(0).cast("decimal(25,0)")
    )
    is_amortising = _monthly_interest(col("debt")) < col("emi")
    final_state = col("end")
    payoff_date = date_add(
        lit(as_of_date), final_state["payments"] * DAYS_PER_INSTALMENT
    )
    return (
        _prepare_active_loans(loans, "outstanding_amount")
        .withColumn(
            "end",
            when(
                is_amortising,
                _iterate(initial_state, apply_payment, _max_payment_count()),
            ),
        )
        .select(
            "loan_id",
            final_state.isNotNull().alias("pays_off"),
            final_state["payments"].alias("payments_left"),
            from_cents(final_state["interest"], MONEY_TOTAL).alias("interest_left"),
            payoff_date.alias("payoff_date"),
            (final_state.isNull() | (payoff_date > col("end_date"))).alias(
                "beyond_term"
            ),
        )
    )
