"""Predict loan defaults with logistic regression on loan terms and borrower features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from tallyhouse.models.features import indicator, signed_log
from tallyhouse.operators.joins import skew_join_condition, with_parent
from tallyhouse.schema import INTEREST_RATE_RANGE, STATUSES, TYPES
from tallyhouse.sources.scratch import materialize

_REGULARISATION = 0.01


def _impute_with_indicator(value: Column) -> list[Column]:
    """Impute nulls with zero and add an indicator so the model can learn from missing values."""
    return [coalesce(value.cast("double"), lit(0.0)), indicator(value.isNull())]


def _feature_vector() -> Column:
    rate = col("interest_rate")
    balance = col("balance")
    features = [
        *(indicator(col("loan_type") == loan_type) for loan_type in TYPES["loans"]),
        *_impute_with_indicator(when(rate.between(*INTEREST_RATE_RANGE), rate)),
        *_impute_with_indicator(log("principal_amount")),
        *_impute_with_indicator(log("loan_duration_days")),
        *(
            indicator(col("borrower_status") == status)
            for status in STATUSES["customers"]
        ),
        indicator(col("verified")),
        *_impute_with_indicator(signed_log(when(balance > 0, balance))),
        indicator(col("lowest_balance") < 0),
    ]
    return array_to_vector(array(*features))


def _build_labelled_examples(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Join loans with a known outcome to their borrowers' attributes and balances."""
    balances = accounts.groupBy(col("customer_id").alias("owner")).agg(
        avg("balance").alias("balance"), F.min("balance").alias("lowest_balance")
    )
    labelled = loans.where(col("status").isin(*STATUSES["loans"]))
    borrower_columns = {"borrower_status": "status", "verified": "kyc_verified"}
    enriched = with_parent(
        labelled, "customer_id", customers, "left", **borrower_columns
    )
    return enriched.join(
        balances.dropna(subset="owner"),
        skew_join_condition("customer_id", "owner"),
        "left",
    )


def score_defaults(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame, held_out: Column
) -> DataFrame:
    """Train on the loans that are not ``held_out`` and predict default probability for the rest.

    The outstanding amount is excluded from the features to avoid target leakage.
    """
    examples = _build_labelled_examples(customers, accounts, loans).select(
        col("id").alias("loan_id"),
        (col("status") == "defaulted").alias("defaulted"),
        held_out.alias("held_out"),
        _feature_vector().alias("features"),
    )
    examples = materialize(examples, "loan-examples")
    training = examples.where(~col("held_out")).withColumn(
        "label", indicator(col("defaulted"))
    )
    scored = examples.where("held_out")

    training_count, default_count = training.agg(
        count("*"), count_if("defaulted")
    ).first()
    if 0 < default_count < training_count:
        scored = (
            LogisticRegression(regParam=_REGULARISATION).fit(training).transform(scored)
        )
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes to train, so fall back to the smoothed base rate.
        probability = lit((default_count + 1) / (training_count + 2))
    return scored.select(
        "loan_id", "defaulted", probability.alias("default_probability")
    )
