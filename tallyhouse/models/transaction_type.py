"""Predict a transaction's type from its description and amount using naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract_all,
    upper,
    when,
)

from tallyhouse.schema import TYPES
from tallyhouse.sources.scratch import materialize

_TYPES = TYPES["transactions"]

# Feature hashing keeps the model size fixed however large the vocabulary grows.
_HASH_BUCKETS = 2**16


def _feature_tokens() -> Column:
    """Tokenise the description and append a token for the amount's log2 bucket."""
    text = coalesce(lower(upper("description")), lit(""))
    words = regexp_extract_all(text, lit(r"([\p{L}\p{N}]+)"))
    amount_token = concat_ws(":", lit("amount"), floor(log2("amount")))
    return array_append(words, amount_token)


def predict_types(transactions: DataFrame, held_out: Column) -> DataFrame:
    """Train on rows that have a valid type and are not ``held_out``, and predict all other rows.

    ``row_use`` is ``test`` where the true type is known, and ``repair`` where it is not.
    """
    types = array(*map(lit, _TYPES))
    label = nullif(array_position(types, col("transaction_type")), lit(0)) - 1
    split = when(label.isNull(), "repair").when(held_out, "test").otherwise("train")
    inputs = transactions.select("id", "transaction_type", "description", "amount")
    examples = materialize(inputs, "type-examples").withColumns(
        {"label": label, "row_use": split, "clues": _feature_tokens()}
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_HASH_BUCKETS
    )

    # NaiveBayes indexes only the classes seen in training. Adding one empty example per class
    # keeps its indices aligned with the labels and smooths the priors.
    placeholders = transactions.sparkSession.range(len(_TYPES), numPartitions=1)
    training = examples.where(col("row_use") == "train").select("label", "clues")
    model = NaiveBayes().fit(
        hashing_tf.transform(training.union(placeholders.select("id", array())))
    )

    predicted = get(types, col("prediction").cast("int")).alias("predicted_type")
    unseen = hashing_tf.transform(examples.where(col("row_use") != "train"))
    return model.transform(unseen).select(
        "id", "row_use", "transaction_type", predicted
    )
