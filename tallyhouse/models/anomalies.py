"""Transaction anomaly scoring against per-account baselines.

An account's baseline is the mean and variance of its log amounts, plus its distribution over
time-of-day buckets and currencies. Baselines are smoothed towards bank-wide priors to avoid
overfitting accounts with few transactions. Scoring is leave-one-out, so an outlier cannot mask
itself by shifting its account's baseline. Scores are additive and measure surprisal in nats.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    when,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.operators.joins import skew_join_condition, with_parent
from tallyhouse.sources.scratch import materialize

_DAY_PARTS = [f"part{n}" for n in range(6)]

# Weight of the bank-wide prior, as an equivalent number of the account's own transactions.
_PRIOR_WEIGHT = 5.0

# Prior probability that a transaction's currency differs from its account's.
_FOREIGN_CURRENCY_PRIOR = 0.02

# Variance floor, so that a one-cent change is not flagged on an account with constant amounts.
_MIN_VARIANCE = 0.01

# Minimum score for reporting a reason, equal to an amount two standard deviations from the mean.
_ANOMALY_THRESHOLD = 2.0


def _compute_baselines(
    features: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, Row]:
    """Compute sufficient statistics per account and currency, and for the bank as a whole."""
    log_amount = col("size")
    aggregates = {
        "rows": F.count("*"),
        "sizes": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
        **{name: count_if(col("part") == n) for n, name in enumerate(_DAY_PARTS)},
    }
    stats = features.groupBy("account_id", "currency").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    stats = materialize(stats, "habits")
    totals = [F.sum(name).alias(name) for name in aggregates]
    by_account = stats.groupBy(col("account_id").alias("owner")).agg(*totals)
    by_account = with_parent(
        by_account, "owner", accounts, "left", own_currency="currency"
    )
    baselines = (
        stats.select("account_id", "currency", col("rows").alias("in_currency"))
        .join(by_account, skew_join_condition("account_id", "owner"))
        .withColumnRenamed("currency", "paid_in")
        .drop("account_id")
    )
    return baselines, stats.agg(*totals).fillna(0).first()


def _smoothed_mean(total: Column, count: Column, prior: Column | float) -> Column:
    return (total + lit(prior) * _PRIOR_WEIGHT) / (count + _PRIOR_WEIGHT)


def _amount_score(bank_stats: Row) -> Column:
    log_amount = col("size")
    other_count = col("rows") - 1
    mean = _smoothed_mean(
        col("sizes") - log_amount,
        other_count,
        bank_stats.sizes / max(bank_stats.rows, 1),
    )
    mean_square = _smoothed_mean(
        col("squares") - log_amount * log_amount,
        other_count,
        bank_stats.squares / max(bank_stats.rows, 1),
    )
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    return (log_amount - mean) ** 2 / (2 * variance)


def _time_score(bank_stats: Row) -> Column:
    """Score the time-of-day bucket; zero if the account uses it at least as often as average."""
    smoothed_total = sum(bank_stats[name] + 1 for name in _DAY_PARTS)
    prior = get(
        lit([(bank_stats[name] + 1) / smoothed_total for name in _DAY_PARTS]), "part"
    )
    bucket_count = get(array(*_DAY_PARTS), "part")
    share = _smoothed_mean(bucket_count - 1, sum(map(col, _DAY_PARTS)) - 1, prior)
    return greatest(lit(0.0), -log(share * len(_DAY_PARTS)))


def _currency_score() -> Column:
    prior = when(
        col("currency") != col("own_currency"), _FOREIGN_CURRENCY_PRIOR
    ).otherwise(1.0)
    return log(1 / _smoothed_mean(col("in_currency") - 1, col("rows") - 1, prior))


def anomaly_scores(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score every cleaned transaction and report its top component if it reaches the threshold."""
    features = transactions.select(
        "id", "account_id", "amount", "currency", "transaction_date"
    )
    features = materialize(features, "postings").withColumns(
        {
            "size": log("amount"),
            "part": floor(hour("transaction_date") * len(_DAY_PARTS) / 24).cast("int"),
        }
    )
    baselines, bank_stats = _compute_baselines(features, accounts)
    join_conditions = [
        skew_join_condition("account_id", "owner"),
        skew_join_condition("currency", "paid_in"),
    ]
    scores = {
        "amount": _amount_score(bank_stats),
        "time": _time_score(bank_stats),
        "currency": _currency_score(),
    }
    scored = features.join(baselines, join_conditions, "left").select(
        *features.drop("size", "part").columns,
        *(F.round(score, 6).alias(f"{name}_score") for name, score in scores.items()),
    )
    components = {name: col(f"{name}_score") for name in scores}
    largest = greatest(
        *(make_struct(score=score, reason=name) for name, score in components.items())
    )
    reason = when(largest["score"] >= _ANOMALY_THRESHOLD, largest["reason"])
    return scored.withColumns(
        {"anomaly_score": F.round(sum(components.values()), 6), "main_reason": reason}
    )
