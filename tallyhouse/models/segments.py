"""Segment customers by balance and activity using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    lit,
    max_by,
    stddev_pop,
)

from tallyhouse.functions.basics import coalesce_zero, make_struct
from tallyhouse.models.features import signed_log
from tallyhouse.reports.activity import turnover_by_customer
from tallyhouse.reports.views import balances_by_customer
from tallyhouse.sources.scratch import materialize

_FEATURE_COLUMNS = ("total_balance", "transaction_count", "turnover")

Centroids = list[Sequence[float]]


def _standardise_features(metrics: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed features over all customers, omitting constant ones."""
    log_features = [signed_log(col(name)) for name in _FEATURE_COLUMNS]
    stats = metrics.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        coalesce_zero((feature - mean) / stddev)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    ]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its ``segment`` number."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col("point")[axis] - float(coord)) ** 2
            for axis, coord in enumerate(centroid)
        )

    candidates = (
        make_struct(distance=squared_distance(c), segment=n)
        for n, c in enumerate(centroids, start=1)
    )
    return array_min(array(*candidates))


def _reseed_centroids(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed missing or empty clusters from the farthest points, while distinct points remain."""
    while True:
        used_segments, max_distance, farthest_point = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .select("point", "nearest.*")
            .agg(collect_set("segment"), F.max("distance"), max_by("point", "distance"))
            .first()
        )
        centroids = [centroids[segment - 1] for segment in sorted(used_segments)]
        if len(centroids) == num_segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def customer_segments(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return each customer's balance, transaction count, turnover and 1-based ``segment``."""
    metrics = (
        customers.select(col("id").alias("customer_id"))
        .join(balances_by_customer(accounts), "customer_id", "left")
        .join(turnover_by_customer(accounts, transactions), "customer_id", "left")
        .select("customer_id", *_FEATURE_COLUMNS)
        .fillna(dict.fromkeys(_FEATURE_COLUMNS, 0))
    )
    metrics = materialize(metrics, "customer-figures")
    features = _standardise_features(metrics)
    if not features:
        return metrics.withColumn("segment", lit(1))

    points = metrics.withColumn("point", array(*features))
    model = KMeans(
        featuresCol="point", k=num_segments, maxIter=100, tol=0.001, seed=seed
    ).fit(points)
    centroids = _reseed_centroids(
        points, sorted(map(list, model.clusterCenters()), key=sum), num_segments
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "point"
    )
