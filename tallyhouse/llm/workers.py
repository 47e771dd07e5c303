"""Model broadcasting and Arrow batch sizing for the executors' Python workers."""

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even if its class cannot be imported."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size. A Python worker loads it once for all of its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default suits short rows. With documents, the JVM and Python buffers grow to hundreds
    of megabytes off-heap and never shrink.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4000k")
