"""Helpers for manually annotated quality labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.columns import unnest_columns, nest_columns

_ID_HASH_BUCKETS = 2**21


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one row of ``labelled_id`` and ``good`` per labelled document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null in either
    are ignored. A document with multiple labels is good only if all of them are good.
    """
    valid_df = labels.select(col("doc_id").alias("labelled_id"), "quality").dropna()
    return valid_df.groupBy("labelled_id").agg((F.min("quality") == 1).alias("good"))


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a superset of the labelled documents without shuffling their text.

    Ids are hashed into a fixed number of buckets, which bounds the size of the broadcast.
    The false positive rate grows with the number of labels.
    """
    bucket = pmod(xxhash64(col("doc_id").cast("string")), lit(_ID_HASH_BUCKETS))
    buckets_df = labels.select(bucket.alias("slot")).distinct()
    return unnest_columns(
        nest_columns(docs, slot=bucket).join(broadcast(buckets_df), "slot", "left_semi")
    )
