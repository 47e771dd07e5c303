"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last preserve the input columns, including any extra ones, and empty input produces empty
output. ``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, regexp_extract, size, when

from tallyhouse.llm import mixing, packing, quality_rules, queries, secret_scan, simhash
from tallyhouse.llm.columns import (
    unnest_columns,
    nest_columns,
    nest_except_text,
    unnest_with_text,
)
from tallyhouse.llm.labels import prefilter_labelled
from tallyhouse.llm.text_statistics import with_statistics
from tallyhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Calibrate the quality rules on the labelled documents and drop rows that fail them.

    Null and empty texts are dropped as too short. Rows are evaluated independently of their ids.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    thresholds = quality_rules.calibrate(
        with_statistics(prefilter_labelled(docs, labels)), labels
    )
    stats_df = with_statistics(nest_columns(docs, lang=col("lang"), text=col("text")))
    return unnest_columns(
        quality_rules.apply_quality_rules(stats_df, thresholds).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near-duplicates.

    Exact duplicate rows are also removed, and all texts without words form one group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the modified texts.

    No rows are dropped. Rows with no detected secrets are unchanged, including their nulls.
    """
    scanned_df = secret_scan.find_secrets(nest_except_text(docs))
    redacted_df = scanned_df.withColumn(
        "text", secret_scan.redact_spans(col("text"), col("spans"))
    )
    length = when(size("spans") > 0, F.length("text")).otherwise(col("row.n_chars"))
    return unnest_with_text(
        redacted_df.withColumn("row", col("row").withField("n_chars", length))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target size and return the rows in training order.

    A document sampled twice produces two rows. Null is treated as its own source, and texts
    without words are dropped.
    """
    schedules = queries.assign_source_schedules(docs)
    return mixing.mix(docs, schedules, queries.MIX_BUDGET, queries.MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, and return the pieces with their token ``ids``.

    The mixed data is stored in part files numbered in training order. The file number becomes a
    piece's ``section``, so ordering by section and then by sequence follows the curriculum.
    """
    file_number = regexp_extract(input_file_name(), r"/part-([0-9]+)[^/]*\z", 1)
    pieces_df = packing.pack_documents(
        docs,
        queries.load_word_encoder(),
        queries.WINDOW,
        section=file_number.try_cast("long"),
    )
    return queries.build_piece_report(pieces_df, "section", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
