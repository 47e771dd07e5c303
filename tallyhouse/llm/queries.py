"""Predefined corpus queries, each ``(spark, data_dir) -> DataFrame``, with production settings.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Each query runs one operator over a whole table and returns a row-level report of its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm import (
    mixing,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    url_filter,
    warc,
)
from tallyhouse.llm.columns import encode_utf8
from tallyhouse.llm.compression_classifier import CompressionClassifier
from tallyhouse.llm.text_statistics import with_statistics
from tallyhouse.llm.tokens import TokenEncoder, UncasedWordEncoder
from tallyhouse.llm.url_filter import ALLOW, BLOCK, ListedRule
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.operators.running import add_row_numbers
from tallyhouse.sources.scratch import materialize, new_scratch_path

WINDOW = 4096
SHARDS = 16
GOOD_SCORE = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIX_BUDGET = 1.5
MAX_REPEATS = 2
NEIGHBOURS = 20
QUERY_ID_STEP = 20

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# Weights at the start, middle and end of training. Over the full run they average 3, 1 and 2.
SCHEDULES = ([4.0, 3.0, 2.0], [0.5, 0.75, 2.0], [1.5, 2.25, 2.0])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder() -> TokenEncoder:
    """Load the tokenizer used for training from ``$TOKENIZER_DIR``."""
    return UncasedWordEncoder("word_bpe_49k.json", end_id=2)


def build_piece_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Report each packed piece's source span, sequence position and token id checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` to the sources round-robin, in code point order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    schedule_index = ((col("turn") - 1) % len(SCHEDULES)).cast("int")
    return sources.select(
        "source", lit(list(SCHEDULES))[schedule_index].alias("weights")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and list the pieces."""
    docs = read_table(spark, data_dir, "documents")
    return build_piece_report(packing.pack_documents(docs, load_word_encoder(), WINDOW))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and apply quality rules calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"), "text-statistics")
    thresholds = quality_rules.calibrate(
        doc_stats, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_quality_rules(doc_stats, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards balanced by row count, and report the assignments."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the compression classifier, holding out 20% of ids from training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored = CompressionClassifier.fit(docs, train_labels).score(docs)
    predicted = (col("score") >= GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using the listed rules, falling back to mined rules.

    A page whose path ends in the id of a labelled document is a training example. It is labelled
    as blocked if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    path_id = regexp_extract(
        url_filter.url_part("url", "path"), r"/([0-9]+)(?:/|\.\w+)?\z", 1
    )
    is_blocked = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("blocked")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_blocked)
    url_doc_ids = pages.select("url", path_id.try_cast("long").alias("shown")).dropna()
    mined_rules = url_filter.mine_rules(
        url_doc_ids.join(labels, skew_join_condition("shown", "doc_id"))
    )
    return url_filter.apply_url_rules(pages, LISTED_URL_RULES, mined_rules).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and its first position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs, assign_source_schedules(docs), MIX_BUDGET, MAX_REPEATS)
    training_order = mixing.build_training_order(plan.drop("text"), with_unused=True)
    sampled_words = col("size") * size("positions")
    return training_order.where(coalesce("epoch", lit(0)) == 0).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "position",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files in ``output_dir``, then read the records back."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_deduplicated(read_table(spark, data_dir, "pages"), output_dir)
    content = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    headers = warc.read_archives(spark, output_dir).select(
        "page_id",
        "record_id",
        "record_type",
        "payload_digest",
        content.alias("content"),
    )
    resolved = warc.resolve_revisits(materialize(headers, "archived-headers"))
    return resolved.withColumn(
        "content", coalesce("original.content", "content")
    ).select(
        "page_id",
        "content.*",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS revisits,
           first_value(page_id) OVER copies AS first_id
    FROM captures
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM ranked
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of high-confidence ones.

    A high-confidence span is reported as its full match, so an assignment starts at its key name.
    """
    all_kinds = [detector.kind for detector in secret_scan.DETECTORS]
    certain_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if detector.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        start = when(span["kind"].isin(*certain_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = array_position(lit(all_kinds), span["kind"])
        text = concat_ws(":", span["kind"], start, span["end"])
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product among all embeddings, for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = neighbours.filter_valid_vectors(embeddings, "vec_id", "embedding")
    queries = vectors.where(col("id") % QUERY_ID_STEP == 0)
    index = neighbours.TreeIndex.build(vectors)
    return index.search(queries, NEIGHBOURS, index.calibrate(queries, NEIGHBOURS))
