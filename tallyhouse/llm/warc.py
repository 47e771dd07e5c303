"""Deduplicated web archives that store each payload once and write duplicates as revisit records.

Only headers are shuffled by payload digest to find duplicates, and revisit records are written
from those headers alone. Payloads avoid a shuffle if the duplicate digests are few enough to
broadcast, and are otherwise shuffled once. On read, revisit records are joined back to the
responses that hold their payloads.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.llm.columns import unnest_columns, nest_columns, encode_utf8
from tallyhouse.llm.warc_files import (
    CRLF,
    FILE_BYTES,
    read_records,
    warc_record,
    write_records,
)
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for revisits detected by payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = CRLF.join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _generate_record_id(salt: str) -> Column:
    """Generate a record id that is unique per row and ``salt``."""
    digest = md5(concat_ws(" ", lit(salt), monotonically_increasing_id(), "digest"))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return concat(lit("<urn:uuid:"), uuid, lit(">"))


def _serialise_record(date: str) -> Column:
    """Serialise a row as a revisit if the ``original`` struct is set, otherwise as a response."""
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "payload_bytes").cast("binary")
    headers = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        "WARC-Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return warc_record(headers, concat(http_header, coalesce("payload", lit(b""))))


def write_deduplicated(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as one WARC record in a new ``folder``.

    Among pages with the same payload of at least ``min_bytes``, the one with the lowest id becomes
    the response and the rest become revisits. Null ids sort last, and duplicate rows produce only
    one response. A null ``html`` becomes an empty payload, and a null or empty URL ``about:blank``.
    Other columns are ignored. Empty input produces a folder with no records.

    Args:
        min_bytes: smaller payloads are always stored, since a revisit would save no space.
        captured_at: the timestamp of the records. Defaults to the current time.
        file_bytes: the size at which a task starts a new file. Readers load one file at a time.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        "page_id",
        _target_uri(col("url")).alias("url"),
        sha2(encode_utf8("html"), 256).alias("digest"),
        length(encode_utf8("html")).alias("payload_bytes"),
        encode_utf8("html").alias("payload"),
    )
    headers = captures.where(col("payload_bytes") >= min_bytes).drop("payload")
    headers = headers.withColumn(
        "record_id", _generate_record_id(f"{folder} {date} shared")
    )
    headers = materialize(headers, "warc-headers")
    capture_key = struct("page_id", "url", "record_id")
    first_capture = F.min(make_struct(no_id=isnull("page_id"), capture=capture_key))[
        "capture"
    ]
    duplicates = headers.groupBy("digest").agg(
        first_capture.alias("original"), count("*").alias("copies")
    )
    duplicates = duplicates.where(col("copies") > 1).select(
        col("digest").alias("repeated"), "original"
    )
    duplicates = materialize(duplicates, "warc-originals")
    join_condition = skew_join_condition("digest", "repeated")

    unique = captures.join(duplicates, join_condition, "left_anti")
    unique = unique.withColumn(
        "record_id", _generate_record_id(f"{folder} {date} unique")
    )
    order_by = [asc_nulls_last("page_id"), "url"]
    originals = first_per_key(
        captures.join(duplicates, join_condition), ["digest"], order_by
    )
    originals = originals.select(*captures.columns, "original.record_id")
    duplicate_headers = headers.join(duplicates, join_condition)
    revisits = duplicate_headers.where(col("record_id") != col("original.record_id"))
    records = union_all([unique, originals, revisits])
    write_records(
        records.select(_serialise_record(date).alias("record")), folder, file_bytes
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path``, with their main headers and ``payload`` as columns."""
    headers = col("headers")
    return read_records(spark, path).select(
        "archive",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-date"].alias("date"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-payload-digest"].alias("payload_digest"),
        headers["warc-refers-to"].alias("refers_to"),
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``: for each revisit, the response row with the same ``payload_digest``.

    It is null for other record types and for revisits whose response is not in ``records``. If
    several responses match, the one with the lowest ``record_id`` is used. Drop the payloads
    first unless you need them, so that only headers are shuffled.
    """
    nested = nest_columns(
        records, kind=col("record_type"), digest=col("payload_digest")
    )
    responses = nested.where((col("kind") == RESPONSE) & col("digest").isNotNull())
    originals = first_per_key(responses, ["digest"], ["row.record_id"]).select(
        col("digest").alias("stored"), col("row").alias("original")
    )
    is_revisit = col("kind").eqNullSafe(REVISIT)
    resolved = nested.where(is_revisit).join(
        originals, skew_join_condition("digest", "stored"), "left"
    )
    return unnest_columns(union_all([resolved, nested.where(~is_revisit)]), "original")
