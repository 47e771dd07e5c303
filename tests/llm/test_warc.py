"""Tests for WARC I/O. Pages and archives are synthetic, and some are deliberately malformed."""

import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tallyhouse.llm import queries, warc
from tests.llm.corpus import (
    generate_text,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, to_multiset, get_executed_plan

WARC_LIKE_PAYLOAD = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4

EDGE_CASE_PAGES = [
    {"page_id": page_id, "url": url, "html": html}
    for page_id, url, html in [
        (9, "http://a/9", WARC_LIKE_PAYLOAD),
        (4, "http://a/4\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
        (4, "http://a/4\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
        (None, None, WARC_LIKE_PAYLOAD),
        (None, "", "only null ids " * 10),
        (None, " ", "only null ids " * 10),
        (10, "http://é/", "x" * 99),
        (11, "http://a/", "x" * 99),
        (11, "http://a/", "x" * 99),
        (12, "http://a/", "é" * 50),
        (-13, "http://a/", "é" * 50),
        (14, "http://a/", None),
        (15, "http://a/", ""),
        (16, "http://a/", "long " * 100_000),
    ]
]


@pytest.fixture
def odd_pages(tmp_path):
    return write_corpus(tmp_path / "pages", pages=EDGE_CASE_PAGES)


def read_gzip_members(directory):
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.mark.parametrize("data", ["small_dir", "odd_pages", "empty_corpus"])
def test_archive_round_trip_matches_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").to_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_table(queries.archived_pages(spark, data_dir), expected)


def test_payloads_are_deduplicated_and_restored_intact(spark, tmp_path):
    warc.write_deduplicated(
        with_conflicting_columns(create_df(spark, "pages", EDGE_CASE_PAGES)),
        f"{tmp_path}/out",
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).collect()
    restored = Counter((row.page_id, (row.original or row).payload) for row in records)
    assert restored == Counter(
        (p["page_id"], (p["html"] or "").encode()) for p in EDGE_CASE_PAGES
    )
    assert len({row.record_id for row in records}) == len(EDGE_CASE_PAGES)
    revisits = [row for row in records if row.record_type == "revisit"]
    assert len(revisits) == 5
    assert all(
        row.refers_to == row.original.record_id and not row.payload for row in revisits
    )
    assert (
        sum(
            WARC_LIKE_PAYLOAD.encode() in member
            for member in read_gzip_members(tmp_path / "out")
        )
        == 1
    )


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    body = "b" * (2**24 + 1)
    pages = [{"page_id": n, "url": f"http://a/{n}", "html": body} for n in (1, 2)]
    captured_at = datetime(2026, 1, 2, 12, tzinfo=UTC)
    warc.write_deduplicated(
        create_df(spark, "pages", pages), f"{tmp_path}/out", captured_at=captured_at
    )
    headers_by_type = {}
    for member in filter(None, read_gzip_members(tmp_path / "out")):
        raw_headers, content = member.split(b"\r\n\r\n", 1)
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (version, content[int(headers["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        headers_by_type[headers["WARC-Type"]] = headers
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a/1"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2026-01-02T12:00:00Z"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == "sha256:" + hashlib.sha256(body.encode()).hexdigest()
    )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


def test_payloads_are_shuffled_once_and_skewed_partitions_are_split(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    plans = []
    monkeypatch.setattr(
        warc, "write_records", lambda df, *_: plans.append(get_executed_plan(df))
    )
    pages_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS page_id", "string(id) AS url", "repeat(if(id < 40, id, -1), 100) AS html"
    )
    warc.write_deduplicated(pages_df, "unused")
    assert plans[0].count("SortMergeJoin(skew=true)") == 3
    assert re.search(r"ReusedExchange \[[^]]*payload#", plans[0])


def test_single_task_writes_multiple_files_within_size_limit(spark, tmp_path):
    pages = [
        {"page_id": n, "url": f"http://a/{n}", "html": generate_text(n)}
        for n in range(600)
    ]
    single_partition_df = create_df(spark, "pages", pages, parts=1)
    warc.write_deduplicated(single_partition_df, f"{tmp_path}/out", file_bytes=2**16)
    sizes = [path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz")]
    assert 2**15 < max(sizes) <= 2**16 < sum(sizes) / 3
    assert len(list(read_gzip_members(tmp_path / "out"))) == len(pages)
    stored_df = warc.read_archives(spark, f"{tmp_path}/out").select(
        "page_id", "payload"
    )
    assert to_multiset(stored_df) == Counter(
        (page["page_id"], page["html"].encode()) for page in pages
    )


def make_external_warc_record(record_type, record_id, digest, block=""):
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <id:{record_id}>\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    ).encode()


def test_resolves_revisits_across_external_archives(spark, tmp_path):
    response_bytes = make_external_warc_record(
        "response", 2, "sha1:A", "hello"
    ) + make_external_warc_record("response", 1, "sha1:A", "hello")
    (tmp_path / "old.warc").write_bytes(response_bytes)
    revisit_bytes = make_external_warc_record(
        "revisit", 3, "sha1:A"
    ) + make_external_warc_record("revisit", 4, "sha1:B")
    (tmp_path / "new.warc.gz").write_bytes(gzip.compress(revisit_bytes))
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    revisits_df = resolved_df.where(col("record_type") == "revisit")
    assert to_multiset(
        revisits_df.select("record_id", "original.record_id", "original.payload")
    ) == {
        ("<id:3>", "<id:1>", b"hello"): 1,
        ("<id:4>", None, None): 1,
    }


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("response", 1, "sha1:A", "hello")[:-6]
    )
    with pytest.raises(PythonException, match=r"cut\.warc is not a well-formed"):
        warc.read_archives(spark, str(tmp_path)).collect()
