"""Read and write WARC 1.1 files (ISO 28500) using Spark's built-in file sources."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.files import Location

CRLF = "\r\n"
FILE_BYTES = 2**26

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_BYTES_PER_BATCH = 2**22
_CHUNKS_PER_FILE = 32
_MAX_CONCURRENT_RENAMES = 16


def warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialise one WARC record to bytes, omitting headers with a null value."""
    fields = {**headers, "Content-Length": F.length(block)}
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header_bytes = concat_ws(CRLF, lit("WARC/1.1"), *lines).cast("binary")
    separator = lit((2 * CRLF).encode())
    return concat(header_bytes, separator, block, separator)


def _compress_into_chunks(records: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Yield chunks with a gzip member per record. Only one-member chunks exceed ``max_bytes``."""
    chunk = bytearray()
    for record in records:
        member = zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)
        if chunk and len(chunk) + len(member) > max_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += member
    if chunk:
        yield bytes(chunk)


def _strip_trailing_zero_byte(chunk: bytes) -> bytes:
    """Strip the trailing zero byte, which the writer restores as its line separator.

    Spark's text writer appends a separator to every value. A gzip member ends with the high byte
    of its length, which is zero below 16 MiB. After a larger record, an empty member supplies one.
    """
    if chunk[-1]:
        chunk += zlib.compress(b"", _GZIP_LEVEL, _GZIP_WBITS)
    return chunk[:-1]


def write_records(
    records: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write the ``record`` column to a new ``folder`` as ``.warc.gz`` files.

    Each record is a separate gzip member, as WARC readers expect. Regardless of partition size,
    files stay within ``file_bytes`` unless individual records exceed 1/32 of that limit.
    Spark commits the files, so failed and retried tasks leave no partial output.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uncompressed = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        for chunk in _compress_into_chunks(
            uncompressed, file_bytes // _CHUNKS_PER_FILE
        ):
            yield pa.record_batch({"chunk": [_strip_trailing_zero_byte(chunk)]})

    chunks = records.select("record").mapInArrow(compress, "chunk binary")
    writer = chunks.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", _CHUNKS_PER_FILE).text(
        folder, "none", lineSep="\0"
    )
    output_dir = Location(records.sparkSession, folder)

    def rename(name: str) -> None:
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, output_dir.names("part-*.txt")))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip(CRLF):
        if line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = _read_headers(stream)
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition((2 * CRLF).encode())[2] if is_http else block


def _parse_archive(archive_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    try:
        for headers, payload in _parse(content):
            rows.append(
                {"archive": archive_path, "headers": headers, "payload": payload}
            )
            batch_bytes += len(payload) + sum(map(len, headers.values()))
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{archive_path} is not a well-formed WARC file: {error!r}"
        ) from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    Returns ``archive``, ``headers`` (keyed by lowercase name) and ``payload`` (the content block
    without any HTTP headers). A task holds one file at a time in memory, still compressed, so each
    file must be under 2 GB. A corrupt file fails the job with an error that names the file.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"], batch["content"], strict=True
            ):
                yield from _parse_archive(archive_path.as_py(), content.as_py())

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_RECORD_SCHEMA)
    )
