"""Streaming ingestion of files from an input directory."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.sources.csv_extracts import parse_files
from tallyhouse.sources.landing import LANDING_SCHEMAS
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.streaming.batch_table import BatchTable

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000

# By default Spark ignores files over a week older than the newest, which could skip a backfill.
_UNLIMITED_FILE_AGE = "36500d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _load_file_stream(
    reader: DataStreamReader, inbox: str, files_per_batch: int
) -> DataFrame:
    return reader.load(
        inbox,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_deliveries(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the landing schema for ``table``."""
    reader = spark.readStream.format("parquet").schema(LANDING_SCHEMAS[table])
    return _load_file_stream(reader, inbox, files_per_batch)


@dataclass(frozen=True)
class CsvIngestStream:
    """Parses incoming CSV files for a downstream job, using the same parser as the full load.

    Malformed records do not block the stream. They are logged and quarantined with their raw text
    in ``<folder>/unreadable``. A file missing a required column fails the stream until it is fixed.
    """

    spark: SparkSession
    inbox: str
    table: str
    folder: str

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the ingestion query with the given Spark trigger options."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        writer = (
            _load_file_stream(reader, self.inbox, FILES_PER_BATCH)
            .select("path")
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._parse)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def arrivals(self) -> DataFrame:
        """Return the parsed rows as a streaming DataFrame."""
        return read_deliveries(self.spark, f"{self.folder}/rows/batch-*", self.table)

    @scratch_scope()
    def _parse(self, files_df: DataFrame, batch_id: int) -> None:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in files_df.collect()
        ]
        if not paths:
            return
        entity = self.table.removeprefix("raw_")
        parsed = parse_files(
            self.spark, {entity: paths}, {entity: LANDING_SCHEMAS[self.table]}
        )
        if malformed_count := parsed.unreadable.count():
            BatchTable(self.spark, f"{self.folder}/unreadable").write(
                parsed.unreadable, batch_id
            )
            log.warning(
                "set %d unreadable records aside in %s/unreadable",
                malformed_count,
                self.folder,
            )
        BatchTable(self.spark, f"{self.folder}/rows").write(
            parsed.tables[entity], batch_id
        )
