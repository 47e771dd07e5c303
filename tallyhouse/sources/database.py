"""Read and write the stored tables in a relational database over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from tallyhouse.operators.filters import TimeBound, filter_time_range
from tallyhouse.schema import STORED_SCHEMAS, TABLES
from tallyhouse.session import is_local
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.tallyhouse.jdbc."


@dataclass(frozen=True)
class DatabaseStore:
    """A table store backed by the database at ``url``. Its JDBC driver must be on the classpath.

    Attributes:
        options: extra options for Spark's JDBC source, such as ``user`` and ``password``. Pass
            ``truncate=true`` to keep existing table definitions when overwriting.
        connections: maximum number of concurrent JDBC connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None
    ) -> "DatabaseStore":
        """Create a store from the session's ``spark.tallyhouse.jdbc.<option>`` settings.

        The options include ``url``, ``user``, ``password`` and ``connections``. Falls back to an
        ``in_process`` database if no URL is passed or configured.
        """
        options = {
            key.removeprefix(_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        url = url or configured_url
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections) if url else cls.in_process(spark)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "DatabaseStore":
        """Create an in-memory Derby database (bundled with Spark) for testing without a server."""
        if not is_local(spark):
            raise ValueError(
                "executors cannot see an in-process database; name one by its URL"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:bank{uuid.uuid4().hex};create=true")

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by ``id`` range."""
        min_id, max_id = self._ask(
            f'SELECT MIN("id") AS lo, MAX("id") AS hi FROM {table}'
        )
        df = self._reader().load(
            dbtable=table,
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
        )
        return df.to(STORED_SCHEMAS[table])

    def read_period(self, start: TimeBound, end: TimeBound) -> DataFrame:
        """Read transactions within optional inclusive time bounds, using predicate pushdown."""
        return filter_time_range(
            self.read("transactions"), "transaction_date", start, end
        )

    def overwrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables sequentially, parent tables first."""
        for table in sorted(tables, key=TABLES.index):
            self._send(table, tables[table], "overwrite")
            log.info("%s: overwrite wrote %d rows", table, self._settle(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table."""
        count_before, _ = self._counts(table)
        self._send(table, df, "append")
        log.info("%s: append wrote %d rows", table, self._settle(table) - count_before)

    def _send(self, table: str, df: DataFrame, mode: str) -> None:
        # Repartition to limit the number of connections without reducing upstream parallelism.
        writer = df.to(STORED_SCHEMAS[table]).repartition(self.connections, "id").write
        options = {
            "url": self.url,
            "dbtable": table,
            "batchsize": "10000",
            **self.options,
        }
        writer.format("jdbc").options(**options).mode(mode).save()

    def _settle(self, table: str) -> int:
        """Deduplicate a table if needed, verify that its ids are unique, and return its row count.

        Each task commits its rows in one transaction, so a failed task leaves no partial writes.
        But if an executor is lost just after the commit, the task is retried and writes its rows
        twice. In that rare case the table is rewritten without the duplicates.
        """
        row_count, id_count = self._counts(table)
        while row_count > id_count:
            deduplicated_df = materialize(self.read(table).distinct(), table)
            if deduplicated_df.count() > id_count:
                raise ValueError(f"{table} holds rows that share an id or have none")
            log.warning(
                "%s: removing %d rows that were written twice",
                table,
                row_count - id_count,
            )
            self._send(table, deduplicated_df, "overwrite")
            row_count, id_count = self._counts(table)
        return row_count

    def _counts(self, table: str) -> Row:
        return self._ask(
            f'SELECT COUNT(*) AS n, COUNT(DISTINCT "id") AS ids FROM {table}'
        )

    def _ask(self, query: str) -> Row:
        return self._reader().load(query=query).first()

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            # Disable pushdown for Derby: it stores strings as CLOBs, which it cannot compare.
            "pushDownPredicate": str(not self.url.startswith("jdbc:derby:")),
            **self.options,
        }
        return self.spark.read.format("jdbc").options(**options)
