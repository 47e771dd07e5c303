"""A Parquet streaming sink whose update cost scales with batch size rather than table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.sources.files import Location
from tallyhouse.sources.swap import run_name

BATCH_ID = "batch_id"

Combine = Callable[[DataFrame], DataFrame]


def keep_latest_batch_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return each key's row from its latest batch. Each row must hold the key's full state."""
    return first_per_key(df, [key], [desc(BATCH_ID)])


class BatchTable:
    """A merge-on-read table with one directory per micro-batch.

    Each directory is renamed into place only once complete, and a batch replayed after a restart
    is not written again. Writes are therefore exactly-once, and readers never see a partial batch.

    Args:
        combine: reduces rows to one per key. Reapplying it to its own output, with or without
            additional rows, must give the same result as reducing all the rows at once.
        snapshot_every: number of batches between compactions of all rows into a snapshot.
            Earlier directories are then no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Combine = lambda df: df,
        snapshot_every: int | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._combine = combine
        self._snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch idempotently and return its rows, read back from storage.

        Snapshots cover only earlier batches, so ``versions`` still includes the rows that this
        batch supersedes.
        """
        snapshot_dir = self._part("snapshot", batch_id - 1)
        snapshot_due = (
            self._snapshot_every
            and batch_id > 0
            and batch_id % self._snapshot_every == 0
        )
        if snapshot_due and not snapshot_dir.exists():
            self._add(self.read(), snapshot_dir, batch_id - 1)
        batch_dir = self._part("batch", batch_id)
        if batch_dir.exists():
            # A replayed batch must still be fully consumed for Spark to commit its streaming state.
            df.write.format("noop").mode("append").save()
        else:
            self._add(df, batch_dir, batch_id)
        return self._spark.read.schema(df.schema).parquet(batch_dir.uri)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._combine(self.versions()).drop(BATCH_ID)

    def versions(self) -> DataFrame:
        """Return the unmerged rows of the latest snapshot and all subsequent batches."""
        snapshot_id = max(self._numbers("snapshot"), default=-1)
        part_dirs = [
            self._part("batch", n) for n in self._numbers("batch") if n > snapshot_id
        ]
        if snapshot_id >= 0:
            part_dirs.append(self._part("snapshot", snapshot_id))
        if not part_dirs:
            raise FileNotFoundError(
                f"nothing has been delivered to {self._folder.uri} yet"
            )
        return self._spark.read.parquet(*(part_dir.uri for part_dir in part_dirs))

    def _part(self, prefix: str, batch_id: int) -> Location:
        return self._folder / f"{prefix}-{batch_id:010d}"

    def _numbers(self, prefix: str) -> list[int]:
        return [
            int(name.removeprefix(f"{prefix}-"))
            for name in self._folder.names(f"{prefix}-*")
        ]

    def _add(self, df: DataFrame, target_dir: Location, batch_id: int) -> None:
        staging_dir = self._folder / "_writing" / run_name()
        df.withColumn(BATCH_ID, lit(batch_id).cast("bigint")).write.parquet(
            staging_dir.uri
        )
        staging_dir.move_to(target_dir)
