"""Working space that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import Location, TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temp folder in local mode only."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _get_local_temp_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs that were given no output path."""
    return f"{get_shared_folder(spark)}/{_make_unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic columns, gives the optimizer accurate
    sizes and allows column pruning. The files are deleted when the application or the enclosing
    ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    folder = Location(spark, get_shared_folder(spark)).new_temporary_folder(
        _make_unique_name(prefix)
    )
    _scoped_temp_folders.get([]).append(folder)
    df.write.mode("append").parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the temporary folders that ``materialize`` created within this context.

    Use it for work that ends in a write, so long-running applications do not accumulate temp data.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
