"""Predefined queries over a landing folder.

Each query is a function ``(spark, data_dir, ...)`` that reads the tables it needs, cleans them and
returns a DataFrame. Queries that also write output take a ``target``, which defaults to a new
folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    cleansing,
    csv_files,
    models,
    portal,
    quality,
    reports,
    samples,
    saved_views,
)

_MODULES = (
    cleansing,
    csv_files,
    quality,
    portal,
    saved_views,
    reports,
    models,
    samples,
)


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
