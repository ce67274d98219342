"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

``playtally.sources.dataset`` defines the tables in a data directory. Queries write any output to a
new directory under ``spark.checkpoint.dir``; the data directory is never modified.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import (
    ingest,
    lake,
    layers,
    learning,
    listeners,
    reports,
    songs,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            ingest,
            trends,
            lake,
            reports,
            listeners,
            songs,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
