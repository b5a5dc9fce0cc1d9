"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from locusflow.queries import (
    cohort,
    effects,
    models,
    scans,
    small_variants,
    store,
    streams,
    structural,
    submissions,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scans,
    store,
    small_variants,
    effects,
    structural,
    submissions,
    cohort,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
