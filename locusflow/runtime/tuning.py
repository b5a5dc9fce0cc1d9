"""Spark SQL settings applied during the library's reads and writes. They do not affect results."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_applied_setting_keys: dict[SparkSession, list[str]] = {}


def _get_tuned_settings(spark: SparkSession) -> dict[str, int]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # The JVM does not JIT-compile methods above this size, which stages over wide rows reach.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # By default, Spark runs one listing task per directory, up to 10,000.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
    }


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply tuned values for unset session settings until the last concurrent block exits."""
    with _lock:
        if not _active_scope_counts[spark]:
            settings = _get_tuned_settings(spark)
            _applied_setting_keys[spark] = [
                name for name in settings if spark.conf.get(name, None) is None
            ]
            for name in _applied_setting_keys[spark]:
                spark.conf.set(name, settings[name])
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for name in _applied_setting_keys.pop(spark):
                    spark.conf.unset(name)
