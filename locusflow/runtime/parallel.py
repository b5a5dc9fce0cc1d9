"""Parallelism helpers: size estimates, repartitioning of small inputs and concurrent Spark jobs."""

import math
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from locusflow.runtime.scratch import materialize

_SINGLE_TASK_BYTES = 4096
_INDEX_BROADCAST_BYTES = 64 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for a materialized table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame) -> Any:
    return df.sparkSession._jsparkSession.sessionState().conf()


def broadcast_threshold(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold of the DataFrame's session, in bytes."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, allowance: int = 1) -> bool:
    """Return whether a materialized table is within ``allowance`` times the broadcast threshold."""
    return estimate_size_bytes(df) <= allowance * broadcast_threshold(df)


def prepare_lookup_for_join(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back on a potentially skewed key.

    A small aggregate will be broadcast. A large one is materialized first, because Spark cannot
    split skewed partitions in a join that inherits its partitioning from an aggregation.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, "lookup")


def prepare_index_for_join(file_index: DataFrame) -> DataFrame:
    """Add a broadcast or merge hint for joining a materialized file index to the files' lines.

    Broadcasting avoids shuffling the line text, so the index may exceed Spark's usual threshold. Its
    size is computed from its values, because paths compress too well for file size to be reliable.
    """
    (n_bytes,) = file_index.selectExpr("sum(octet_length(string(struct(*))))").first()
    can_broadcast = (
        broadcast_threshold(file_index) >= 0
        and (n_bytes or 0) <= _INDEX_BROADCAST_BYTES
    )
    return file_index.hint("broadcast" if can_broadcast else "merge")


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks to use for a materialized table, capped at the number of cores.

    Task count and task size grow at the same rate, which avoids tiny partitions on a large cluster.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(cores, math.isqrt(estimate_size_bytes(df) // _SINGLE_TASK_BYTES + 1))


def has_split_per_core(df: DataFrame) -> bool:
    """Return whether a materialized table is large enough to yield an input split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) >= cores * _get_sql_conf(df).filesOpenCostInBytes()


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small materialized table by a unique key before expensive row-level work.

    Otherwise only one or two tasks would read it. A large table is returned unchanged.
    """
    if has_split_per_core(df) or (n_tasks := estimate_task_count(df)) == 1:
        return df
    return df.repartition(n_tasks, *key)


def coalesce_by_size(df: DataFrame, total_bytes: int) -> DataFrame:
    """Coalesce a file scan to a partition count suited to its total size.

    Spark's file open cost is several megabytes, so many small files would create many near-empty tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        4 * cores + total_bytes // _get_sql_conf(df).filesMaxPartitionBytes()
    )


def range_partition_and_sort(df: DataFrame, *order: str) -> DataFrame:
    """Globally sort a materialized table by range partitioning and sorting within partitions.

    Sampling the range boundaries costs an extra scan. A small table is still distributed across
    the cores, because the next step writes many files.
    """
    sort_keys = [expr(key) for key in order]
    n_tasks = [] if has_split_per_core(df) else [estimate_task_count(df)]
    return df.repartitionByRange(*n_tasks, *sort_keys).sortWithinPartitions(*sort_keys)


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]


def stage(build: Callable[[Any], Any]) -> cached_property:
    """Turn a method into a thread-safe cached property that is computed only once."""
    return _LockedCachedProperty(build)


class _LockedCachedProperty(cached_property):
    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
