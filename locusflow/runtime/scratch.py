"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss, allows column pruning in later
steps, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from locusflow.runtime.filesystem import TemporaryFolder
from locusflow.runtime.tuning import tuned

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, root)
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``.

    It is deleted when the enclosing ``short_lived_scratch`` block exits, or else at application exit.
    """
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def write_and_read(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    with tuned(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch table, compressed with zstd because these accumulate."""
    return write_and_read(df, new_scratch_path(df.sparkSession, prefix), "zstd")
