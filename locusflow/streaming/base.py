"""Streaming sources and the base class for streaming jobs."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from locusflow.operators.keyed import filter_by_keys
from locusflow.runtime.parallel import estimate_size_bytes
from locusflow.runtime.scratch import new_scratch_path, short_lived_scratch
from locusflow.sinks.tables import UpsertTable
from locusflow.sources.inputs import Inputs
from locusflow.sources.schemas import INPUT_SCHEMAS

_REPLAY_FILE_BYTES = 64 * 2**20
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream from the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(inputs: Inputs, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored input table as a stream, to backfill a streaming job.

    Rows arrive in no particular order, and a file's lines are spread over all batches.
    """
    df = inputs[table]
    files_per_batch = max(
        inputs.spark.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(df) / n_batches / _REPLAY_FILE_BYTES),
    )
    folder = new_scratch_path(inputs.spark, "replay")
    df.repartition(n_batches * files_per_batch, *df.columns[:2]).write.parquet(folder)
    return read_stream(inputs.spark, table, folder, files_per_batch)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark may then replay the last
    micro-batch, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Its scratch tables are deleted afterwards."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._process_and_tidy)
        if trigger:
            writer = writer.trigger(**trigger)
        with _use_rocksdb_state_store(stream.sparkSession):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=self._checkpoint
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            self.process(batch, batch_id)


def read_rows_for_batch_keys(
    table: UpsertTable, batch: DataFrame, key: str
) -> DataFrame:
    """Read the rows whose ``key`` appears in ``batch`` from a table clustered by that key."""
    return table.read(lambda df: filter_by_keys(df, batch, key))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured."""
    with _start_lock:
        unset_keys = [
            name for name in _ROCKSDB_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _ROCKSDB_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
