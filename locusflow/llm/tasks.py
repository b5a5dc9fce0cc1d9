"""Helpers for running vectorised code over a corpus in size-bounded blocks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from locusflow.llm.arrays import run_start_mask
from locusflow.runtime.scratch import materialize

# Tasks need about 50 bytes of memory per byte of block data.
BLOCK_BYTES = 1 << 20

_ROW_BYTES = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Any]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in the operators."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_bytes`` of ``text``, without splitting any text."""
    pending, total_bytes = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        end_offsets = total_bytes + np.cumsum(sizes)
        boundaries = np.flatnonzero(
            run_start_mask(np.append(total_bytes, end_offsets) // block_bytes)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
        if boundaries[-1] < len(batch):
            # Copy the remaining rows so the source batch can be freed.
            pending.append(batch.take(np.arange(boundaries[-1], len(batch))))
        total_bytes += sizes.sum()
    if pending:
        yield pa.concat_batches(pending)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds an Arrow batch from columns given in DDL schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each block of ``df``."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            build_batch(func(block)) for block in iter_text_blocks(batches, block_bytes)
        ),
        schema,
    )


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns and no shuffle."""
    aliases = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    df = docs.toDF(*aliases)
    df = df.withColumn("text", df["text"].cast("string"))

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield block.filter(predicate(block["text"]))

    return df.mapInArrow(filter_batches, df.schema).toDF(*docs.columns)


class _PickleByValue:
    """Serialize a value and its class definition with cloudpickle. Unpickles as the value itself."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for each table written within this context.

    Otherwise shuffle files remain until garbage collection, so a job's peak disk usage would be
    the sum of all its steps rather than that of the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows
