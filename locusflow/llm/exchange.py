"""A compact shuffle for comparing per-word keys across an entire corpus.

One Spark row per word would be several times the size of the corpus. Instead, each task packs its
entries for a bucket into one compressed binary cell, where an entry's address (document ID and
position) takes about two bytes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from locusflow.llm.arrays import (
    assign_buckets,
    factorize,
    counts_to_offsets,
    run_start_mask,
    mix64,
)
from locusflow.llm.tasks import (
    Columns,
    make_batch_builder,
    map_blocks,
    materialize_to_scratch,
)
from locusflow.llm.words import to_utf8_bytes
from locusflow.runtime.frames import summarize

MAX_HOT_KEYS = 1 << 22
# Spark tracks every shuffle partition, so above this limit each task processes multiple buckets.
MAX_PARTITIONS = 1 << 17

_CELLS_SCHEMA = "destination bigint, n_entries bigint, cell binary"
_SAMPLES_PER_BUCKET = 256
_HOT_KEY_SAMPLE_THRESHOLD = 16


@dataclass(frozen=True)
class BucketPlan:
    """The bucket count for a corpus and its sorted hot keys (too frequent for a single bucket)."""

    n_buckets: int
    crowded: np.ndarray


Sampler = Callable[[np.ndarray, np.ndarray], np.ndarray]


def plan_buckets(
    docs: DataFrame,
    sample_keys: Callable[[pa.RecordBatch, Sampler], np.ndarray],
    bucket_size: int,
) -> BucketPlan:
    """Plan buckets of about ``bucket_size`` entries. This affects load balance, never results.

    ``sample_keys(block, is_sampled)`` returns a row of keys for each entry in the block where
    ``is_sampled(doc_id, position)`` is true. A key is hot if it would fill 1/16 of a bucket. The
    threshold is raised if more than ``MAX_HOT_KEYS`` keys (32 MB) reach it.
    """
    stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)

    def is_sampled(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return assign_buckets(mix64((doc_ids << 24) + positions + 1), stride) == 0

    def count_sampled_keys(block: pa.RecordBatch) -> Columns:
        keys = sample_keys(block, is_sampled)
        values, counts = np.unique(keys.view(np.int64), return_counts=True)
        return [*values.tolist(), None], np.append(counts, len(keys))

    # The null key holds the total number of sampled entries.
    key_counts = summarize(
        map_blocks(docs, count_sampled_keys, "key bigint, n bigint"),
        ["key"],
        n="sum(n)",
    )
    threshold = _HOT_KEY_SAMPLE_THRESHOLD
    while True:
        hot_keys = (
            key_counts.filter(f"n >= {threshold} OR key IS NULL")
            .limit(MAX_HOT_KEYS + 1)
            .toArrow()
        )
        if len(hot_keys) <= MAX_HOT_KEYS:
            break
        threshold *= 8
    n_entries = stride * sum(
        hot_keys.filter(hot_keys["key"].is_null())["n"].to_pylist()
    )
    return BucketPlan(
        max(math.ceil(n_entries / bucket_size), _get_shuffle_partitions(docs)),
        np.sort(hot_keys["key"].drop_null().to_numpy().view(np.uint64)),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_bucket(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Repartition by bucket, exceeding ``spark.sql.shuffle.partitions`` if the data requires it."""
    required_partitions = min(n_buckets, MAX_PARTITIONS)
    n_partitions = (
        [required_partitions]
        if required_partitions > _get_shuffle_partitions(df)
        else []
    )
    return df.repartition(*n_partitions, column)


class _BucketRouter:
    """Packs ``(bucket, doc_id, position, value)`` entries into cells and routes them by bucket.

    Each task writes to at most ``fan_out`` destinations, so cells stay large at any scale. With
    more buckets than that, entries are first routed to a bucket range, which later hops narrow.
    """

    def __init__(self, value_type: type, n_buckets: int, fan_out: int):
        self._entry = np.dtype(
            [
                ("bucket", "u4"),
                ("doc_id", "i8"),
                ("position", "i4"),
                ("value", value_type),
            ]
        )
        n_hops = max(1, math.ceil(math.log(n_buckets, fan_out)))
        branching_factor = math.ceil(n_buckets ** (1 / n_hops))
        self.widths = [branching_factor**hop for hop in reversed(range(n_hops))]

    def send(self, *columns: np.ndarray) -> Columns:
        entries = np.empty(len(columns[0]), self._entry)
        for name, column in zip(self._entry.names, columns, strict=True):
            entries[name] = column
        return self.pack(entries, self.widths[0])

    def pack(self, entries: np.ndarray, width: int) -> Columns:
        range_ids = (entries["bucket"] // width).astype(np.int64)
        order = np.sort(range_ids << 32 | np.arange(len(entries)))
        starts = np.flatnonzero(run_start_mask(order >> 32))
        counts = np.diff(starts, append=len(entries))
        raw = (
            entries.view(np.uint8)
            .reshape(-1, self._entry.itemsize)
            .take(order & 0xFFFFFFFF, 0)
        )
        # Transposing puts the high bytes of the addresses into long runs that compress well.
        cells = [
            pa.compress(raw[start : start + count].T.tobytes(), "zstd", asbytes=True)
            for start, count in zip(starts, counts)
        ]
        salt = TaskContext.get().partitionId() % width
        return (order[starts] >> 32) * width + salt, counts, cells

    def unpack(self, cells: pa.Table) -> np.ndarray:
        offsets = counts_to_offsets(cells["n_entries"].to_numpy())
        entry_size = self._entry.itemsize
        raw = np.empty((offsets[-1], entry_size), np.uint8)
        for start, end, cell in zip(offsets, offsets[1:], cells["cell"]):
            byte_planes = pa.decompress(
                cell.as_buffer(), (end - start) * entry_size, "zstd"
            )
            raw[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(entry_size, -1).T
            )
        return raw.view(self._entry).ravel()


def _shuffle_cells(
    cells: DataFrame,
    router: _BucketRouter,
    n_buckets: int,
    process_bucket: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    def shuffle_and_apply(
        cells: DataFrame, func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        build_batch = make_batch_builder(schema)

        def process_group(table: pa.Table) -> pa.Table:
            return pa.table(build_batch(func(router.unpack(table))))

        grouped = repartition_by_bucket(cells, "destination", n_buckets).groupBy(
            "destination"
        )
        return grouped.applyInArrow(process_group, schema)

    for width in router.widths[1:]:
        cells = shuffle_and_apply(
            cells,
            lambda entries, width=width: router.pack(entries, width),
            _CELLS_SCHEMA,
        )
    return shuffle_and_apply(cells, process_bucket, schema)


def mark_positions(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    compute_marks: Callable[[np.ndarray], np.ndarray],
    key_type: type,
    n_buckets: int,
    fan_out: int = 512,
) -> DataFrame:
    """Shuffle keys into buckets, compute a mark for each key, and regroup the marks by document.

    ``extract_entries(block)`` returns the bucket, doc_id, position and key arrays.
    ``compute_marks`` takes a bucket's sorted keys and returns a mark from 0 to 255 for each. The
    result is a materialized table of ``doc_id`` and ``marks`` (one byte per position). Trailing
    zeros and unmarked documents are omitted.
    """
    key_router = _BucketRouter(key_type, n_buckets, fan_out)
    mark_router = _BucketRouter(np.uint8, n_buckets, fan_out)

    def mark_bucket(entries: np.ndarray) -> Columns:
        keys = entries["value"].copy()
        order = np.argsort(keys)
        marks = np.empty(len(keys), np.uint8)
        marks[order] = compute_marks(keys[order])
        marked = np.flatnonzero(marks)
        doc_ids = entries["doc_id"][marked]
        positions = entries["position"][marked]
        return mark_router.send(
            assign_buckets(mix64(doc_ids), n_buckets), doc_ids, positions, marks[marked]
        )

    key_cells = map_blocks(
        docs, lambda block: key_router.send(*extract_entries(block)), _CELLS_SCHEMA
    )
    mark_cells = _shuffle_cells(
        key_cells, key_router, n_buckets, mark_bucket, _CELLS_SCHEMA
    )
    marks = _shuffle_cells(
        mark_cells,
        mark_router,
        n_buckets,
        _pack_marks_by_document,
        "doc_id bigint, marks binary",
    )
    return materialize_to_scratch(marks, "marks")


def _pack_marks_by_document(entries: np.ndarray) -> Columns:
    doc_ids, doc_indices = factorize(entries["doc_id"].copy())
    positions = entries["position"].astype(np.int64)
    lengths = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(lengths, doc_indices, positions + 1)
    offsets = counts_to_offsets(lengths)
    marks = np.zeros(offsets[-1], np.uint8)
    marks[offsets[doc_indices] + positions] = entries["value"]
    return doc_ids, [
        marks[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]


def unpack_marks(marks: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Concatenate per-document marks, zero-padded or truncated to the lengths in ``counts``."""
    padded = (
        doc_marks[:n].ljust(n, b"\0")
        for doc_marks, n in zip(to_utf8_bytes(marks).to_pylist(), counts.tolist())
    )
    return np.frombuffer(bytearray().join(padded), np.uint8)
