"""Benchmark decontamination of training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, searches the index for all
benchmark windows and merges the matches into spans. The corpus is never shuffled.

Words are delimited by non-alphanumeric ASCII characters, with A-Z converted to lower case. They are
compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from locusflow.llm import arrays
from locusflow.llm.fm_index import FmIndex
from locusflow.llm.tasks import (
    Columns,
    filter_by_text,
    map_blocks,
    materialize_to_scratch,
    broadcast_value,
    select_id_and_text,
)
from locusflow.llm.words import ALPHANUMERIC_LOWER, Words

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = f"doc_id bigint, text string, n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
_SEPARATOR, _FIRST_WORD = 1, 2
_WINDOWS_PER_SEARCH = 1 << 17


@dataclass(frozen=True)
class SearchOptions:
    """Options for the benchmark search. Only ``window`` affects results.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Each index
    covers about ``shard_bytes`` of documents; larger shards are more efficient for large benchmarks.
    About ``pass_bytes`` of the benchmark are broadcast at a time, so larger ones take several passes.
    """

    window: int = 10
    shard_bytes: int = 2 << 20
    pass_bytes: int = 16 << 20


class _BenchmarkWindows:
    """Sliding word windows (n-grams) over a batch of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_LOWER)
        lengths = np.minimum(words.counts, window)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.vocabulary, self.words = arrays.factorize(words.hashes())
        self.item_ids = items["item_id"].combine_chunks()
        self.items = arrays.counts_to_row_indices(window_counts).astype(np.int32)
        self.lengths = np.repeat(lengths, window_counts).astype(np.int32)
        self.ends = arrays.ranges(words.offsets[:-1] + lengths, window_counts).astype(
            np.int32
        )


class _ShardIndex:
    """An FM-index over a shard's documents, concatenated with a separator after each."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, ALPHANUMERIC_LOWER)
        self._vocabulary, word_ids = arrays.factorize(words.hashes())
        self._index = FmIndex(
            np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR)
        )
        self.n_words = words.counts
        self.offsets = arrays.counts_to_offsets(words.counts + 1)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def occurrences(
        self, windows: _BenchmarkWindows
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matched spans and (document, item) index pairs for each batch of windows."""
        word_ids = pc.index_in(windows.vocabulary, value_set=pa.array(self._vocabulary))
        symbols = (word_ids.fill_null(-_FIRST_WORD).to_numpy() + _FIRST_WORD)[
            windows.words
        ]
        for batch_start in range(0, len(windows.ends), _WINDOWS_PER_SEARCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_SEARCH)
            lengths = windows.lengths[batch]
            items = windows.items[batch]
            rows, counts = self._index.search(symbols, windows.ends[batch], lengths)
            matched = np.flatnonzero(counts)
            # Deduplicate identical windows so that each phrase is located only once.
            _, first_indices, phrase_ids = np.unique(
                rows[matched] << 32 | lengths[matched],
                return_index=True,
                return_inverse=True,
            )
            phrases = matched[first_indices]
            hit_phrase_ids = arrays.counts_to_row_indices(counts[phrases])
            starts = self._index.locate(arrays.ranges(rows[phrases], counts[phrases]))
            spans = arrays.merge_spans(
                starts, starts + lengths[phrases][hit_phrase_ids]
            )

            phrase_docs = arrays.distinct(
                hit_phrase_ids << 32 | self.document_at(starts)
            )
            phrase_items = arrays.distinct(phrase_ids << 32 | items[matched])
            phrase_offsets = np.searchsorted(
                phrase_docs >> 32, np.arange(len(phrases) + 1)
            )
            doc_counts = np.diff(phrase_offsets)[phrase_items >> 32]
            doc_indices = (
                phrase_docs[
                    arrays.ranges(phrase_offsets[phrase_items >> 32], doc_counts)
                ]
                & 0xFFFFFFFF
            )
            doc_items = arrays.distinct(
                doc_indices << 32 | np.repeat(phrase_items & 0xFFFFFFFF, doc_counts)
            )
            yield *spans, doc_items >> 32, doc_items & 0xFFFFFFFF


def _broadcast_window_batches(
    benchmark: DataFrame, options: SearchOptions
) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast the windows of about ``pass_bytes`` of items at a time, flagging the last batch."""
    items_df = benchmark.selectExpr(
        "coalesce(CAST(item_id AS string), '') AS item_id",
        "CAST(text AS string) AS text",
    ).distinct()
    n_bytes = items_df.selectExpr(
        "sum(octet_length(text) + octet_length(item_id))"
    ).first()[0]
    n_passes = max(1, math.ceil((n_bytes or 0) / options.pass_bytes))
    for pass_index in range(n_passes):
        pass_filter = f"text IS NOT NULL AND pmod(xxhash64(item_id, text), {n_passes}) = {pass_index}"
        windows = _BenchmarkWindows(
            items_df.filter(pass_filter).toArrow(), options.window
        )
        yield broadcast_value(
            benchmark.sparkSession, windows
        ), pass_index == n_passes - 1


def _finalize_pass(df: DataFrame, windows: Broadcast) -> DataFrame:
    materialized_df = materialize_to_scratch(df, "searched")
    windows.destroy()
    return materialized_df


def _add_findings(windows: Broadcast, block: pa.RecordBatch) -> Columns:
    """Search one shard and merge the matches with those from earlier passes."""
    shard = _ShardIndex(block["text"])
    previous_spans = block["spans"].flatten()
    offsets = shard.offsets[pc.list_parent_indices(block["spans"]).to_numpy()]
    starts, ends = (
        [offsets + previous_spans.field(name).to_numpy()] for name in ("start", "end")
    )
    item_rows = [pc.list_parent_indices(block["item_ids"]).to_numpy()]
    item_ids = [block["item_ids"].flatten()]
    for new_starts, new_ends, doc_indices, item_indices in shard.occurrences(
        windows.value
    ):
        starts.append(new_starts)
        ends.append(new_ends)
        item_rows.append(doc_indices)
        item_ids.append(windows.value.item_ids.take(item_indices))

    merged = arrays.merge_spans(np.concatenate(starts), np.concatenate(ends))
    span_rows = shard.document_at(merged[0])
    spans = pa.StructArray.from_arrays(
        [bounds - shard.offsets[span_rows] for bounds in merged], ["start", "end"]
    )
    order = np.argsort(item_rows := np.concatenate(item_rows))
    return (
        block["doc_id"],
        block["text"],
        shard.n_words,
        arrays.list_column(span_rows, spans, len(block)),
        arrays.list_column(
            item_rows[order], pa.concat_arrays(item_ids).take(order), len(block)
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Find every occurrence of a ``benchmark`` (``item_id``, ``text``) window in the documents.

    Returns one row per input row: ``doc_id``, ``text``, ``n_words``, the merged ``spans`` of matched
    words (0-based, end exclusive), their total length ``n_hit``, and the distinct ``item_ids`` as
    sorted strings.

    Each row is matched independently on its full text, so duplicate rows and null IDs get no special
    handling. Null text has no words, in either input. Items with a null ID are reported as ``""``,
    and items that share an ID count as one. An empty benchmark produces no matches, and an empty
    corpus produces no rows.
    """
    findings_df = select_id_and_text(docs).selectExpr(
        "*",
        f"CAST(array() AS {_SPANS_TYPE}) AS spans",
        "CAST(array() AS array<string>) AS item_ids",
    )
    for windows, is_last in _broadcast_window_batches(benchmark, options):
        findings_df = map_blocks(
            findings_df,
            partial(_add_findings, windows),
            _FINDINGS_SCHEMA,
            options.shard_bytes,
        )
        findings_df = findings_df if is_last else _finalize_pass(findings_df, windows)
    return findings_df.selectExpr(
        "* EXCEPT (item_ids)",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit",
        "sort_array(array_distinct(item_ids)) AS item_ids",
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each document.

    Returns ``doc_id``, ``text`` and the removed word count ``n_removed``. Null text becomes empty.
    """

    def remove_spans(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], *Words(block["text"], ALPHANUMERIC_LOWER).without(
            block["spans"]
        )

    findings_df = find_contamination(docs, benchmark, options).select(
        "doc_id", "text", "spans"
    )
    return map_blocks(
        findings_df, remove_spans, "doc_id bigint, text string, n_removed bigint"
    )


def _is_clean(windows: Broadcast, texts: pa.Array) -> np.ndarray:
    clean_mask = np.ones(len(texts), bool)
    for _, _, doc_indices, _ in _ShardIndex(texts).occurrences(windows.value):
        clean_mask[doc_indices] = False
    return clean_mask


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Keep only the rows with no ``find_contamination`` matches, with all columns unchanged."""
    for windows, is_last in _broadcast_window_batches(benchmark, options):
        docs = filter_by_text(docs, partial(_is_clean, windows), options.shard_bytes)
        docs = docs if is_last else _finalize_pass(docs, windows)
    return docs
