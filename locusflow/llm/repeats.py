"""Substring deduplication with a prefix-partitioned suffix tree over words.

A corpus's suffix tree does not fit on one machine, so it is split into subtrees (Mansour et al.
2011, ERa):

1. *Partition.* Extend each prefix one word at a time while too many suffixes start with it. Hash
   the resulting variable-length prefixes into groups that fit in a task's memory.
2. *Prune.* A maximal repeat is an internal node whose suffixes are not all preceded by the same
   word (Gusfield 1997, 7.12). Using an 8-byte key per suffix, each group filters out the suffixes
   that cannot lie below such a node of the required depth. This removes most suffixes, so their
   words are never shuffled.
3. *Build.* Shuffle the remaining suffixes to their group with their words. Once sorted, they are
   the leaves of its subtrees, and one bottom-up traversal visits the deep internal nodes. At each
   node, every branch except the one with the earliest suffix holds a later occurrence of that
   node's repeat.

Repeats are only reported by the third step, which compares the actual words.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from locusflow.llm import arrays
from locusflow.llm.exchange import (
    BucketPlan,
    Sampler,
    repartition_by_bucket,
    mark_positions,
    plan_buckets,
    unpack_marks,
)
from locusflow.llm.tasks import (
    Columns,
    make_batch_builder,
    map_blocks,
    materialize_to_scratch,
    broadcast_value,
    select_id_and_text,
)
from locusflow.llm.words import SPACED, Words
from locusflow.runtime.frames import summarize

# Marks that pruning assigns to a suffix that shares its first window with another suffix.
_CONTINUES_REPEAT, _STARTS_REPEAT = 1, 2

_LEAVES_SCHEMA = (
    "subtree bigint, path binary, doc_id bigint, start bigint, length bigint"
)
_REPEATS_SCHEMA = "doc_id bigint, start bigint, end bigint"


class _Suffixes:
    """The suffixes of at least ``window`` words in a block of documents."""

    def __init__(self, block: pa.RecordBatch, window: int):
        self.window = window
        self.words = Words(block["text"], SPACED)
        self.symbols = self.words.hashes()
        self.counts = np.maximum(self.words.counts - window + 1, 0)
        self.doc_ids = np.repeat(block["doc_id"].to_numpy(), self.counts)
        self.positions = arrays.ranges(0, self.counts)
        self.firsts = arrays.ranges(self.words.offsets[:-1], self.counts)

    def windows(self) -> np.ndarray:
        """Return the hash of each suffix's first ``window`` words."""
        return arrays.window_hashes(self.symbols, self.window)[self.firsts]

    def all_prefixes(self, word_idx: np.ndarray) -> np.ndarray:
        """Hash every prefix, up to ``window`` words, of the suffixes starting at ``word_idx``."""
        prefixes = [self.symbols[word_idx]]
        for depth in range(1, self.window):
            prefixes.append(
                arrays.extend_hashes(prefixes[-1], self.symbols[word_idx + depth])
            )
        return np.column_stack(prefixes)

    def groups(self, word_idx: np.ndarray, plan: BucketPlan) -> np.ndarray:
        """Assign each given suffix to a group by its shortest prefix that is not a hot key."""
        prefixes = self.symbols[word_idx]
        hot_idx = np.arange(len(word_idx))
        for depth in range(1, self.window):
            hot_idx = hot_idx[arrays.isin_sorted(plan.crowded, prefixes[hot_idx])]
            next_words = self.symbols[word_idx[hot_idx] + depth]
            prefixes[hot_idx] = arrays.extend_hashes(prefixes[hot_idx], next_words)
        return arrays.assign_buckets(arrays.mix64(prefixes), plan.n_buckets)

    def outlines(self, plan: BucketPlan) -> Columns:
        """Build pruning keys from 32-bit hashes of each suffix's first window and preceding word.

        A window that is itself a hot key is known to be a deep node, so its suffixes are skipped.
        """
        windows = self.windows()
        non_hot = np.flatnonzero(~arrays.isin_sorted(plan.crowded, windows))
        word_idx = self.firsts[non_hot]
        starts = self.positions[non_hot]
        windows = windows[non_hot]
        prev_words = np.where(starts > 0, self.symbols[word_idx - 1], 0)
        keys = arrays.mix64(windows) << 32 | arrays.mix64(windows ^ prev_words) >> 32
        return self.groups(word_idx, plan), self.doc_ids[non_hot], starts, keys

    def leaves(self, marks: pa.Array, plan: BucketPlan) -> Columns:
        """Return the suffixes that may start a repeat, with their text up to the longest possible match.

        A suffix is also truncated ``window - 1`` words past the start of the next repeat, so the
        output is linear in the corpus size. Identical suffixes are merged into one leaf before the
        shuffle; later occurrences are emitted with a null path.
        """
        state = unpack_marks(marks, self.counts)
        state[arrays.isin_sorted(plan.crowded, self.windows())] = _STARTS_REPEAT
        marked = np.flatnonzero(state)
        follows_gap = np.diff(self.firsts[marked], prepend=-2) > 1
        is_head = (
            (state[marked] == _STARTS_REPEAT)
            | follows_gap
            | (self.positions[marked] == 0)
        )
        lengths = np.diff(np.flatnonzero(is_head), append=len(marked)) + self.window - 1
        heads = marked[is_head]
        order = np.lexsort((self.positions[heads], self.doc_ids[heads]))
        heads, lengths = heads[order], lengths[order]
        word_idx = self.firsts[heads]
        doc_ids = self.doc_ids[heads]
        starts = self.positions[heads]

        text_bytes, offsets = self.words.single_spaced()
        paths: dict[bytes, int] = {}
        bounds = zip(offsets[word_idx].tolist(), offsets[word_idx + lengths].tolist())
        earliest = np.fromiter(
            (paths.setdefault(text_bytes[a:b], i) for i, (a, b) in enumerate(bounds)),
            np.int64,
        )
        unique_idx = np.fromiter(paths.values(), np.int64)
        dup_idx = np.flatnonzero(
            (doc_ids != doc_ids[earliest]) | (starts != starts[earliest])
        )
        dup_buckets = arrays.assign_buckets(
            arrays.mix64(doc_ids[dup_idx]), plan.n_buckets
        )
        rows = np.concatenate([unique_idx, dup_idx])
        return (
            np.concatenate([self.groups(word_idx[unique_idx], plan), dup_buckets]),
            [*paths, *[None] * len(dup_idx)],
            doc_ids[rows],
            starts[rows],
            lengths[rows],
        )


def _plan_partitions(texts: DataFrame, window: int, group_size: int) -> BucketPlan:
    """Estimate the group count and the hot prefixes, of any length, too frequent for one group."""

    def sample_prefixes(block: pa.RecordBatch, is_sampled: Sampler) -> np.ndarray:
        suffixes = _Suffixes(block, window)
        sampled = is_sampled(suffixes.doc_ids, suffixes.positions)
        return suffixes.all_prefixes(suffixes.firsts[sampled])

    return plan_buckets(texts, sample_prefixes, group_size)


def _prune_suffixes(keys: np.ndarray) -> np.ndarray:
    """Compute marks for a group's sorted keys. Window hash collisions only keep extra suffixes."""
    run_starts = np.flatnonzero(arrays.run_start_mask(keys >> 32))
    run_lengths = np.diff(run_starts, append=len(keys))
    marks = np.zeros(len(run_starts), np.uint8)
    marks[run_lengths > 1] = _CONTINUES_REPEAT
    marks[keys[run_starts] != keys[run_starts + run_lengths - 1]] = _STARTS_REPEAT
    return np.repeat(marks, run_lengths)


def _build_leaves(
    marked_texts: DataFrame, window: int, broadcast_plan: Broadcast
) -> DataFrame:
    """Build leaves from texts and their ``marks``, assigning each leaf to a ``subtree``.

    A duplicate's target partition depends on its block. Sorting gives a retried task the same
    blocks, so no leaf is lost when reducers read output from different task attempts.
    """
    return map_blocks(
        marked_texts.sortWithinPartitions("doc_id"),
        lambda block: _Suffixes(block, window).leaves(
            block["marks"], broadcast_plan.value
        ),
        _LEAVES_SCHEMA,
    )


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    n_bytes = min(len(left), len(right))
    if not right.startswith(left):
        difference = int.from_bytes(left[:n_bytes]) ^ int.from_bytes(right[:n_bytes])
        n_bytes -= (difference.bit_length() + 7) // 8
    return left.count(b" ", 0, n_bytes)


def _find_later_occurrences(
    leaves: Iterable[tuple], window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield repeats from sorted leaves, traversing nodes at least ``window`` words deep bottom-up.

    The stack holds only the path to the last leaf, as each node's depth and earliest
    (doc_id, start).
    """
    stack: list[tuple[int, tuple[int, int]]] = []

    def attach_branch(branch: tuple[int, int]) -> Iterator[tuple[int, int, int]]:
        depth, earliest = stack[-1]
        if branch != earliest:
            stack[-1] = depth, min(branch, earliest)
            doc_id, start = max(branch, earliest)
            yield doc_id, start, start + depth

    prev_path = b""
    for path, doc_id, start, length in chain(leaves, [(b"", 0, 0, 0)]):
        if path is None:
            yield doc_id, start, start + length
            continue
        lcp_length = _count_common_prefix_words(prev_path, path)
        while stack and stack[-1][0] > lcp_length:
            _, earliest = stack.pop()
            if stack and stack[-1][0] >= lcp_length:
                yield from attach_branch(earliest)
            elif lcp_length >= window:
                stack.append((lcp_length, earliest))
        if stack and stack[-1][0] == length:
            yield from attach_branch((doc_id, start))
        else:
            stack.append((length, (doc_id, start)))
        prev_path = path


def find_repeats(
    docs: DataFrame, window: int = 20, group_size: int = 1 << 19
) -> DataFrame:
    """Find the later occurrences of all maximal repeats of at least ``window`` words.

    Returns ``doc_id`` and the word positions ``start`` and ``end`` (exclusive) of spans that also
    occur earlier, either in a document with a smaller ID or earlier in the same document. Together
    the spans cover exactly the windows that occur earlier. Spans overlap where one repeat runs
    into the next.

    Words are split on ASCII whitespace and compared without normalisation. A task holds about
    ``group_size`` suffixes, at 100 bytes each. Pruning can miss a repeat only if different
    preceding words have the same 32-bit hash. See ``remove_repeats`` for edge cases.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    plan = _plan_partitions(texts, window, group_size)
    broadcast_plan = broadcast_value(docs.sparkSession, plan)
    marks = mark_positions(
        texts,
        lambda block: _Suffixes(block, window).outlines(broadcast_plan.value),
        _prune_suffixes,
        np.uint64,
        plan.n_buckets,
    )
    leaves = _build_leaves(texts.join(marks, "doc_id", "left"), window, broadcast_plan)
    build_batch = make_batch_builder(_REPEATS_SCHEMA)

    def traverse_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )
            for batch in batches
        )
        for spans in batched(_find_later_occurrences(rows, window), 10_000):
            yield build_batch(list(zip(*spans)))

    ordered = repartition_by_bucket(
        leaves, "subtree", plan.n_buckets
    ).sortWithinPartitions("path")
    return ordered.drop("subtree").mapInArrow(traverse_partition, _REPEATS_SCHEMA)


def remove_repeats(
    docs: DataFrame, window: int = 20, group_size: int = 1 << 19
) -> DataFrame:
    """Keep only the first occurrence of every sequence of ``window`` words.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words`` and
    ``n_removed``. Repeats are detected on the original input, and text outside them keeps its
    formatting.

    Null text is treated as empty. Texts shorter than the window and rows with a null ID are left
    intact. Rows that share an ID are treated as one document: they are not duplicates of each
    other, and the same words are removed from each. Empty input returns no rows.
    """
    repeats = find_repeats(docs, window, group_size)
    spans = summarize(repeats, ["doc_id"], spans="collect_list(struct(start, end))")

    def remove_spans(block: pa.RecordBatch) -> Columns:
        words = Words(block["text"], SPACED)
        remaining_text, n_removed = words.without(block["spans"])
        return block["doc_id"], remaining_text, words.counts, n_removed

    return map_blocks(
        select_id_and_text(docs).join(
            materialize_to_scratch(spans, "spans"), "doc_id", "left"
        ),
        remove_spans,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )
