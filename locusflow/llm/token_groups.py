"""Groups of similar token sets, with exact Jaccard matching of queries against a group."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from locusflow.llm import arrays

_TOKENS_PER_PRODUCT = 8192
_NO_LABEL = np.iinfo(np.int64).max


@dataclass
class TokenGroup:
    """Token sets stored as their sorted ``union`` and a membership bitmap per token (``holders``).

    ``sizes`` also counts tokens that were pruned because they occur in only one set.
    """

    union: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, token_sets: list[np.ndarray], sizes: np.ndarray) -> "TokenGroup":
        """Build a group from sets of distinct 64-bit tokens."""
        union = arrays.distinct(np.concatenate(token_sets))
        bitmaps = np.zeros((len(union), (len(token_sets) + 7) // 8), np.uint8)
        for set_index, tokens in enumerate(token_sets):
            bitmaps[np.searchsorted(union, tokens), set_index // 8] |= (
                128 >> set_index % 8
            )
        return cls(union, bitmaps, sizes)

    @classmethod
    def from_bytes(
        cls, union_bytes: bytes, bitmap_bytes: bytes, sizes: list[int]
    ) -> "TokenGroup":
        """Deserialize a group from the raw bytes of its arrays."""
        tokens = np.frombuffer(union_bytes, np.uint64)
        bitmaps = np.frombuffer(bitmap_bytes, np.uint8).reshape(len(tokens), -1)
        return cls(tokens, bitmaps, np.array(sizes))

    def _bits(self, token_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.holders[token_indices], axis=1, count=len(self.sizes))

    def links_from(self, queries: "TokenGroup", threshold: Fraction) -> np.ndarray:
        """Return a query-by-member mask of the pairs whose Jaccard similarity meets ``threshold``.

        A query's overlap with the union is an upper bound on its overlap with any member. Exact
        overlaps are computed only for queries that could meet the threshold given that bound.
        """
        found, union_indices = arrays.search_sorted(self.union, queries.union)
        shared_indices = np.flatnonzero(found)
        chunks = np.split(
            shared_indices,
            range(_TOKENS_PER_PRODUCT, len(shared_indices), _TOKENS_PER_PRODUCT),
        )
        max_overlaps = sum(
            queries._bits(chunk).sum(axis=0, dtype=np.int64) for chunk in chunks
        )
        best_case_sizes = np.maximum(self.sizes.min(), max_overlaps)
        candidates = np.flatnonzero(
            meets_threshold(max_overlaps, queries.sizes, best_case_sizes, threshold)
        )

        matches = np.zeros((len(queries.sizes), len(self.sizes)), bool)
        if len(candidates):
            overlaps = np.zeros((len(candidates), len(self.sizes)), np.int64)
            for chunk in chunks:
                query_bits = queries._bits(chunk)[:, candidates].astype(np.float32)
                overlaps += (
                    query_bits.T @ self._bits(union_indices[chunk]).astype(np.float32)
                ).astype(int)
            query_sizes = queries.sizes[candidates, None]
            matches[candidates] = meets_threshold(
                overlaps, query_sizes, self.sizes, threshold
            )
        return matches


def meets_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether sets with the given sizes and overlap meet the Jaccard ``threshold``."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def min_reachable_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label reachable from each row and column of a biadjacency matrix."""
    while True:
        from_rows = np.where(adjacency, row_labels[:, None], _NO_LABEL).min(axis=0)
        column_labels = np.minimum(column_labels, from_rows)
        from_columns = np.where(adjacency, column_labels, _NO_LABEL).min(axis=1)
        if (from_columns >= row_labels).all():
            return row_labels, column_labels
        row_labels = np.minimum(row_labels, from_columns)
