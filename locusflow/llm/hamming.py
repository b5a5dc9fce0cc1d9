"""Learned binary codes, and a multi-index hash table over the codes of one shard."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from locusflow.llm import arrays

SUBSTRING_BITS = 16

_KEYS = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
_ROTATION_STEPS = 15
_CALIBRATION_QUERIES = 200


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _bit_flip_probability(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1)) / np.pi


@dataclass(frozen=True)
class Encoder:
    """Encodes vectors as binary codes, with one sign bit per hyperplane (column of ``planes``).

    Two vectors at an angle ``a`` differ in a fraction of about ``a / pi`` of their bits. ``slack``
    is the number of binomial standard deviations by which true neighbours may exceed that.
    """

    planes: np.ndarray
    slack: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_bits: int, k: int, recall: float, seed: int
    ) -> "Encoder":
        """Fit rotations by iterative quantisation (Gong and Lazebnik 2011) and calibrate the slack.

        Multiple rotations are used when ``n_bits`` exceeds the vector dimension.
        """
        points = _unit(sample)
        rng = np.random.default_rng(seed)
        n_dimensions = points.shape[1]
        rotations = []
        for bit_offset in range(0, n_bits, n_dimensions):
            shape = n_dimensions, min(n_dimensions, n_bits - bit_offset)
            initial_rotation = rotation = _orthonormalize(rng.standard_normal(shape))
            for _ in range(_ROTATION_STEPS):
                # The initial rotation determines any directions that a small sample does not span.
                rotation = _orthonormalize(
                    points.T @ np.sign(points @ rotation) + initial_rotation
                )
            rotations.append(rotation)
        planes = np.hstack(rotations)

        codes = cls(planes).encode(points)
        cosines = points[:_CALIBRATION_QUERIES] @ points.T
        neighbours = np.argsort(-cosines, axis=1)[:, 1 : k + 1]
        flip_prob = _bit_flip_probability(
            np.take_along_axis(cosines, neighbours, axis=1)
        )
        distances = np.bitwise_count(
            codes[neighbours] ^ codes[: len(neighbours), None]
        ).sum(axis=2)
        z_scores = (distances - n_bits * flip_prob) / np.sqrt(
            n_bits * flip_prob * (1 - flip_prob) + 1
        )
        return cls(
            planes, max(1.5, np.quantile(z_scores, recall)) if z_scores.size else 3.0
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of 16-bit substrings."""
        return np.packbits(vectors @ self.planes > 0, axis=1).view(np.uint16)

    def radius(self, min_cosine: float) -> int:
        """Return a Hamming radius covering nearly all vectors with similarity >= ``min_cosine``."""
        n_bits = self.planes.shape[1]
        flip_prob = _bit_flip_probability(min_cosine)
        return int(
            n_bits * flip_prob
            + self.slack * np.sqrt(n_bits * flip_prob * (1 - flip_prob) + 1)
        )


class MultiIndex:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet 2012)."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._n_tables = codes.shape[1]
        self._bases = np.arange(self._n_tables) << SUBSTRING_BITS
        slots = (codes + self._bases).ravel()
        self._rows = (np.argsort(slots, kind="stable") // self._n_tables).astype(
            np.int32
        )
        n_slots = self._n_tables << SUBSTRING_BITS
        self._counts = np.bincount(slots, minlength=n_slots).astype(np.int32)
        self._starts = arrays.counts_to_offsets(self._counts).astype(np.int32)
        self._flips = [
            _KEYS[np.bitwise_count(_KEYS) == n] for n in range(SUBSTRING_BITS + 1)
        ]

    def probe(
        self, query_code: np.ndarray, get_radius: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield batches of row indices of all codes within ``get_radius()``, roughly nearest first.

        The radius may shrink between batches. By the pigeonhole principle, a code within
        ``m * f + t`` of the query differs in at most ``f`` bits in one of the first ``t + 1`` of
        its ``m`` substrings, or in fewer than ``f`` bits in one of the others.
        """
        seen = np.zeros(len(self._codes), bool)
        for n_flips, flip_masks in enumerate(self._flips):
            n_tables = get_radius() - n_flips * self._n_tables + 1
            if n_tables <= 0 or seen.all():
                return
            slots = ((query_code + self._bases)[:n_tables, None] ^ flip_masks).ravel()
            slots = slots.compress(self._counts[slots] > 0)
            is_candidate = np.zeros_like(seen)
            is_candidate[
                self._rows[arrays.ranges(self._starts[slots], self._counts[slots])]
            ] = True
            rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            differing_bits = (self._codes.take(rows, axis=0) ^ query_code).view(
                np.uint64
            )
            distances = sum(np.bitwise_count(differing_bits).T.astype(np.int32))
            yield rows.compress(distances <= get_radius())
