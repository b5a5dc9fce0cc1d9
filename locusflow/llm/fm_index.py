"""An FM-index (Ferragina and Manzini 2000) over the words of one shard, queried in batches."""

import numpy as np

from locusflow.llm.arrays import run_start_mask


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude and Navarro 2012).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol.
    Descending therefore returns a symbol's rank plus the number of smaller symbols, which is the
    index's last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = []
        for bit in range(n_bits):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves for ``symbols`` (by default, the symbol at each position)."""
        for bit, level in enumerate(self._levels):
            go_right = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(go_right, level.n_zeros + ranks, positions - ranks)
        return positions


def build_suffix_array(text: np.ndarray, n_bits: int) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling. Each pass re-sorts only the suffixes that are still tied.
    """
    prefix_length = 63 // n_bits
    keys = text.astype(np.int64)
    for shift in range(1, prefix_length):
        keys <<= n_bits
        keys[:-shift] |= text[shift:]
    suffix_array = np.empty_like(keys)
    ranks = np.empty_like(keys)
    slots = suffixes = np.arange(len(text))
    while len(slots):
        key_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class FmIndex:
    """A phrase index over positive symbols that stores neither the text nor its full suffix array.

    Every ``sample_rate``-th text position is stored, so locating an occurrence takes fewer than
    ``sample_rate`` steps.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        self._largest = int(text.max())
        n_bits = max(1, self._largest.bit_length())
        suffix_array = build_suffix_array(text, n_bits)
        is_sampled = suffix_array % sample_rate == 0
        self._n_rows = len(text)
        self._transform = _WaveletTree(text[suffix_array - 1], n_bits)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length:end]``.

        Phrases must be non-empty. Returns each phrase's first suffix array row and match count.
        """
        bounds = np.tile([[0], [self._n_rows]], len(ends))
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            next_symbols = symbols[ends[active] - n_matched]
            in_alphabet = (next_symbols > 0) & (next_symbols <= self._largest)
            bounds[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            bounds[:, active] = low, high = self._transform.descend(
                bounds[:, active], next_symbols[in_alphabet]
            )
            active = active[(low < high) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps += 1
        return positions
