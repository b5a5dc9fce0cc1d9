"""Word tokenization: SQL regex patterns and a vectorised tokenizer for Arrow columns."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from locusflow.llm.arrays import merge_spans, counts_to_offsets, ranges, row_sums, mix64

# SQL regex patterns for words delimited by ASCII whitespace or by ASCII non-alphanumerics.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Equivalent translation tables for ``Words``: map separators to spaces, optionally lowercasing A-Z.
SPACED = _make_translation_table(string.whitespace)
SPACED_LOWER = SPACED.lower()
ALPHANUMERIC_LOWER = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


def to_utf8_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to binary, replacing nulls with empty bytes. Texts need not be valid UTF-8."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"")


class Words:
    """A tokenized text column, with words indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, spelling: bytes):
        self.texts = to_utf8_bytes(texts).to_pylist()
        self._text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        self.data = np.frombuffer(
            b" ".join([*self.texts, b" " * 8]).translate(spelling), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = self._eight_bytes(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) >> 3
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        extra_chunks = self._eight_bytes(
            np.repeat(self.starts[long_indices], n_extra_chunks) + chunk_offsets,
            np.repeat(lengths[long_indices], n_extra_chunks) - chunk_offsets,
        )
        hashes[long_indices] += row_sums(
            mix64(extra_chunks + mix64(chunk_offsets)),
            counts_to_offsets(n_extra_chunks),
            np.uint64,
        )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # Words never contain spaces, so after the XOR a zero byte can only be padding.
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return (windows[starts] ^ _EIGHT_SPACES) & _LOW_BYTES[np.minimum(lengths, 8)]

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets."""
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), counts_to_offsets(
            self.ends - self.starts + 1
        )

    def without(self, spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the texts with ``spans`` removed, and the number of words removed from each.

        ``spans`` has a list of ``(start, end)`` word positions per text. Separators following a
        removed word are also removed; all other bytes are preserved.
        """
        rows = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        starts = flat_spans.field("start").to_numpy()
        ends = np.minimum(flat_spans.field("end").to_numpy(), self.counts[rows])
        is_valid = starts < ends
        word_offsets = self.offsets[rows]
        starts, ends = merge_spans(
            (word_offsets + starts)[is_valid], (word_offsets + ends)[is_valid]
        )

        rows = self.text_of(starts)
        word_starts = np.append(self.starts, len(self.data))
        byte_spans = (
            word_starts[np.column_stack([starts, ends])] - self._text_starts[rows, None]
        )
        cleaned = list(self.texts)
        changed_rows, span_offsets = np.unique(rows, return_index=True)
        for row, row_spans in zip(changed_rows, np.split(byte_spans, span_offsets[1:])):
            boundaries = [0, *row_spans.ravel().tolist(), None]
            cleaned[row] = b"".join(
                cleaned[row][a:b] for a, b in zip(boundaries[0::2], boundaries[1::2])
            )
        n_removed = np.bincount(rows, ends - starts, len(cleaned)).astype(np.int64)
        return pa.array(cleaned, pa.binary()).view(pa.string()), n_removed
