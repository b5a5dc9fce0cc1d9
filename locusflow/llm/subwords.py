"""A linear softmax classifier over averaged subword embeddings (Joulin et al. 2017).

Each word is represented by itself and its character n-grams (Bojanowski et al. 2017), so an unseen
spelling still shares most of its embeddings with the standard spelling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from locusflow.llm import arrays
from locusflow.llm.words import ALPHANUMERIC_LOWER, Words

_NGRAM_LENGTHS = range(3, 7)
_SPACE = ord(" ")
_CONTRAST = np.array([-1.0, 1.0])
# Only about 1% of a text's subwords are informative, so scale the mean up to the order of 1.
_INPUT_SCALE = 100.0
# Smooth the mean with about 50 words of zero vectors so a chance match cannot dominate short texts.
_BLANK_SUBWORDS = 1000


@dataclass
class Bags:
    """Sparse bag-of-words representation of texts, with each word mapped to hashed subwords.

    Text ``t`` contains word ``words[i]`` with frequency ``counts[i]``, for ``i`` starting at
    ``text_offsets[t]``. The ``subwords`` of word ``w`` start at ``word_offsets[w]``. ``sizes`` is
    the number of subwords in each text.
    """

    text_offsets: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    word_offsets: np.ndarray
    subwords: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "Bags":
        """Tokenize texts into lowercase words and hash the subwords of each distinct word."""
        words = Words(texts, ALPHANUMERIC_LOWER)
        vocabulary, word_ids = arrays.factorize(words.hashes())
        pairs, counts = np.unique(
            arrays.counts_to_row_indices(words.counts) << 32 | word_ids,
            return_counts=True,
        )
        text_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))

        occurrence_indices = np.empty(len(vocabulary), np.int64)
        occurrence_indices[word_ids] = np.arange(len(words))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]
        vocab_bytes = words.data[arrays.ranges(starts, ends - starts + 1)].tobytes()
        subwords, word_offsets = _hash_subwords(
            " " + vocab_bytes.decode(errors="replace").lower(), n_buckets
        )

        pair_word_ids = pairs.astype(np.int32)
        sizes = np.maximum(
            arrays.row_sums(
                np.diff(word_offsets)[pair_word_ids] * counts, text_offsets
            ),
            1,
        )
        return cls(
            text_offsets,
            pair_word_ids,
            counts.astype(np.float32),
            word_offsets,
            subwords,
            sizes,
        )

    def mean(self, weights: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of ``weights`` over each text's subwords."""
        per_word = arrays.row_sums(weights.take(self.subwords), self.word_offsets)
        totals = arrays.row_sums(
            per_word.take(self.words) * self.counts, self.text_offsets
        )
        return totals / (self.sizes + _BLANK_SUBWORDS)

    def spread(self, gradient: np.ndarray, n_weights: int) -> np.ndarray:
        """Backpropagate ``gradient`` from the output of ``mean`` to its ``weights``."""
        per_text = gradient / (self.sizes + _BLANK_SUBWORDS)
        per_pair = np.repeat(per_text, np.diff(self.text_offsets)) * self.counts
        per_word = np.bincount(self.words, per_pair, len(self.word_offsets) - 1)
        return np.bincount(
            self.subwords, np.repeat(per_word, np.diff(self.word_offsets)), n_weights
        )

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, subword) pairs as two parallel arrays."""
        lengths = np.diff(self.word_offsets)[self.words]
        text_indices = np.repeat(
            arrays.counts_to_row_indices(np.diff(self.text_offsets)), lengths
        )
        subwords = self.subwords[arrays.ranges(self.word_offsets[self.words], lengths)]
        pairs = arrays.distinct(text_indices << 32 | subwords)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def restricted(self, bucket_to_row: np.ndarray) -> "Bags":
        """Return bags with subword ``s`` remapped to ``bucket_to_row[s]``, dropping negative IDs."""
        subwords = bucket_to_row[self.subwords]
        n_known = arrays.row_sums(subwords >= 0, self.word_offsets, np.int64)
        has_known = n_known[self.words] > 0
        return Bags(
            arrays.counts_to_offsets(
                arrays.row_sums(has_known, self.text_offsets, np.int64)
            ),
            (np.cumsum(n_known > 0) - 1)[self.words[has_known]],
            self.counts[has_known],
            arrays.counts_to_offsets(n_known[n_known > 0]),
            subwords[subwords >= 0],
            self.sizes,
        )


def _hash_subwords(padded_text: str, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, using the surrounding spaces as boundary markers.

    Words too long to fit in a single n-gram also get a whole-word hash.
    """
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    spaces = np.flatnonzero(code_points == _SPACE)
    n_remaining = (
        np.repeat(spaces[1:], np.diff(spaces)) + 1 - np.arange(len(code_points) - 1)
    )
    char_hashes = np.append(
        arrays.mix64(code_points), np.zeros(_NGRAM_LENGTHS[-1], np.uint64)
    )
    hashes = char_hashes[: len(n_remaining)]
    buckets = []
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = arrays.extend_hashes(
            hashes, char_hashes[length - 1 :][: len(n_remaining)]
        )
        if length in _NGRAM_LENGTHS:
            buckets.append(arrays.assign_buckets(hashes, n_buckets))
    within_word = n_remaining[:, None] >= np.array(_NGRAM_LENGTHS)
    ngram_counts = np.clip(
        n_remaining - _NGRAM_LENGTHS.start + 1, 0, len(_NGRAM_LENGTHS)
    )
    ngrams = np.column_stack(buckets)[within_word]
    offsets = arrays.counts_to_offsets(ngram_counts)[spaces]

    is_long = np.diff(spaces) >= _NGRAM_LENGTHS[-1]
    positional_hashes = arrays.mix64(
        char_hashes[: len(n_remaining)] + n_remaining.astype(np.uint64)
    )
    word_buckets = arrays.assign_buckets(
        arrays.row_sums(positional_hashes, spaces, np.uint64)[is_long], n_buckets
    )
    return np.insert(
        ngrams, offsets[1:][is_long], word_buckets
    ), offsets + arrays.counts_to_offsets(is_long)


@dataclass(frozen=True)
class TrainingOptions:
    """Model and training hyperparameters.

    Subwords are hashed into ``n_buckets``. Up to ``max_subwords`` get an embedding of size
    ``n_dimensions``: those most associated with a class, if their G statistic reaches
    ``min_evidence``. The rest are treated as zero vectors to avoid overitting to rare words.
    Small training sets give low G statistics, so the top ``min_subwords`` are always selected.
    """

    n_buckets: int = 1 << 22
    min_subwords: int = 500
    max_subwords: int = 50_000
    min_evidence: float = 15.0
    n_dimensions: int = 8
    n_steps: int = 200
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary softmax classifier over the mean embedding (``vectors``) of selected ``buckets``."""

    n_buckets: int
    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[pa.Array],
        labels: Sequence[np.ndarray],
        options: TrainingOptions,
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and softmax with Adam, weighting classes 0 and 1 equally.

        Texts and labels are passed in blocks. Only one block's unfiltered subwords are in memory
        at a time.
        """
        buckets = _select_informative_buckets(texts, labels, options)
        model = cls(
            options.n_buckets,
            buckets,
            np.zeros((len(buckets), options.n_dimensions)),
            np.random.default_rng(options.seed).normal(
                0, 0.2, (options.n_dimensions, 2)
            ),
            np.zeros(2),
        )
        bucket_to_row = model._rows()
        blocks = [
            Bags.of(block, options.n_buckets).restricted(bucket_to_row)
            for block in texts
        ]
        class_sizes = sum(
            (np.bincount(block_labels, minlength=2) for block_labels in labels),
            np.zeros(2),
        )

        parameters = model.vectors, model.output, model.bias
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, options.n_steps + 1):
            weight_grad = np.zeros(len(buckets))
            bias_grad = 0.0
            weights = model._log_odds_table()
            for block, block_labels in zip(blocks, labels):
                errors = (model._softmax(block, weights) - block_labels) / (
                    2 * class_sizes[block_labels]
                )
                weight_grad += _INPUT_SCALE * block.spread(errors, len(buckets))
                bias_grad += errors.sum()
            gradients = (
                np.outer(weight_grad, model.output @ _CONTRAST)
                + options.weight_decay * model.vectors,
                np.outer(weight_grad @ model.vectors, _CONTRAST)
                + options.weight_decay * model.output,
                bias_grad * _CONTRAST,
            )
            learning_rate = options.learning_rate * (1 - (step - 1) / options.n_steps)
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
                param -= learning_rate * first_moment / (1 - 0.9**step) / scale
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of class 1 for each text."""
        bags = Bags.of(texts, self.n_buckets).restricted(self._rows())
        return self._softmax(bags, self._log_odds_table())

    def _rows(self) -> np.ndarray:
        bucket_to_row = np.full(self.n_buckets, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_row

    def _log_odds_table(self) -> np.ndarray:
        # The output layer is linear, so it can be applied to each embedding before averaging.
        return self.vectors @ (_INPUT_SCALE * self.output @ _CONTRAST)

    def _softmax(self, bags: Bags, weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -bags.mean(weights) - self.bias @ _CONTRAST))


def _select_informative_buckets(
    blocks: Sequence[pa.Array], labels: Sequence[np.ndarray], options: TrainingOptions
) -> np.ndarray:
    """Select the top buckets by a G-test on their per-class document frequencies."""
    doc_freqs = np.zeros((2, options.n_buckets), np.int32)
    for block, block_labels in zip(blocks, labels):
        text_indices, subwords = Bags.of(block, options.n_buckets).holders()
        np.add.at(
            doc_freqs.ravel(),
            block_labels[text_indices] * options.n_buckets + subwords,
            np.int32(1),
        )
    class_totals = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1)
    candidates = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 2)
    observed = doc_freqs[:, candidates]
    expected = observed.sum(axis=0) * class_totals / class_totals.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    n_selected = max(
        options.min_subwords, np.count_nonzero(g_statistic >= options.min_evidence)
    )
    return candidates[
        np.argsort(-g_statistic, kind="stable")[: min(n_selected, options.max_subwords)]
    ]
