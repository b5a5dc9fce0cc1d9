"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), estimated in Spark.

A character is a UTF-16 code unit, so an n-gram of up to four characters packs into one 64-bit
integer, with its last character in the lowest bits. Suffixes and contexts are extracted with bit
masks and shifts.

N-grams are never pruned. Models too large to broadcast stay in a table and are applied one part at
a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from locusflow.llm import arrays
from locusflow.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    make_batch_builder,
    map_blocks,
    materialize_to_scratch,
    broadcast_value,
    iter_text_blocks,
)
from locusflow.llm.words import to_utf8_bytes
from locusflow.runtime.frames import derive, summarize, union_all

ORDER = 4
ROW_DIGEST = (
    "unhex(sha2(concat(coalesce(string(doc_id), ''), ':', coalesce(text, '')), 256))"
)

_CODE_UNIT_BITS = 16
_CODE_UNIT_MASK = (1 << _CODE_UNIT_BITS) - 1
_CONTEXT_BITS = _CODE_UNIT_BITS * (ORDER - 1)
_COUNTS_SCHEMA = "language int, gram bigint, n bigint"
_COUNTS_PER_FLUSH = 1 << 20


def _normalize_character(character: str) -> str:
    if character.isspace() or character == "\0":
        return " "
    return "0" if character.isdigit() else character.lower()[0]


_NORMALIZATION_TABLE = np.array(
    [ord(_normalize_character(chr(unit))) for unit in range(1 << _CODE_UNIT_BITS)],
    np.uint16,
)


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offset into that array.

    Case, digits and whitespace are normalized. Each text is left-padded with spaces.
    """
    padding = " " * (ORDER - 1)
    encoded_texts = [
        (padding + text.decode(errors="replace")).encode("utf-16-le")
        for text in to_utf8_bytes(texts).to_pylist()
    ]
    counts = np.array(
        [len(encoded) // 2 - len(padding) for encoded in encoded_texts], np.int64
    )
    symbols = _NORMALIZATION_TABLE.take(
        np.frombuffer(b"".join([*encoded_texts, bytes(8)]), "<u2")
    ).astype(">u2")
    grams = np.ndarray(len(symbols) - ORDER, ">u8", symbols, strides=2).astype(
        np.uint64
    )
    # Drop n-grams that cross from the end of one text into the next text's padding.
    boundary_indices = np.cumsum(counts + len(padding))[:, None] - np.arange(1, ORDER)
    return np.delete(grams, boundary_indices.ravel()), arrays.counts_to_offsets(counts)


def _hash_ngrams(grams: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    return arrays.mix64(arrays.mix64(grams) + np.asarray(orders).astype(np.uint64))


@dataclass(frozen=True)
class CharacterModel:
    """A single language's model, stored as sorted hash arrays with parallel value arrays.

    A character's probability is the discounted probability of its n-gram (``own``), plus the
    ``backoff`` weight of its context times its probability at the next lower order.
    """

    grams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(
        cls, orders: np.ndarray, grams: np.ndarray, discounted_probs: np.ndarray
    ) -> "CharacterModel":
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        hashes = _hash_ngrams(grams, orders)
        sort_order = np.argsort(hashes)
        discounted_probs = discounted_probs[sort_order]
        contexts, inverse = np.unique(
            _hash_ngrams(grams >> _CODE_UNIT_BITS, orders)[sort_order],
            return_inverse=True,
        )
        return cls(
            hashes[sort_order],
            discounted_probs,
            contexts,
            1 - np.bincount(inverse, discounted_probs),
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character."""
        probabilities = np.full(len(grams), 0.5**_CODE_UNIT_BITS)
        for order in range(1, ORDER + 1):
            suffixes, inverse = arrays.factorize(
                grams & np.uint64((1 << _CODE_UNIT_BITS * order) - 1)
            )
            found, indices = arrays.search_sorted(
                self.contexts, _hash_ngrams(suffixes >> _CODE_UNIT_BITS, order)
            )
            probabilities *= np.where(found, self.backoff[indices], 1)[inverse]
            found, indices = arrays.search_sorted(
                self.grams, _hash_ngrams(suffixes, order)
            )
            probabilities += np.where(found, self.own[indices], 0)[inverse]
        return -np.log2(probabilities)


def _context_keys(grams: np.ndarray) -> np.ndarray:
    """Encode each context in reverse, so contexts with a common suffix form a contiguous range."""
    keys = np.zeros(len(grams), np.uint64)
    for lag in range(1, ORDER):
        keys = (
            keys << _CODE_UNIT_BITS | (grams >> _CODE_UNIT_BITS * lag) & _CODE_UNIT_MASK
        )
    return keys.view(np.int64)


@dataclass(frozen=True)
class ModelPart:
    """The part of the models that covers context keys ``first`` to ``last``, inclusive.

    A key is a language ID followed by the reversed context.
    """

    languages: list[int]
    first: int
    last: int
    models: dict[int, CharacterModel]

    def bits(self, language: int, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram's last character, or 0 outside this key range."""
        keys = _context_keys(grams) | language << _CONTEXT_BITS
        in_range = (self.first <= keys) & (keys <= self.last)
        bits = np.zeros(len(grams))
        if in_range.any():
            bits[in_range] = self.models[language].bits(grams[in_range])
        return bits

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return this part's contribution to the cross-entropies, and the text lengths.

        Cross-entropies are in bits per character, with a row per text and a column per language.
        """
        grams, offsets = extract_character_ngrams(texts)
        unique_grams, inverse = arrays.factorize(grams)
        bits = np.zeros((len(texts), len(self.languages)))
        for column, language in enumerate(self.languages):
            if language in self.models:
                surprisals = self.bits(language, unique_grams).take(inverse)
                bits[:, column] = arrays.row_sums(surprisals, offsets)
        lengths = np.maximum(np.diff(offsets), 1)
        return bits / lengths[:, None], lengths


@dataclass(frozen=True)
class CharacterModels:
    """Models for all ``languages``, stored in a scratch table and split by key ``ranges``."""

    languages: list[int]
    table: DataFrame
    ranges: list[tuple[int, int]]

    def part(self, first_key: int, last_key: int) -> ModelPart:
        """Collect the model part for one of the key ``ranges`` to the driver."""
        part_df = _filter_by_key_range(self.table, first_key, last_key).select(
            "language", "length", "gram", "own"
        )
        languages, orders, grams, discounted_probs = (
            column.to_numpy() for column in part_df.toArrow().columns
        )
        language_masks = {
            language: languages == language
            for language in np.unique(languages).tolist()
        }
        models = {
            language: CharacterModel.of(
                orders[mask], grams[mask].view(np.uint64), discounted_probs[mask]
            )
            for language, mask in language_masks.items()
        }
        return ModelPart(self.languages, first_key, last_key, models)

    @cached_property
    def last_part(self) -> ModelPart:
        """The last model part, which is the only one cached on the driver."""
        return self.part(*self.ranges[-1])

    def map_entropies(
        self,
        docs: DataFrame,
        compute: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Run ``map_blocks``, also passing total cross-entropies and text lengths to ``compute``.

        Each model part requires one pass over ``docs``. A single-part model needs no shuffle.
        """
        partial_scores = [
            self._scored(docs, self.part(*key_range)) for key_range in self.ranges[:-1]
        ]
        if is_split := bool(partial_scores):
            # Sort before summing so floating-point rounding does not depend on row order.
            sum_expr = (
                "aggregate(sort_array(collect_list(entropies)), "
                f"array_repeat(0D, {len(self.languages)}), "
                "(a, b) -> zip_with(a, b, (x, y) -> x + y))"
            )
            partial_sums = summarize(
                union_all(partial_scores), ["digest"], earlier=sum_expr
            )
            docs = derive(docs, digest=ROW_DIGEST).join(partial_sums, "digest", "left")
        broadcast_part = broadcast_value(docs.sparkSession, self.last_part)

        def finalize_block(block: pa.RecordBatch) -> Columns:
            entropies, lengths = broadcast_part.value.cross_entropies(block["text"])
            if is_split:
                entropies += (
                    block["earlier"].flatten().to_numpy().reshape(entropies.shape)
                )
            return compute(block, entropies, lengths)

        return map_blocks(docs, finalize_block, schema)

    @staticmethod
    def _scored(docs: DataFrame, part: ModelPart) -> DataFrame:
        broadcast_part = broadcast_value(docs.sparkSession, part)

        def score_block(block: pa.RecordBatch) -> Columns:
            return block["digest"], list(
                broadcast_part.value.cross_entropies(block["text"])[0]
            )

        texts = docs.selectExpr(f"{ROW_DIGEST} AS digest", "text")
        scored = map_blocks(
            texts, score_block, "digest binary, entropies array<double>"
        )
        scored = materialize_to_scratch(scored.dropDuplicates(["digest"]), "entropies")
        broadcast_part.destroy()
        return scored


def _count_ngrams(examples: DataFrame) -> DataFrame:
    build_batch = make_batch_builder(_COUNTS_SCHEMA)

    def merge_counts(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(pending).group_by(
            ["language", "gram"], use_threads=False
        )
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = [build_batch([[], [], []])]
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            for language in pc.unique(block["language"]).to_pylist():
                texts = block["text"].filter(pc.equal(block["language"], language))
                grams, _ = extract_character_ngrams(texts)
                grams, counts = np.unique(grams.view(np.int64), return_counts=True)
                pending.append(
                    build_batch([np.full(len(grams), language), grams, counts])
                )
            if sum(map(len, pending)) > _COUNTS_PER_FLUSH:
                yield from merge_counts(pending)
                del pending[1:]
        yield from merge_counts(pending)

    return summarize(
        examples.mapInArrow(count_partition, _COUNTS_SCHEMA),
        ["language", "gram"],
        n="sum(n)",
    )


def _compute_kneser_ney_counts(counts: DataFrame) -> DataFrame:
    """Compute the Kneser-Ney count ``n`` of each n-gram.

    Lower orders use the continuation count: the number of distinct preceding characters.
    """
    suffix_exprs = [
        f"gram & {(1 << _CODE_UNIT_BITS * order) - 1}" for order in range(1, ORDER)
    ] + ["gram"] * 2
    stack_args = ", ".join(
        f"{i + 1}, {suffix_exprs[i]}, {suffix_exprs[i + 1]}" for i in range(ORDER)
    )
    suffixes = counts.selectExpr(
        "language", "n", f"stack({ORDER}, {stack_args}) AS (length, gram, longer)"
    )
    return summarize(
        suffixes,
        ["language", "length", "gram"],
        n=f"if(length = {ORDER}, sum(n), count(DISTINCT longer))",
    )


def _filter_by_key_range(table: DataFrame, first_key: int, last_key: int) -> DataFrame:
    return table.filter(f"first_key <= {last_key} AND last_key >= {first_key}")


def _split_key_range(
    table: DataFrame, first_key: int, last_key: int, max_grams: int
) -> list[tuple[int, int]]:
    """Bisect a key range until each subrange has at most ``max_grams`` n-grams or one context."""
    interior_key = f"if(first_key > {first_key}, first_key, NULL)"
    gram_count, min_key, median_key, max_key = (
        _filter_by_key_range(table, first_key, last_key)
        .selectExpr(
            "count(*)",
            f"min({interior_key})",
            f"approx_percentile({interior_key}, .5)",
            f"max({interior_key})",
        )
        .first()
    )
    if gram_count <= max_grams or median_key is None:
        return [(first_key, last_key)]
    # Clamp the percentile, since it loses precision when rounded to a double.
    split_key = min(max(min_key, median_key), max_key)
    return _split_key_range(
        table, first_key, split_key - 1, max_grams
    ) + _split_key_range(table, split_key, last_key, max_grams)


def fit_character_models(examples: DataFrame, max_grams: int) -> CharacterModels:
    """Fit a model for each ``language`` ID that has ``text`` in ``examples``.

    Language IDs must be below 2^15. No n-grams are pruned. Each part holds at most ``max_grams``
    n-grams, at up to 32 bytes each, unless a single context and its lower-order contexts exceed
    that limit. The limit does not affect results.
    """
    grams = materialize_to_scratch(
        _compute_kneser_ney_counts(_count_ngrams(examples)), "grams"
    )
    discounts = summarize(
        grams,
        ["language", "length"],
        discount="(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 3)",
    )
    context_partition = f"language, length, shiftrightunsigned(gram, {_CODE_UNIT_BITS})"
    key_expr = f"language * {1 << _CONTEXT_BITS}L + " + " + ".join(
        f"shiftleft(shiftright(gram, {_CODE_UNIT_BITS * lag}) & {_CODE_UNIT_MASK}, {_CONTEXT_BITS - _CODE_UNIT_BITS * lag})"
        for lag in range(1, ORDER)
    )
    # A lower-order n-gram's key range covers every context that has its context as a suffix.
    discounted_probs = (
        derive(
            grams,
            total=f"sum(n) OVER (PARTITION BY {context_partition})",
            first_key=key_expr,
        )
        .join(broadcast(discounts), ["language", "length"])
        .selectExpr(
            *(
                "language",
                "length",
                "gram",
                "(n - discount) / total AS own",
                "first_key",
            ),
            f"first_key + (shiftleft(1L, {_CODE_UNIT_BITS} * ({ORDER} - length)) - 1) AS last_key",
        )
    )
    table = materialize_to_scratch(discounted_probs, "models")
    languages = sorted(
        row.language for row in table.select("language").distinct().collect()
    )
    return CharacterModels(
        languages, table, _split_key_range(table, 0, 2**63 - 1, max_grams)
    )
