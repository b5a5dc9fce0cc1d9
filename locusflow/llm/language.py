"""Language identification using character language models, with calibrated rejection.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy (bits per
character). The text is *rejected* if that cross-entropy is higher than for nearly all held-out
texts in the language, which is typical of unknown languages and junk text.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from locusflow.llm.kneser_ney import ROW_DIGEST, CharacterModels, fit_character_models
from locusflow.llm.tasks import (
    Columns,
    collect_at_most,
    filter_by_text,
    materialize_to_scratch,
    broadcast_value,
    select_id_and_text,
)
from locusflow.runtime.frames import create_local_dataframe

UNDETERMINED = "und"

# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
_NOISY_LENGTH = 200
_MIN_EXAMPLES_TO_HOLD_OUT = 50
_UNCALIBRATED_BITS = 8.0
_UNCALIBRATED_MARGIN = 2.0


@dataclass(frozen=True)
class LanguageOptions:
    """Size limits and calibration settings for a language identifier.

    At most ``max_grams`` n-grams are broadcast at once; larger models require multiple passes over
    the texts. For each language, 10% of the examples, up to about ``calibration_rows``, are held
    out from training. The rejection threshold is calibrated on those rows only, targeting a false
    rejection rate of about ``rejection_rate`` or less.
    """

    max_grams: int = 1 << 21
    max_languages: int = 1000
    calibration_rows: int = 2000
    rejection_rate: float = 0.005


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with their ``typical`` bits per character and rejection ``margin``."""

    languages: list[str]
    models: CharacterModels
    typical: np.ndarray
    margin: np.ndarray

    def judge(self) -> Callable[[pa.Array, np.ndarray, np.ndarray], Columns]:
        """Build a classifier function to run on executors.

        The function takes texts, their cross-entropies and their lengths. It returns each text's
        predicted language, confidence, bits per character and rejection flag.
        """
        languages = self.languages
        typical = self.typical
        margin = self.margin

        def classify(
            texts: pa.Array, entropies: np.ndarray, lengths: np.ndarray
        ) -> Columns:
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            valid_indices = np.flatnonzero(
                has_letter.to_numpy(zero_copy_only=False) & bool(languages)
            )
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            min_entropies = np.full(len(texts), None)
            rejected = np.ones(len(texts), bool)
            if len(valid_indices):
                entropies = entropies[valid_indices]
                lengths = lengths[valid_indices]
                best = entropies.argmin(axis=1)
                bits = entropies.min(axis=1)
                predictions[valid_indices], min_entropies[valid_indices] = (
                    np.array(languages, object)[best],
                    bits,
                )
                # Characters are not independent, so scale the evidence by sqrt(length).
                odds = np.exp2((bits[:, None] - entropies) * np.sqrt(lengths)[:, None])
                scores[valid_indices] = 1 / odds.sum(axis=1)
                rejected[valid_indices] = (
                    _excess_bits(bits, typical[best], lengths) > margin[best]
                )
            return predictions, scores, min_entropies, rejected

        return classify


def _excess_bits(
    bits: np.ndarray, typical: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - typical) / np.sqrt(1 + _NOISY_LENGTH / lengths)


def _estimate_margin(excess: np.ndarray, rejection_rate: float) -> float:
    """Estimate the margin above the median exceeded by a ``rejection_rate`` fraction of new texts.

    A small held-out set cannot resolve such an extreme quantile, so the prediction limit of an
    exponential tail serves as a lower bound. That limit is a multiple of the spread above the
    median and is wider for smaller samples.
    """
    upper_tail = excess[excess > 0]
    prediction_limit = upper_tail.sum() * (
        (0.5 / rejection_rate) ** (1 / len(upper_tail)) - 1
    )
    return max(prediction_limit, np.quantile(excess, 1 - rejection_rate))


def _calibrate(
    identifier: LanguageIdentifier, held_out: DataFrame, options: LanguageOptions
) -> LanguageIdentifier:
    language_names = identifier.languages

    def select_label_entropy(
        block: pa.RecordBatch, entropies: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        label_indices = pc.index_in(
            block["lang"], value_set=pa.array(language_names)
        ).to_numpy()
        return label_indices, entropies[np.arange(len(block)), label_indices], lengths

    calibration_df = held_out.filter(col("lang").isin(language_names)).select(
        "doc_id", "lang", "text"
    )
    schema = "language int, bits double, length bigint"
    scored = identifier.models.map_entropies(
        calibration_df, select_label_entropy, schema
    ).toArrow()
    languages, bits, lengths = (column.to_numpy() for column in scored.columns)
    typical = identifier.typical.copy()
    margin = identifier.margin.copy()
    for language in np.unique(languages):
        mask = languages == language
        median = np.median(bits[mask])
        excess = _excess_bits(bits[mask], median, lengths[mask])
        if (excess > 0).any():
            typical[language], margin[language] = median, _estimate_margin(
                excess, options.rejection_rate
            )
    return replace(identifier, typical=typical, margin=margin)


def fit_language_identifier(
    examples: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageIdentifier:
    """Fit a language identifier on full texts labelled by the ``lang`` column.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    ``doc_id`` is only used to sample the held-out set. Languages with fewer than 50 examples have
    no held-out set. If held-out scores are missing or do not vary, a language defaults to a typical
    cross-entropy of 8 bits per character and a margin of 2.
    """
    labelled = examples.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    ).filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    language_counts = sorted(
        collect_at_most(
            labelled.groupBy("lang").count(), options.max_languages, "languages"
        )
    )
    holdout_plan = [
        (
            lang,
            language_id,
            min(0.1, options.calibration_rows / n) * (n >= _MIN_EXAMPLES_TO_HOLD_OUT),
        )
        for language_id, (lang, n) in enumerate(language_counts)
    ]
    schema = "lang string, language int, held_share double"
    labelled = labelled.join(
        broadcast(create_local_dataframe(examples.sparkSession, holdout_plan, schema)),
        "lang",
    )
    is_held_out = expr(
        "doc_id IS NOT NULL AND pmod(xxhash64(doc_id), 1e12) < held_share * 1e12"
    )

    train_df = labelled.filter(~is_held_out).select("language", "text")
    models = fit_character_models(train_df, options.max_grams)
    identifier = LanguageIdentifier(
        [language_counts[language_id].lang for language_id in models.languages],
        models,
        np.full(len(models.languages), _UNCALIBRATED_BITS),
        np.full(len(models.languages), _UNCALIBRATED_MARGIN),
    )
    return _calibrate(identifier, labelled.filter(is_held_out), options)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each document's language using only the characters of its full text.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (confidence from 0 to 1,
    relative to the other languages), ``bits`` per character, and ``rejected``. Ties go to the
    language name that sorts first.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as are
    all texts if the identifier has no languages. Duplicate rows and null IDs get no special
    handling. Empty input produces empty output.
    """
    classify = identifier.judge()
    return identifier.models.map_entropies(
        select_id_and_text(docs),
        lambda block, *text_stats: (
            block["doc_id"],
            *classify(block["text"], *text_stats),
        ),
        "doc_id bigint, lang_pred string, score double, bits double, rejected boolean",
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all input columns."""
    classify = identifier.judge()
    models = identifier.models
    if len(models.ranges) == 1:
        broadcast_models = broadcast_value(docs.sparkSession, models.last_part)
        return filter_by_text(
            docs,
            lambda texts: ~classify(
                texts, *broadcast_models.value.cross_entropies(texts)
            )[-1],
        )
    classified = models.map_entropies(
        docs.selectExpr("doc_id", "string(text) AS text"),
        lambda block, *text_stats: (
            block["digest"],
            classify(block["text"], *text_stats)[-1],
        ),
        "digest binary, rejected boolean",
    )
    rejected = materialize_to_scratch(
        classified.filter("rejected").select("digest"), "rejected"
    )
    return docs.join(rejected, expr(ROW_DIGEST) == rejected["digest"], "left_anti")
