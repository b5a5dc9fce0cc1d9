"""Test character models against the Kneser-Ney formula, and language ID on synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from locusflow.llm.kneser_ney import extract_character_ngrams, fit_character_models
from locusflow.llm.language import (
    LanguageOptions,
    drop_rejected,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpora import create_corpus, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi na pe tu",
    "bb": "ka ström ex ol mi qu",
    "cc": "да не ро ли ку 山",
}


def random_sentence(rng, language, n_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def fit_kneser_ney(texts):
    counts = {
        4: Counter(
            f"   {text}"[pos : pos + 4] for text in texts for pos in range(len(text))
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        counts_of_counts = Counter(counts[len(ngram)].values())
        discount = (counts_of_counts[1] + 1) / (
            counts_of_counts[1] + 2 * counts_of_counts[2] + 3
        )
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        lower_order_prob = probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def train_model_parts(spark, texts, max_grams):
    train_df = create_corpus(
        spark, [(0, text) for text in texts], "language_no int, text string"
    )
    models = fit_character_models(
        train_df.selectExpr("language_no AS language", "text"), max_grams
    )
    return [models.part(*key_range) for key_range in models.ranges]


def test_probabilities_match_interpolated_kneser_ney(spark):
    rng = random.Random(11)
    texts = [
        random_sentence(rng, rng.choice(["bb", "cc"]), 12) + "Ａ" for _ in range(20)
    ]
    eval_text = "kaström дане山 zz olexａ"
    probability = fit_kneser_ney([text.lower() for text in texts])
    expected = [
        -math.log2(probability(f"   {eval_text}"[pos : pos + 4]))
        for pos in range(len(eval_text))
    ]
    ngrams, _ = extract_character_ngrams(pa.array([eval_text]))
    (full_model,) = train_model_parts(spark, texts, 10_000)
    assert full_model.bits(0, ngrams) == pytest.approx(expected)


def test_sharded_model_respects_size_limit_matches_full_model_and_sums_to_one(spark):
    texts = [random_sentence(random.Random(12), "bb", 2000)]
    parts, (full_model,) = train_model_parts(spark, texts, 100), train_model_parts(
        spark, texts, 10_000
    )
    assert 50 < max(len(part.models[0].grams) for part in parts) <= 100
    for ngram in extract_character_ngrams(pa.array(["kaström z"]))[0]:
        continuations = ngram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
        bits = sum(part.bits(0, continuations) for part in parts)
        assert np.exp2(-bits).sum() == pytest.approx(1)
        assert np.allclose(bits, full_model.bits(0, continuations), rtol=1e-12)


def test_results_are_independent_of_broadcast_size(spark):
    rng = random.Random(16)
    rows = [
        (i, random_sentence(rng, lang, 40) + "한", lang)
        for i, lang in enumerate([*SYLLABLES] * 80)
    ]
    rows += [
        rows[0],
        (0, "αβγ δεζ " * 30, None),
        (None, rows[1][1], None),
        (None, None, None),
    ]
    docs_df = create_corpus(spark, rows, SCHEMA).selectExpr("*", "'extra' AS digest")
    unsharded = fit_language_identifier(docs_df)
    sharded = fit_language_identifier(docs_df, LanguageOptions(max_grams=500))
    expected, actual = (
        identify_languages(docs_df, identifier).orderBy("doc_id", "bits").collect()
        for identifier in (unsharded, sharded)
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]
    assert collect_sorted_tuples(
        drop_rejected(docs_df, sharded)
    ) == collect_sorted_tuples(drop_rejected(docs_df, unsharded))
    assert len(sharded.models.ranges) > 2


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(13)
    languages = ["aa"] * 300 + ["bb"] * 200 + ["cc"] * 5
    rows = [
        (i, random_sentence(rng, lang, rng.randint(5, 80)), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "kalo", "aa"),
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, "zz", None),
    ]
    return fit_language_identifier(create_corpus(spark, rows, SCHEMA))


def test_classifies_and_accepts_unseen_texts_in_known_languages(spark, identifier):
    rng = random.Random(14)
    languages = list(SYLLABLES) * 40
    rows = [
        (i, random_sentence(rng, lang, 300_000 if i == 0 else 4 + i))
        for i, lang in enumerate(languages)
    ]
    result = (
        identify_languages(create_corpus(spark, rows), identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert identifier.languages == list(SYLLABLES)
    assert [row.lang_pred for row in result] == languages
    assert all(0.5 < row.score <= 1 and not row.rejected for row in result)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    known_rows = [(1, "KALO mina petu"), (1, "KALO mina petu"), (None, "kalo mina")]
    unknown_rows = [
        (2, "αβγ δεζ ηθι " * 20),
        (3, "the quick brown fox jumps over a lazy dog " * 3),
    ]
    non_alpha_rows = [(4, None), (5, ""), (6, " 12 ?! 😀")]
    docs_df = create_corpus(spark, known_rows + unknown_rows + non_alpha_rows)
    predictions_df = identify_languages(docs_df, identifier)
    assert collect_sorted_tuples(predictions_df.filter("doc_id > 3")) == [
        (i, "und", 0.0, None, True) for i in (4, 5, 6)
    ]
    assert (
        predictions_df.filter(
            "doc_id IN (2, 3) AND rejected AND lang_pred != 'und'"
        ).count()
        == 2
    )
    assert collect_sorted_tuples(
        drop_rejected(docs_df, identifier)
    ) == collect_sorted_tuples(create_corpus(spark, known_rows))


@pytest.mark.parametrize("left_out", ["ki", "lu", "me"])
def test_rejects_related_language_excluded_from_training(spark, left_out):
    # Three synthetic languages that differ in only one of their twelve syllables.
    rng = random.Random(15)
    shared_syllables = "ka lo mi na pe tu ko la mu ne pi".split()

    def generate_text(unique_syllable):
        return " ".join(
            "".join(rng.choices([*shared_syllables, unique_syllable], k=3))
            for _ in range(200)
        )

    rows = [
        (i, generate_text(lang), lang)
        for i, lang in enumerate(["ki", "lu", "me"] * 300)
    ]
    docs_df = create_corpus(spark, rows, SCHEMA)
    identifier = fit_language_identifier(docs_df.filter(f"lang != '{left_out}'"))
    accepted_counts = Counter(
        row.lang for row in drop_rejected(docs_df, identifier).collect()
    )
    assert accepted_counts[left_out] <= 3
    assert all(accepted_counts[lang] >= 297 for lang in identifier.languages)


def test_breaks_ties_by_language_name(spark):
    docs_df = create_corpus(spark, [(1, "same", "y"), (2, "same", "x")], SCHEMA)
    predictions_df = identify_languages(docs_df, fit_language_identifier(docs_df))
    assert (
        collect_sorted_tuples(predictions_df.select("lang_pred", "score"))
        == [("x", 0.5)] * 2
    )


def test_empty_tables(spark, identifier):
    empty_df = create_corpus(spark, [], SCHEMA)
    assert collect_sorted_tuples(identify_languages(empty_df, identifier)) == []
    untrained_predictions_df = identify_languages(
        create_corpus(spark, [(1, "kalo")]), fit_language_identifier(empty_df)
    )
    assert collect_sorted_tuples(untrained_predictions_df) == [
        (1, "und", 0.0, None, True)
    ]
