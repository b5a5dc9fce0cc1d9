"""Test the subword toxicity classifier on synthetic texts with made-up insults."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from locusflow.llm import toxicity
from locusflow.llm.subwords import Bags, SubwordClassifier, TrainingOptions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    random_words,
    collect_sorted_tuples,
)

INSULTS = ["blorfhead", "snarglepuss", "grümbucket"]
MISSPELT = ["blorfhed", "snaarglepuss", "GRÜMBUKET"]


def texts(rng, n_texts, insults):
    """Yield ``(doc_id, text)`` rows in which every fifth text is toxic."""
    for i in range(n_texts):
        words = random_words(rng, rng.randint(20, 200))
        yield i, " ".join(
            words + rng.choices(insults, k=(2 + len(words) // 40) * (i % 5 == 0))
        )


def create_labelled_corpus(spark, rows):
    return (
        create_corpus(spark, rows, "doc_id bigint, label int")
        .drop("toxic")
        .withColumnRenamed("label", "toxic")
    )


def test_bags_contain_words_and_character_ngrams():
    input_texts = [
        "Ab, ab abc!",
        None,
        "Élan x élan",
        "abcdefgh",
        "Étude étude édute abcdefgh",
    ]
    bags = Bags.of(pa.array(input_texts), 1 << 30)
    expected = [
        Counter(
            f" {word} "[pos : pos + n]
            for word in (text or "").lower().replace(",", "").replace("!", "").split()
            for n in {3, 4, 5, 6, len(word) + 2}
            for pos in range(len(word) + 3 - n)
        )
        for text in input_texts
    ]
    doc_indices, subwords = bags.holders()
    assert bags.sizes.tolist() == [max(1, ngrams.total()) for ngrams in expected]
    assert np.bincount(doc_indices).tolist() == [len(ngrams) for ngrams in expected]
    assert len(set(subwords)) == len(sum(expected, Counter()))


def test_spread_is_transpose_of_mean():
    bags = Bags.of(pa.array(["one two two", "", "two three"]), 50)
    weights = np.random.default_rng(0).normal(size=50)
    gradient = np.array([1.0, 2.0, -3.0])
    assert bags.mean(weights) @ gradient == pytest.approx(
        weights @ bags.spread(gradient, 50)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        *texts(random.Random(15), 400, INSULTS),
        *enumerate(EDGE_CASE_TEXTS, 1001),
        (None, "no id"),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    labels += [
        (1001, 0),
        (1002, 0),
        (1003, None),
        (1004, 0),
        (1004, 1),
        (None, 1),
        (5000, 1),
    ]
    return create_corpus(spark, rows + rows[:9]), create_labelled_corpus(
        spark, labels + labels[:9]
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity_model(*examples)


@pytest.mark.parametrize("insults", [INSULTS, MISSPELT])
def test_model_generalizes_to_unseen_texts_and_spellings(spark, model, insults):
    docs = create_corpus(spark, texts(random.Random(16), 200, insults))
    flagged_ids = {
        i for i, score in toxicity.score_toxicity(docs, model).collect() if score >= 0.5
    }
    assert flagged_ids <= set(range(0, 200, 5))
    assert len(flagged_ids) >= 38


def test_insults_are_learned_from_three_examples_each():
    rng = random.Random(19)

    def generate_dataset(n_toxic, n_clean):
        suffixes = [[INSULTS[i % 3]] * 3 for i in range(n_toxic)] + [[]] * n_clean
        input_texts = pa.array(
            [" ".join(random_words(rng, 100, 50) + suffix) for suffix in suffixes]
        )
        return input_texts, np.repeat([1, 0], [n_toxic, n_clean])

    (train_texts, train_labels), (test_texts, test_labels) = generate_dataset(
        9, 30
    ), generate_dataset(30, 100)
    classifier = SubwordClassifier.fit([train_texts], [train_labels], TrainingOptions())
    assert np.mean((classifier.probabilities(test_texts) >= 0.5) == test_labels) > 0.95


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(17), 300_000) + INSULTS * 4000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "blorfhead"),
        (10, long_text),
        (10, long_text),
    ]
    scores = toxicity.score_toxicity(create_corpus(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (i in (None, 10)) for i, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(examples):
    docs, labels = examples
    sample = toxicity._sample_training_data(docs, labels, 30, 1 << 20)
    assert Counter(sample["toxic"].to_pylist()) == {0: 30, 1: 30}
    assert sample == toxicity._sample_training_data(
        docs.repartition(7), labels, 30, 1 << 20
    )
    small_sample = toxicity._sample_training_data(docs, labels, 30, 5000)[
        "text"
    ].to_pylist()
    assert 5000 < len("".join(small_sample).encode()) <= 10_000


def test_handles_no_labels_single_class_and_empty_input(spark, model):
    docs = create_corpus(spark, [(1, "some text")])

    def fit_and_score(labels):
        classifier = toxicity.fit_toxicity_model(
            docs, create_labelled_corpus(spark, labels)
        )
        return toxicity.score_toxicity(docs, classifier).first().score

    assert fit_and_score([(1, 0)]) < fit_and_score([]) == pytest.approx(0.5)
    assert (
        collect_sorted_tuples(toxicity.score_toxicity(create_corpus(spark, []), model))
        == []
    )
