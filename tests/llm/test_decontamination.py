"""Test the FM-index against naive search, and decontamination against brute-force matching."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.llm.decontamination import (
    SearchOptions,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from locusflow.llm.fm_index import FmIndex
from tests.llm.corpora import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    create_corpus,
    sort_rows,
    lower,
    assign_random_ids,
    random_words,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SMALL_SHARD_OPTIONS = SearchOptions(shard_bytes=500, pass_bytes=1000)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_rate):
    index = FmIndex(np.array(text, np.int32), sample_rate)
    length = np.array([len(phrase)])
    (first,), (count,) = index.search(np.array(phrase), length, length)
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def brute_force(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        for pos in range(max(len(words) - 9, 1)) if words else ():
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tuple(ALPHANUMERIC.findall(lower(text)))
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for pos in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[pos : pos + width]):
                    hit_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids
        yield doc_id, text, len(words), sorted(hit_positions), len(
            hit_positions
        ), sorted(matched_ids)


def collect_contamination(docs_df, items_df, options=SearchOptions()):
    return sort_rows(
        (doc_id, text, n_words, [pos for span in spans for pos in range(*span)], *rest)
        for doc_id, text, n_words, spans, *rest in find_contamination(
            docs_df, items_df, options
        ).collect()
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(5)
    questions = [
        random_words(rng, n) for n in (1, 3, 9, 10, 11, 30, 30, 30, 60, 60, 60, 60)
    ]
    items = [(i, " ".join(words)) for i, words in enumerate(questions)]
    items += [
        items[5],
        (20, items[6][1]),
        (21, None),
        (22, "?!"),
        (None, "no id"),
        (23, "la " * 12),
    ]
    texts = [
        rng.choice([" ", ", ", "_\n"]).join(
            random_words(rng, n % 4)
            + rng.choice(questions)[n % 3 : 8 + n]
            + rng.choice(questions)[: n % 13]
        )
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "LA " * 3000,
        "No ID",
        items[5][1].upper(),
        " ".join(random_words(rng, 400_000) + questions[8]),
    ]
    # An n-gram split across adjacent rows must not match.
    split_ngram_rows = [
        (900, " ".join(questions[3][:5])),
        (901, " ".join(questions[3][5:])),
    ]
    rows = assign_random_ids(rng, texts)
    return [*split_ngram_rows, *rows, rows[7], (None, items[7][1])], items


@pytest.mark.parametrize("options", [SearchOptions(), SMALL_SHARD_OPTIONS])
def test_finds_all_matches_regardless_of_shard_and_pass_size(spark, planted, options):
    rows, items = planted
    actual = collect_contamination(
        create_corpus(spark, rows), create_corpus(spark, items, ITEMS_SCHEMA), options
    )
    assert actual == sort_rows(brute_force(rows, items))


@pytest.mark.parametrize("options", [SearchOptions(), SMALL_SHARD_OPTIONS])
def test_drop_contaminated_preserves_clean_rows_and_all_columns(
    spark, planted, options
):
    rows, items = planted
    clean_rows = [
        (doc_id, text)
        for doc_id, text, _, hit_positions, _, _ in brute_force(rows, items)
        if not hit_positions
    ]
    clean_df = drop_contaminated(
        create_corpus(spark, rows), create_corpus(spark, items, ITEMS_SCHEMA), options
    )
    assert 10 < len(clean_rows) < len(rows) - 10
    assert clean_df.columns == create_corpus(spark, rows).columns
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        create_corpus(spark, clean_rows)
    )


def test_removes_contaminated_spans_from_text(spark):
    docs_df = create_corpus(
        spark, [(1, "Größe: What is, two PLUS two? Four."), (2, None)]
    )
    clean_df = remove_contaminated_spans(
        docs_df, create_corpus(spark, [(1, "what is two plus two")], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(clean_df) == [(1, "Größe: Four.", 5), (2, "", 0)]


def test_empty_tables(spark):
    docs_df = create_corpus(spark, [(1, "a b")])
    empty_df = create_corpus(spark, [])
    assert collect_contamination(docs_df, create_corpus(spark, [], ITEMS_SCHEMA)) == [
        (1, "a b", 2, [], 0, [])
    ]
    assert (
        collect_contamination(
            empty_df, create_corpus(spark, [(1, "a b")], ITEMS_SCHEMA)
        )
        == []
    )
