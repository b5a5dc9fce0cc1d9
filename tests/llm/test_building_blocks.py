"""Test tokenization, text blocks and the packed shuffle against pure Python references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.llm import arrays, exchange
from locusflow.llm.tasks import collect_at_most, iter_text_blocks, select_id_and_text
from locusflow.llm.words import ALPHANUMERIC_LOWER, SPACED, Words
from tests.llm import corpora

TEXTS = st.lists(st.none() | st.text("abAB \n\0.é😀", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts):
    for tokenization, expected in (
        (SPACED, [corpora.NON_WHITESPACE.findall(text or "") for text in texts]),
        (
            ALPHANUMERIC_LOWER,
            [corpora.ALPHANUMERIC.findall(corpora.lower(text)) for text in texts],
        ),
    ):
        words, all_words = Words(pa.array(texts, pa.string()), tokenization), sum(
            expected, []
        )
        assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
        assert words.single_spaced()[0].decode() == "".join(
            f"{word} " for word in all_words
        )
        hashes = words.hashes().tolist()
        assert (
            len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))
        )


def test_removing_word_spans_preserves_remaining_whitespace():
    texts = pa.array([" a\tb  c\nd e\n", "f g", None, "h i"])
    spans = [[(1, 2), (4, 9), (1, 3)], [(0, 2)], [(0, 1)], None]
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    cleaned_texts, n_removed = Words(texts, SPACED).without(pa.array(spans, spans_type))
    assert cleaned_texts.to_pylist() == [" a\td ", "", "", "h i"]
    assert n_removed.tolist() == [3, 2, 0, 0]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=5), st.integers(1, 300))
def test_blocks_preserve_rows_in_order_and_exceed_limit_by_at_most_one_row(
    batches, block_bytes
):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks(input_batches, block_bytes)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(
        block and len("".join(filter(None, block[:-1]))) < block_bytes
        for block in blocks
    )


@pytest.mark.parametrize(("fan_out", "n_partitions"), [(512, 20), (3, 20), (3, 9)])
def test_shuffle_colocates_equal_keys_for_any_fan_out_and_partition_count(
    spark, monkeypatch, fan_out, n_partitions
):
    monkeypatch.setattr(exchange, "MAX_PARTITIONS", n_partitions)
    assert (
        exchange.repartition_by_bucket(spark.range(1), "id", 20).rdd.getNumPartitions()
        == n_partitions
    )
    rng = random.Random(1)
    rows = corpora.assign_random_ids(
        rng, [" ".join(corpora.random_words(rng, 30, 900)) for _ in range(40)]
    )

    def build_entries(block):
        words = Words(block["text"], SPACED)
        keys = words.hashes()
        doc_ids = np.repeat(block["doc_id"].to_numpy(), words.counts)
        return (
            arrays.assign_buckets(keys, 20),
            doc_ids,
            arrays.ranges(0, words.counts),
            keys,
        )

    def count_duplicates(keys):
        counts = np.unique(keys, return_counts=True)[1]
        return np.repeat(counts - 1, counts)

    marks_df = exchange.mark_positions(
        select_id_and_text(corpora.create_corpus(spark, rows)),
        build_entries,
        count_duplicates,
        np.uint64,
        20,
        fan_out,
    )
    counts = Counter(word for _, text in rows for word in text.split())
    expected = {
        i: bytes(counts[w] - 1 for w in text.split()).rstrip(b"\0") for i, text in rows
    }
    assert dict(marks_df.collect()) == {
        i: marks for i, marks in expected.items() if marks
    }


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
