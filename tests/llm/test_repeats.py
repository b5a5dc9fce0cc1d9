"""Test substring deduplication against a brute-force reference that indexes every word window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from locusflow.llm import repeats
from locusflow.llm.exchange import BucketPlan
from locusflow.llm.tasks import BLOCK_BYTES, broadcast_value, select_id_and_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE,
    create_corpus,
    apply_random_edits,
    sort_rows,
    assign_random_ids,
    random_words,
    collect_sorted_tuples,
)


def brute_force(rows, window):
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed = NON_WHITESPACE.findall(text or ""), set()
        for pos in range(len(words) - window + 1) if doc_id is not None else ():
            if first_seen.setdefault(
                tuple(words[pos : pos + window]), (doc_id, pos)
            ) != (doc_id, pos):
                removed.update(range(pos, pos + window))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((doc_id, remaining_words, len(words), len(removed)))
    return sort_rows(results)


def collect_deduplicated(spark, rows, window, **options):
    result = repeats.remove_repeats(
        create_corpus(spark, rows), window, **options
    ).collect()
    return sort_rows(
        (i, NON_WHITESPACE.findall(text), *counts) for i, text, *counts in result
    )


def generate_texts_with_repeats(rng):
    passage = random_words(rng, 60)
    original = random_words(rng, 300)
    texts = [apply_random_edits(rng, original, n % 5) for n in range(25)]
    texts += [
        random_words(rng, n) + passage[n % 9 : 20 + n] + random_words(rng, n % 3)
        for n in range(60)
    ]
    texts += [
        ["ha"] * 500,
        ["ha"] * 21,
        ["ho", "hum"] * 90,
        passage * 3,
        passage[:19],
        passage[:20],
    ]
    texts += [[rng.choice("aaaaaaaab") for _ in range(400)] for _ in range(6)]
    return [" ".join(words) for words in texts] + [
        "\n\t".join(original),
        " ".join(original).upper(),
    ]


@pytest.mark.parametrize(
    ("window", "group_size"), [(20, 1 << 19), (20, 512), (3, 2048), (1, 2048)]
)
def test_removes_only_later_occurrences_regardless_of_group_size(
    spark, window, group_size
):
    rng = random.Random(window + group_size)
    rows = assign_random_ids(rng, generate_texts_with_repeats(rng))
    assert collect_deduplicated(
        spark, rows, window, group_size=group_size
    ) == brute_force(rows, window)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    long_text = " ".join(random_words(rng, 200_000))
    short_text = " ".join(random_words(rng, 40))
    rows = assign_random_ids(
        rng, [*EDGE_CASE_TEXTS, long_text, f"new {long_text[5000:]}"]
    )
    rows += [
        (100, short_text),
        (100, short_text),
        (101, short_text),
        (101, short_text),
        (None, short_text),
        (None, None),
    ]
    assert collect_deduplicated(spark, rows, 20) == brute_force(rows, 20)


def test_empty_table(spark):
    assert collect_deduplicated(spark, [], 20) == []


def test_repeat_is_reported_once_at_full_length(spark):
    passage = " ".join(random_words(random.Random(3), 50))
    rows = [
        (1, f"a {passage} b"),
        (2, f"c d {passage} e"),
        (3, f"{passage.rsplit(' ', 10)[0]} f"),
    ]
    assert collect_sorted_tuples(repeats.find_repeats(create_corpus(spark, rows))) == [
        (2, 2, 52),
        (3, 0, 40),
    ]


def test_partition_plan_extends_prefixes_to_avoid_common_word_skew(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"of the {word}" for word in random_words(rng, 200))
        for _ in range(100)
    ]
    plan = repeats._plan_partitions(
        select_id_and_text(create_corpus(spark, enumerate(texts))), 20, group_size=2048
    )
    suffixes = repeats._Suffixes(
        pa.record_batch({"doc_id": range(100), "text": texts}), 20
    )
    assert np.bincount(suffixes.groups(suffixes.firsts, plan)).max() < 2 * 2048


def test_leaf_partitioning_is_deterministic_on_retry_with_reordered_input(spark):
    text = " ".join(random_words(random.Random(5), 2000))
    broadcast_plan = broadcast_value(spark, BucketPlan(8, np.empty(0, np.uint64)))
    n_copies = 3 * BLOCK_BYTES // len(text)

    def collect_leaves(*range_args):
        docs = spark.range(*range_args, numPartitions=1).selectExpr(
            "id AS doc_id", f"'{text}' AS text", "X'02' AS marks"
        )
        return collect_sorted_tuples(repeats._build_leaves(docs, 20, broadcast_plan))

    assert collect_leaves(0, n_copies, 1) == collect_leaves(n_copies - 1, -1, -1) != []
