"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from locusflow.llm import jaccard
from locusflow.llm.jaccard import JoinOptions, drop_near_duplicates, jaccard_join
from locusflow.llm.token_groups import TokenGroup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE,
    create_corpus,
    apply_random_edits,
    sort_rows,
    lower,
    assign_random_ids,
    random_words,
    collect_sorted_tuples,
)

TINY_GROUP_OPTIONS = JoinOptions(group_members=4, group_tokens=600, bucket_size=512)


def brute_force(rows, options=JoinOptions()):
    def extract_shingles(text):
        words = NON_WHITESPACE.findall(lower(text))
        width = options.shingle_words
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = {
        doc_id: extract_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    link_counts, component_ids = dict.fromkeys(shingle_sets, 0), {
        doc_id: doc_id for doc_id in shingle_sets
    }
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and overlap >= options.exact_threshold * (
            len(left) + len(right) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return sort_rows(
        (i, len(extract_shingles(text)), component_ids.get(i), link_counts.get(i, 0))
        for i, text in rows
    )


def generate_near_duplicate_texts(rng):
    cluster_base = random_words(rng, 120)
    boilerplate = random_words(rng, 70)
    chain = random_words(rng, 500)
    texts = [apply_random_edits(rng, cluster_base, n % 4) for n in range(70)]
    texts += [boilerplate + random_words(rng, n % 25) for n in range(50)]
    texts += [chain[pos : pos + 100] for pos in range(0, 400, 9)]
    for n in range(30):
        original = random_words(rng, 5 + 8 * n) + boilerplate[: n * 2]
        texts += [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(3)]
    # These texts have the same prefix and length but fall below the similarity threshold.
    shared_prefix = random_words(rng, 54)
    texts += [shared_prefix + random_words(rng, 10) for _ in range(4)]
    texts += [
        ["a"],
        ["A"],
        ["a", "b"],
        ["a", "b"],
        ["b", "a"],
        ["ha"] * 5,
        ["ha"] * 50,
        ["ha"] * 4,
    ]
    return [" ".join(words) for words in texts] + [
        "\n".join(cluster_base).upper(),
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    "options", [JoinOptions(), TINY_GROUP_OPTIONS, JoinOptions(2, 0.5, group_members=8)]
)
def test_join_matches_brute_force_regardless_of_grouping(spark, options):
    rng = random.Random(options.group_members)
    rows = assign_random_ids(rng, generate_near_duplicate_texts(rng))
    assert collect_sorted_tuples(
        jaccard_join(create_corpus(spark, rows), options)
    ) == brute_force(rows, options)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    long_doc = random_words(rng, 200_000)
    boundary_doc = random_words(rng, 14)
    isolated_text = " ".join(random_words(rng, 30))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 900)),
    ]
    # Sharing 8 of 10 shingles is exactly at the threshold; 6 of 8 is below it.
    rows = assign_random_ids(rng, texts) + [
        (100 + n, " ".join(boundary_doc[:n])) for n in (10, 12, 14)
    ]
    return [
        *rows,
        rows[-1],
        rows[-2],
        (200, isolated_text),
        (200, isolated_text),
        (None, isolated_text),
        (None, "one"),
    ]


def test_join_handles_edge_case_rows(spark, odd_rows):
    result = collect_sorted_tuples(jaccard_join(create_corpus(spark, odd_rows)))
    assert result == brute_force(odd_rows)
    assert {
        (110, 6, 110, 0),
        (112, 8, 112, 1),
        (114, 10, 112, 1),
        (200, 26, 200, 0),
    } <= set(result)


@pytest.mark.parametrize("options", [JoinOptions(), JoinOptions(group_members=4)])
def test_deduplication_keeps_smallest_doc_id_per_component(spark, odd_rows, options):
    rows = odd_rows + list(
        enumerate(generate_near_duplicate_texts(random.Random(7)), 1000)
    )
    canonical_ids = {component_id for _, _, component_id, _ in brute_force(rows)}
    deduped_df = drop_near_duplicates(create_corpus(spark, rows), options)
    assert deduped_df.columns == create_corpus(spark, rows).columns
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        create_corpus(spark, {row for row in rows if row[0] in canonical_ids})
    )


def test_deduplicating_dense_cluster_compares_linear_number_of_group_pairs(spark):
    rng = random.Random(8)
    original = random_words(rng, 400)
    rows = [
        (i, " ".join([*original[:i], f"edit{i}", *original[i + 1 :]]))
        for i in range(400)
    ]
    with patch.object(
        jaccard, "_links_between", wraps=jaccard._links_between
    ) as links_spy:
        deduped_df = drop_near_duplicates(
            create_corpus(spark, rows), JoinOptions(group_members=4)
        )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    n_groups = links_spy.call_args.args[1].count()
    assert n_groups > 90
    assert sum(call.args[0].count() for call in links_spy.call_args_list) < 5 * n_groups


def test_counts_links_in_dense_cluster_without_comparing_all_group_pairs(spark):
    rng = random.Random(9)
    original = random_words(rng, 400)
    # A few copies have enough edits that they match only part of the cluster.
    texts = [apply_random_edits(rng, original, n) for n in [2] * 300 + [8, 9, 10, 11]]
    rows = assign_random_ids(rng, [" ".join(words) for words in texts + texts[:30]])
    with patch.object(
        jaccard, "_links_between", wraps=jaccard._links_between
    ) as links_spy:
        result = collect_sorted_tuples(
            jaccard_join(create_corpus(spark, rows), JoinOptions(group_members=3))
        )
    assert result == brute_force(rows)
    assert any(0 < n_links < 300 for *_, n_links in result)
    n_pairs, n_groups = (df.count() for df in links_spy.call_args.args[:2])
    assert n_groups > 80
    assert n_pairs < 5 * n_groups


@pytest.mark.parametrize("ends", [("0L AS a", "id AS b"), ("id AS a", "0L AS b")])
def test_skewed_group_pairs_are_spread_across_partitions(spark, ends):
    groups_df = spark.range(2001).selectExpr(
        "id AS group_id",
        *(f"array(id) AS {name}" for name in ("ids", "copies", "labels")),
        "array(20000L) AS sizes",
        *(f"binary('') AS {name}" for name in ("tokens", "holders")),
    )
    joined_df = jaccard._with_group_contents(
        spark.range(1, 2001).selectExpr(*ends), groups_df
    )
    rows = joined_df.selectExpr(
        "queries.ids[0] + group.ids[0]", "spark_partition_id()"
    ).collect()
    assert sorted(other_group_id for other_group_id, _ in rows) == list(range(1, 2001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2000 / 3


def test_empty_table(spark):
    assert collect_sorted_tuples(jaccard_join(create_corpus(spark, []))) == []


def test_group_is_pruned_when_its_token_union_rules_out_a_match():
    def make_group(*token_sets):
        return TokenGroup.of(
            [np.array(tokens, np.uint64) for tokens in token_sets],
            np.array([len(tokens) for tokens in token_sets]),
        )

    indexed_group = make_group(range(10), range(2, 12))
    assert indexed_group.links_from(make_group(range(9)), Fraction(4, 5)).tolist() == [
        [True, False]
    ]
    indexed_group.holders = None
    assert not indexed_group.links_from(make_group(range(5, 15)), Fraction(4, 5)).any()
