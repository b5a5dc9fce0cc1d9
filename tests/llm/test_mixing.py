"""Test min-cost flow against exhaustive search, and source mixing against its targets."""

import random
from collections import Counter
from itertools import product

import pytest

from locusflow.llm.mixing import Mixer
from locusflow.llm.quotas import compute_capped_targets, min_cost_flow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NON_WHITESPACE,
    create_corpus,
    sort_rows,
    collect_sorted_tuples,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_capped_targets_redistribute_excess_within_source_limits():
    targets = compute_capped_targets(
        {"a": 5, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 50, "c": 99, "d": 9}, 100
    )
    assert targets == {"a": 10, "b": 50, "c": 40, "d": 0}
    assert compute_capped_targets({"a": 1, None: 1}, {"a": 0, None: 5}, 100) == {
        "a": 0,
        None: 5,
    }


@pytest.mark.parametrize("seed", range(60))
def test_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 2) for _ in range(3)]
    quotas = {s: rng.randint(0, 4) for s in "abc"}
    pool_sources = [rng.sample("abc", rng.randint(1, 2)) for _ in sizes]

    def score_flows(flows):
        if any(
            sum(flow.get(source, 0) for flow in flows) > quotas[source]
            for source in quotas
        ):
            return -1, 0
        pool_totals = [sum(flow.values()) for flow in flows]
        return sum(pool_totals), -sum(
            word_idx // size + 1
            for n, size in zip(pool_totals, sizes)
            for word_idx in range(n)
        )

    candidate_flows = [
        [
            dict(zip(sources, amounts))
            for amounts in product(range(5), repeat=len(sources))
            if sum(amounts) <= 2 * size
        ]
        for sources, size in zip(pool_sources, sizes)
    ]
    flows = min_cost_flow(sizes, pool_sources, quotas, max_epochs=2, steps_per_epoch=1)
    assert all(flow in candidates for flow, candidates in zip(flows, candidate_flows))
    assert score_flows(flows) == max(map(score_flows, product(*candidate_flows)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    sources = ["big"] * 6 + ["Zeta", "é", None, ""]
    rows = [(i, "word " * rng.randint(1, 60), rng.choice(sources)) for i in range(1500)]
    rows += [(-1 - i, text, "big") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        rows[0],
        rows[0],
        (None, "no id", "é"),
        (2000, "w " * 300_000, "long"),
        (2001, None, "void"),
    ]


def test_sampling_whole_documents_approximates_source_targets(spark, rows):
    mixer = Mixer(create_corpus(spark, rows, SCHEMA))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(NON_WHITESPACE.findall(text or ""))
    assert list(mixer.source_sizes().items()) == [
        (s, sizes[s]) for s in ("", "Zeta", "big", "long", "void", "é", None)
    ]

    weights = {"": 1, "Zeta": 5, "big": 5, "void": 1, "é": 2, None: 0.5}
    selection = mixer.select(weights, share=0.1).collect()
    assert Counter(row.doc_id for row in selection) == Counter(row[0] for row in rows)
    targets = {row.uses[0].source: row.uses[0].target for row in selection}
    assert sum(targets.values()) == pytest.approx(0.1 * sizes.total())
    assert (targets["Zeta"], targets["long"], targets["void"]) == (
        2 * sizes["Zeta"],
        0,
        0,
    )
    for source, target in targets.items():
        source_rows = [
            row for row in selection if row.uses[0].source == source and row.size
        ]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 60
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)


def test_selection_is_deterministic_per_seed_and_mix_matches_selection(spark, rows):
    docs_df = create_corpus(spark, rows, SCHEMA)
    mixer = Mixer(docs_df)
    weights = {source: 1 for *_, source in rows} | {"long": 60}
    selection = collect_sorted_tuples(mixer.select(weights).select("doc_id", "copies"))
    reordered_mixer = Mixer(create_corpus(spark, rows[::-1], SCHEMA).repartition(5))
    assert (
        collect_sorted_tuples(
            reordered_mixer.select(weights).select("doc_id", "copies")
        )
        == selection
    )
    assert (
        collect_sorted_tuples(mixer.select(weights, seed=1).select("doc_id", "copies"))
        != selection
    )

    copies_by_id = dict(selection)
    mixed_df = mixer.mix(weights)
    assert set(copies_by_id.values()) == {0, 1, 2}
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_tuples(mixed_df) == sort_rows(
        row
        for row in collect_sorted_tuples(docs_df)
        for _ in range(copies_by_id[row[0]])
    )


def test_assigns_multi_source_documents_to_minimise_repetition(spark):
    memberships = [["a"], ["b", "a", "a"], [], None]
    rows = [(i, "ten words " * 5, memberships[i % 4]) for i in range(400)]
    docs_df = create_corpus(
        spark, rows, "doc_id bigint, text string, tags array<string>"
    )
    selection = (
        Mixer(docs_df, sources="tags").select({"a": 1, "b": 1}, share=0.5).collect()
    )
    allocations = {
        (row.doc_id % 4, tuple((use.source, use.copies) for use in row.uses))
        for row in selection
    }
    assert allocations == {
        (0, (("a", 1),)),
        (1, (("a", 0), ("b", 1))),
        (2, ()),
        (3, ()),
    }


def test_accepts_empty_table_and_rejects_too_many_pools(spark, rows):
    mixer = Mixer(create_corpus(spark, [], SCHEMA))
    assert (
        collect_sorted_tuples(mixer.select({}))
        == collect_sorted_tuples(mixer.mix({}))
        == []
    )
    with pytest.raises(ValueError):
        Mixer(create_corpus(spark, rows, SCHEMA), max_pools=3)
