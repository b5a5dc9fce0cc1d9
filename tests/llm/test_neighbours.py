"""Test multi-index hashing and k-NN against brute-force Hamming distances and inner products."""

import numpy as np
import pytest

from locusflow.llm import neighbours
from locusflow.llm.hamming import Encoder, MultiIndex
from locusflow.llm.neighbours import (
    IndexOptions,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpora import create_corpus, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("radius", [0, 3, 4, 13, 27, 64])
def test_probe_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flip_mask = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(flip_mask ^ (rng.random(64) < 0.5), axis=1).view(np.uint16)
    for query in codes[:5]:
        actual = np.concatenate(list(MultiIndex(codes).probe(query, lambda: radius)))
        within_radius = np.bitwise_count(codes ^ query).sum(axis=1) <= radius
        assert sorted(actual) == np.flatnonzero(within_radius).tolist()


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (1000, 64)
    )
    planes = Encoder.fit(points, 64, 20, 0.97, 0).planes
    assert planes.T @ planes == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(points @ planes).mean() > 1.1 * np.abs(points).mean()


def random_vectors(distribution):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 200 if distribution == "wide" else 48))
    if distribution == "clustered":
        return rng.normal(size=(30, 48)).repeat(100, axis=0) + 0.4 * noise + 1
    return (
        noise * rng.lognormal(0, 0.7, (3000, 1))
        if distribution == "uneven norms"
        else noise
    )


@pytest.mark.parametrize("shape", ["shapeless", "clustered", "uneven norms", "wide"])
def test_meets_recall_target_and_returns_exact_scores(spark, shape):
    points = random_vectors(shape).astype(np.float32).astype(float)
    vectors_df = create_corpus(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    options = IndexOptions(sample_rows=1000, shard_rows=1600, block_rows=60)
    neighbours_df = find_nearest_neighbours(vectors_df, queries_df, 20, options)
    rows = sorted(map(tuple, neighbours_df.collect()))
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 21)
    ]

    inner_products = points @ points.T
    np.fill_diagonal(inner_products, -np.inf)
    assert [score for *_, score in rows] == pytest.approx(
        [inner_products[q, v] for q, _, v, _ in rows]
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    kth_best_scores = np.sort(inner_products, axis=1)[:, -20]
    recall = np.mean(
        [inner_products[q, v] >= kth_best_scores[q] for q, _, v, _ in rows]
    )
    assert recall >= 0.95
    assert measure_recall(
        neighbours_df, vectors_df, queries_df, 20, options
    ) == pytest.approx(recall)


@pytest.fixture
def reranked(spark, monkeypatch):
    """Return an accumulator that counts the exact inner products computed by Spark tasks."""
    accumulator = spark.sparkContext.accumulator(0)
    inner_products = neighbours._inner_products

    def counting_inner_products(vectors, query):
        accumulator.add(len(vectors))
        return inner_products(vectors, query)

    monkeypatch.setattr(neighbours, "_inner_products", counting_inner_products)
    return accumulator


def test_close_neighbours_reduce_reranking_even_when_spread_across_shards(
    spark, reranked
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(100, 64)).repeat(40, axis=0) + rng.normal(
        0, 0.25, (4000, 64)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_corpus(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, 20, IndexOptions(shard_rows=500)
    )
    assert len(neighbours_df.collect()) == 100 * 20
    assert 0 < reranked.value < 0.05 * 100 * 4000
    assert measure_recall(neighbours_df, vectors_df, queries_df) >= 0.95


def test_avoids_all_pairs_comparison_of_duplicate_vectors(spark, reranked):
    vectors_df = create_corpus(
        spark, [(i, [0.1, 0.7, 0.3]) for i in range(2000)], SCHEMA
    )
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 3
    ).collect()
    assert {row.vec_id for row in rows} == {0, 1, 2, 3}
    assert 0 < reranked.value <= 100 * 2 * 4


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    vectors_df = create_corpus(
        spark, [(i, [0.1, 0.7, 0.3]) for i in range(500)], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 3, IndexOptions(shard_rows=100)
    )
    assert [row[:3] for row in collect_sorted_tuples(neighbours_df)] == [
        (2, 1, 0),
        (2, 2, 1),
        (2, 3, 3),
    ]


def test_skips_invalid_rows_and_returns_all_remaining_candidates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-1.0, -2.0]), (2, [3.0]), (2, [3.0])]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = create_corpus(spark, rows, SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_tuples(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 1, -5.0)]


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    single_df = create_corpus(spark, [(0, [1.0])], SCHEMA)
    empty_df = create_corpus(spark, [], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            collect_sorted_tuples(find_nearest_neighbours(vectors_df, queries_df)) == []
        )
