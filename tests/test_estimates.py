"""Tests that approximate queries and principal components stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from locusflow.analytics import duplicates
from locusflow.analytics.ancestry import ancestry_components
from locusflow.analytics.duplicates import find_duplicate_samples
from locusflow.plans.cohort import COHORT_SCHEMA
from locusflow.runtime.frames import create_local_dataframe
from tests.comparison import collect_dicts
from tests.naive.alleles import frequency_join, genotype_recode, normalize_alleles
from tests.naive.cohort import CARRIER_ZYGOSITIES, case_set_upsert
from tests.naive.values import ALLELE, AUTOSOMES, group_by, index_by, get_key


def test_approx_depth_quantiles_are_within_rank_tolerance(results, tables):
    calls = group_by(
        [call for call in genotype_recode(tables) if call["dp"] > 0],
        "file_id",
        "sample_name",
    )
    actual = index_by(
        results["approx_depth_quantiles"].to_pylist(), "file_id", "sample_name"
    )
    assert actual.keys() == calls.keys()
    for sample, row in actual.items():
        depths = sorted(call["dp"] for call in calls[sample])
        assert row["n_calls"] == len(depths)
        for name, quantile in (("dp_p05", 0.05), ("dp_p50", 0.5), ("dp_p95", 0.95)):
            ranks = range(
                bisect_left(depths, row[name]) + 1, bisect_right(depths, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * len(depths)) for rank in ranks)
                <= 0.01 * len(depths) + 1
            )


def test_approx_distinct_allele_counts_are_within_five_percent(results, tables):
    groups = group_by(normalize_alleles(tables), "release", "chrom")
    groups |= {
        (*key, "ALL"): rows
        for key, rows in group_by(normalize_alleles(tables), "release").items()
    }
    actual = index_by(
        results["approx_distinct_alleles"].to_pylist(), "release", "chrom"
    )
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        assert actual[key]["n_rows"] == len(rows)
        assert actual[key]["approx_alleles"] == pytest.approx(
            len(group_by(rows, *ALLELE)), rel=0.05, abs=2
        )


def test_approx_recurrent_alleles_finds_heavy_hitters_among_rare_alleles(
    results, tables
):
    rare_rows = [row for row in frequency_join(tables) if row["max_frequency"] < 0.01]
    totals = Counter(row["release"] for row in rare_rows)
    counts = Counter(get_key(row, ALLELE) for row in rare_rows)
    actual = {
        get_key(row, ALLELE): row["approx_count"]
        for row in results["approx_recurrent_alleles"].to_pylist()
    }
    assert all(
        n == counts[allele] >= 2 + 0.0001 * totals[allele[0]]
        for allele, n in actual.items()
    )
    assert all(
        allele in actual
        for allele, n in counts.items()
        if n >= 2 + 0.0002 * totals[allele[0]]
    )


def assert_leading_components(dosages, rows):
    common_dosages = dosages[:, (dosages > 0).sum(axis=0) >= max(2, len(dosages) / 20)]
    centred = common_dosages - common_dosages.mean(axis=0)
    scores = np.array([[row["pc1"], row["pc2"]] for row in rows])
    assert {row["n_markers"] for row in rows} == {common_dosages.shape[1]}

    loadings = np.linalg.lstsq(centred, scores)[0]
    np.testing.assert_allclose(centred @ loadings, scores, atol=1e-8)
    assert np.linalg.norm(loadings, 2) <= 1 + 1e-8
    optimal_variance = np.linalg.svd(centred, compute_uv=False)[:2] ** 2
    explained_variance = (scores**2).sum(axis=0)
    assert (explained_variance.cumsum() >= 0.97 * optimal_variance.cumsum()).all()


def test_ancestry_components_have_near_optimal_explained_variance(results, tables):
    actual = group_by(results["ancestry_components"].to_pylist(), "release")
    for release, calls in group_by(case_set_upsert(tables), "release").items():
        sample_index = {
            get_key(row, ("case_id", "sample_name")): i
            for i, row in enumerate(actual[release])
        }
        allele_index = {allele: i for i, allele in enumerate(group_by(calls, *ALLELE))}
        assert sample_index.keys() == group_by(calls, "case_id", "sample_name").keys()
        dosages = np.zeros((len(sample_index), len(allele_index)))
        for call in calls:
            if call["chrom"] in AUTOSOMES and call["zygosity"] in CARRIER_ZYGOSITIES:
                cell = (
                    sample_index[call["case_id"], call["sample_name"]],
                    allele_index[get_key(call, ALLELE)],
                )
                dosages[cell] = 2 if call["zygosity"] == "hom_alt" else 1
        assert_leading_components(dosages, actual[release])


def create_cohort(spark, dosages):
    """Build a cohort DataFrame with one single-sample case per row of the dosage matrix."""
    zygosities = ["hom_ref", "het", "hom_alt"]
    rows = [
        (
            case,
            case,
            "GRCh37",
            "1",
            marker + 1,
            "A",
            "C",
            [dict(sample_name="s", zygosity=zygosities[dosage])],
        )
        for (case, marker), dosage in np.ndenumerate(dosages)
        if dosage or marker == 0
    ]
    return create_local_dataframe(spark, rows, COHORT_SCHEMA)


@pytest.mark.parametrize(
    "shape", [(120, 200), (3, 40), (30, 2)], ids=["noise", "few samples", "few markers"]
)
def test_ancestry_handles_random_and_low_rank_input(spark, tmp_path, shape):
    dosages = np.random.default_rng(1).integers(0, 3, shape)
    scores_df = ancestry_components(
        create_cohort(spark, dosages), str(tmp_path / "markers")
    )
    assert_leading_components(dosages, collect_dicts(scores_df.orderBy("case_id")))
    weights = np.array(
        spark.read.parquet(str(tmp_path / "markers"))
        .select("weight1", "weight2")
        .collect()
    )
    np.testing.assert_allclose(weights.T @ weights, np.eye(2), atol=1e-8)


def test_ancestry_scores_are_zero_for_two_samples(spark, tmp_path):
    scores_df = ancestry_components(
        create_cohort(spark, np.array([[1, 2, 1], [2, 1, 0]])),
        str(tmp_path / "markers"),
    )
    assert [
        tuple(row) for row in scores_df.select("n_markers", "pc1", "pc2").collect()
    ] == [(2, 0, 0)] * 2


def test_finds_duplicate_samples_at_exact_jaccard_threshold(spark):
    rng = random.Random(3)
    dosages = np.zeros((63, 400), dtype=int)
    for pair in range(30):
        markers = rng.sample(range(400), 100)
        dosages[2 * pair, markers] = 1
        dosages[2 * pair + 1, markers[: 80 - pair % 2]] = 2
    dosages[60] = dosages[0]

    actual = {
        (row.case_a, row.case_b): row.jaccard
        for row in find_duplicate_samples(create_cohort(spark, dosages)).collect()
    }
    assert actual == {(case, case + 1): 0.8 for case in range(0, 60, 4)} | {
        (0, 60): 1.0,
        (1, 60): 0.8,
    }


def test_lsh_pairs_large_profiles_only_when_similar(spark):
    # Profiles 2k and 2k + 1 share 16,000 of their 20,000 distinct alleles; other pairs are disjoint.
    profiles_df = spark.range(40 * 18_000).selectExpr(
        "id % 40 AS profile",
        "concat(id % 40 DIV 2, ':', id DIV 40 + id % 2 * 2000) AS allele",
    )
    pairs_df = duplicates._find_lsh_candidates(
        duplicates._build_minhash_sketches(profiles_df), 1_000_000, 0.8
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, a + 1) for a in range(0, 40, 2)
    ]


def test_splitting_skewed_bucket_preserves_all_pairs(spark):
    buckets_df = spark.range(700).selectExpr(
        "id AS profile", "if(id < 600, -1, id DIV 2) AS bucket"
    )
    assert duplicates._pairs_in_buckets(buckets_df).count() == 600 * 599 // 2 + 50
