"""Tests that MinHash collision rates track Jaccard similarity for sparse and dense sketches."""

import numpy as np
import pyarrow as pa
import pytest

from locusflow.analytics import duplicates


def compute_sketch(hashes):
    sorted_hashes = np.sort(hashes)
    _, min_indices = np.unique(
        sorted_hashes % duplicates._SKETCH_SLOTS, return_index=True
    )
    return sorted_hashes[min_indices]


@pytest.mark.parametrize("n_alleles", [10, 200, 50_000])
def test_band_collision_rate_matches_theoretical_probability(n_alleles):
    rng = np.random.default_rng(5)
    n_pairs = 20
    n_bands = 500
    n_exclusive = n_alleles // 10
    unions = rng.integers(-(2**63), 2**63, size=(n_pairs, n_alleles))
    sketches = [
        compute_sketch(subset)
        for union in unions
        for subset in (union[n_exclusive:], union[:-n_exclusive])
    ]
    batch = pa.record_batch({"profile": range(len(sketches)), "sketch": sketches})

    band_hashes = pa.Table.from_batches(
        duplicates._make_band_hasher(n_bands, 4)([batch])
    )
    buckets = band_hashes["bucket"].to_numpy().reshape(n_pairs, 2, n_bands)
    assert np.mean(buckets[:, 0] == buckets[:, 1]) == pytest.approx(0.8**4, abs=0.02)
    assert len(np.unique(buckets[:, 0])) == n_pairs * n_bands
