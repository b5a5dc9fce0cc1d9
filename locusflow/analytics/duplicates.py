"""Duplicate sample detection across cases, without an all-pairs comparison.

A sample's profile is the set of alleles it carries. Identical profiles are deduplicated first.
MinHash LSH (Broder 1997; Indyk and Motwani 1998) then generates candidate pairs, a small sketch
filters out false positives, and the exact Jaccard similarity is computed for the few that remain.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusflow.analytics.common import SAMPLE_KEY, filter_carrier_calls
from locusflow.operators.keyed import ALLELE_KEY
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.parallel import prepare_lookup_for_join, spread
from locusflow.runtime.scratch import materialize

_SKETCH_SLOTS = 4096
# Number of slots ranked per vectorized step, and number of profiles per output Arrow batch.
_SLOTS_PER_STEP, _PROFILES_PER_BATCH = 16, 256
_PROFILES_PER_TILE = 256
# The sketch estimates similarity with a standard error below 0.01.
_SKETCH_MARGIN = 0.1
# LSH false negative rate for a pair whose similarity is exactly at the threshold.
_MISS_RATE = 1e-4


def find_duplicate_samples(cohort: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Find sample pairs from different cases with a Jaccard similarity of at least ``min_jaccard``.

    Each pair has ``case_a < case_b``. ``n_shared`` and ``jaccard`` are exact, and pairs with
    identical profiles are never missed.
    """
    if not 0.5 < min_jaccard < 1:
        raise ValueError("min_jaccard must be between 0.5 and 1")
    allele_id = f"concat_ws(' ', {', '.join(ALLELE_KEY)})"
    sample_alleles = materialize(
        filter_carrier_calls(cohort)
        .selectExpr(
            "case_id",
            "explode(calls.sample_name) AS sample_name",
            f"{allele_id} AS allele",
        )
        .selectExpr(f"struct({', '.join(SAMPLE_KEY)}) AS sample", "allele"),
        "elements",
    )
    fingerprints = summarize(
        sample_alleles,
        ["sample"],
        n_alleles="count(*)",
        profile="bit_xor(xxhash64(allele))",
    )
    samples = materialize(fingerprints, "samples")
    representatives = summarize(samples, ["profile"], sample="min(sample)")
    profiles = sample_alleles.join(representatives, "sample").drop("sample")
    sketches = materialize(_build_minhash_sketches(profiles), "sketches")

    candidates = _find_lsh_candidates(sketches, samples.count(), min_jaccard)
    filtered_candidates = materialize(
        _filter_by_sketch_similarity(candidates, sketches, min_jaccard), "candidates"
    )
    similar_pairs = _compute_exact_jaccard(filtered_candidates, profiles).filter(
        f"jaccard >= {min_jaccard!r}D"
    )
    identical_pairs = samples.selectExpr(
        "profile AS a", "profile AS b", "n_alleles AS n_shared", "1D AS jaccard"
    ).distinct()
    swapped_pairs = similar_pairs.selectExpr("b AS a", "a AS b", "n_shared", "jaccard")

    def alias_samples(side: str) -> DataFrame:
        return samples.selectExpr(
            f"profile AS {side}",
            f"sample.case_id AS case_{side}",
            f"sample.sample_name AS sample_{side}",
        )

    pairs = (
        union_all([similar_pairs, swapped_pairs, identical_pairs])
        .join(alias_samples("a"), "a")
        .join(alias_samples("b"), "b")
    )
    return pairs.filter("case_a < case_b").selectExpr(
        "case_a", "sample_a", "case_b", "sample_b", "n_shared", "jaccard"
    )


def _build_minhash_sketches(profiles: DataFrame) -> DataFrame:
    """Compute each profile's allele count and the minimum allele hash in each non-empty slot."""
    hashed = profiles.selectExpr("profile", "xxhash64(allele) AS hash")
    slots = summarize(
        hashed,
        ["profile", f"{_sketch_slot('hash')} AS slot"],
        hash="min(hash)",
        n="count(*)",
    )
    hashes_by_slot = "sort_array(collect_list(struct(slot, hash))).hash"
    return summarize(slots, ["profile"], n_alleles="sum(n)", sketch=hashes_by_slot)


def _sketch_slot(allele_hash: str) -> str:
    return f"({allele_hash} & {_SKETCH_SLOTS - 1})"


def _find_lsh_candidates(
    sketches: DataFrame, n_samples: int, min_jaccard: float
) -> DataFrame:
    """Find profile pairs (``a``, ``b``) that match on all MinHash values in at least one band.

    Unrelated individuals share up to half their alleles. The band length is chosen so that a
    profile collides with about one unrelated profile per band, and the band count so that false
    negatives stay within ``_MISS_RATE``. Each MinHash value is the hash in the first non-empty slot
    under its own random permutation of the slots.
    """
    band_length = max(8, math.ceil(math.log2(n_samples + 1)))
    n_bands = math.ceil(math.log(_MISS_RATE) / math.log1p(-(min_jaccard**band_length)))
    buckets = (
        spread(sketches, "profile")
        .select("profile", "sketch")
        .mapInArrow(
            _make_band_hasher(n_bands, band_length), "profile bigint, bucket bigint"
        )
    )
    return _pairs_in_buckets(materialize(buckets, "buckets"))


def _make_band_hasher(n_bands: int, band_length: int) -> Callable:
    """Build a ``mapInArrow`` function that assigns each profile one LSH bucket per band.

    The function is self-contained, so executors do not need this package installed.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        n_permutations = n_bands * band_length
        # Each permutation orders the slots by their code times an odd factor. The factor's modular
        # inverse maps the minimum product back to its code, whose low bits are the slot index.
        codes = rng.integers(
            2**32 // _SKETCH_SLOTS, size=_SKETCH_SLOTS, dtype=np.uint32
        )
        codes = codes * np.uint32(_SKETCH_SLOTS) + np.arange(
            _SKETCH_SLOTS, dtype=np.uint32
        )
        factors = rng.integers(
            2**32, size=n_permutations, dtype=np.uint32
        ) | np.uint32(1)
        inverses = np.array(
            [pow(factor, -1, 2**32) for factor in factors.tolist()], np.uint32
        )
        weights = rng.integers(2**63, size=n_permutations, dtype=np.int64) | 1
        hashes_by_slot = np.zeros(_SKETCH_SLOTS, np.int64)

        def hash_bands(sketch: np.ndarray) -> np.ndarray:
            slots = sketch & (_SKETCH_SLOTS - 1)
            hashes_by_slot[slots] = sketch
            min_products = np.full(n_permutations, 2**32 - 1, np.uint32)
            for start in range(0, len(slots), _SLOTS_PER_STEP):
                products = codes[slots[start : start + _SLOTS_PER_STEP], None] * factors
                np.minimum(min_products, products.min(axis=0), out=min_products)
            min_hashes = hashes_by_slot[(min_products * inverses) & (_SKETCH_SLOTS - 1)]
            return (min_hashes * weights).reshape(n_bands, band_length).sum(axis=1)

        for batch in batches:
            for start in range(0, batch.num_rows, _PROFILES_PER_BATCH):
                profiles, sketches = batch.slice(start, _PROFILES_PER_BATCH).columns
                bucket_ids = np.concatenate(
                    [hash_bands(sketch.values.to_numpy()) for sketch in sketches]
                )
                profile_ids = np.repeat(profiles.to_numpy(), n_bands)
                yield pa.record_batch(
                    [profile_ids, bucket_ids], names=["profile", "bucket"]
                )

    return hash_partition


def _pairs_in_buckets(buckets: DataFrame) -> DataFrame:
    """Return the distinct profile pairs that share a bucket.

    Large buckets are split into tiles across tasks to limit skew in the self-join.
    """
    bucket_sizes = summarize(buckets, ["bucket"], n="count(*)").filter("n > 1")
    split_counts = bucket_sizes.selectExpr(
        "bucket", f"ceil(n / {_PROFILES_PER_TILE}) AS n_parts"
    )
    shared_buckets = materialize(
        buckets.join(prepare_lookup_for_join(split_counts), "bucket"), "shared-buckets"
    )
    left, right = (
        shared_buckets.selectExpr(
            "bucket",
            f"profile AS {side}",
            f"pmod(xxhash64(profile), n_parts) AS part_{side}",
            f"explode(sequence(0, n_parts - 1)) AS part_{other_side}",
        )
        for side, other_side in ("ab", "ba")
    )
    pairs = left.join(right.hint("merge"), ["bucket", "part_a", "part_b"])
    return pairs.filter("a < b").selectExpr("a", "b").distinct()


def _filter_by_sketch_similarity(
    pairs: DataFrame, sketches: DataFrame, min_jaccard: float
) -> DataFrame:
    for side in "ab":
        aliased_sketches = sketches.selectExpr(
            f"profile AS {side}", f"n_alleles AS n_{side}", f"sketch AS sketch_{side}"
        )
        pairs = pairs.join(aliased_sketches, side)
    n_slots = f"size(array_distinct(transform(concat(sketch_a, sketch_b), hash -> {_sketch_slot('hash')})))"
    estimated_jaccard = f"size(array_intersect(sketch_a, sketch_b)) / {n_slots}"
    filtered_pairs = pairs.filter(
        f"{estimated_jaccard} >= {min_jaccard - _SKETCH_MARGIN!r}D"
    )
    return filtered_pairs.drop("sketch_a", "sketch_b")


def _compute_exact_jaccard(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    alleles_a, alleles_b = (
        pairs.join(profiles.withColumnRenamed("profile", side), side).selectExpr(
            "a", "b", "n_a", "n_b", "allele"
        )
        for side in "ab"
    )
    shared_counts = summarize(
        alleles_a.join(alleles_b, ["a", "b", "allele"], "left_semi"),
        ["a", "b", "n_a", "n_b"],
        n_shared="count(*)",
    )
    return derive(shared_counts, jaccard="n_shared / (n_a + n_b - n_shared)").drop(
        "n_a", "n_b"
    )
