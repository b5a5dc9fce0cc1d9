"""Tests for merging and counting structural variants: overlap chains, dense loci and edge cases."""

import random
from unittest.mock import patch

import pytest

from locusflow.operators.structural import merge, recurrence
from locusflow.operators.structural.merge import merge_calls
from locusflow.operators.structural.recurrence import (
    cluster_calls,
    with_other_case_count,
)
from locusflow.options import SvOptions
from locusflow.runtime.frames import create_local_dataframe
from locusflow.runtime.scratch import materialize
from tests.comparison import assert_frame_equals
from tests.naive.structural import cluster_svs, count_other_cases, merge_sequentially

BLOCK_SIZE = 2**22
SCHEMA = (
    "set_id bigint, case_id bigint, file_rank int, file_id bigint, line_no bigint, allele_no int, "
    "is_mate boolean, sv_uuid string, release string, chrom string, chromosome string, "
    "chromosome2 string, sv_type string, pe_orientation string, start bigint, end bigint, "
    "pos2 bigint"
)


def calls_of(spans):
    """Build SV calls from (sv_type, start, pos2, file_id) tuples, using file_id as the case ID."""
    return [
        dict(
            set_id=1,
            case_id=file_id,
            file_rank=file_id,
            file_id=file_id,
            line_no=line_no,
            allele_no=1,
        )
        | dict(
            is_mate=False,
            sv_uuid=f"{line_no:06d}",
            release="GRCh37",
            chrom="1",
            chromosome="1",
        )
        | dict(chromosome2="1", sv_type=sv_type, pe_orientation=None, start=start)
        | dict(end=start if sv_type == "BND" else pos2, pos2=pos2)
        for line_no, (sv_type, start, pos2, file_id) in enumerate(spans)
    ]


def create_calls_table(spark, calls):
    return materialize(
        create_local_dataframe(spark, [call.values() for call in calls], SCHEMA),
        "calls",
    )


def merged(spark, calls, **options):
    files_df = create_local_dataframe(
        spark, [(1, True)] * 2, "set_id bigint, ok boolean"
    )
    return merge_calls(
        create_calls_table(spark, calls), files_df, SvOptions(**options)
    ).select("sv_uuid", "kept", "survivor_uuid")


def generate_jittered_svs(seed, n_calls, types=("DEL",), n_files=4):
    rng = random.Random(seed)
    for _ in range(n_calls):
        length = rng.choice([1, 3, 16, 250, 1000, 6_000_000])
        start = BLOCK_SIZE - length // 4 + rng.randint(0, length // 2 + 3)
        yield (
            rng.choice(types),
            start,
            start + length - 1 + rng.randint(0, length // 2),
            rng.randrange(n_files),
        )


def test_merge_is_not_transitive(spark):
    calls = calls_of(
        [("DEL", 1000, 1999, 0), ("DEL", 1200, 2199, 1), ("DEL", 1400, 2399, 2)]
    )
    assert [
        row.survivor_uuid for row in merged(spark, calls).orderBy("sv_uuid").collect()
    ] == ["000000", "000000", "000002"]


def test_merges_long_overlap_chain_across_block_boundary(spark):
    calls = calls_of(
        ("DEL", BLOCK_SIZE + 200 * i, BLOCK_SIZE + 200 * i + 999, 0)
        for i in range(-1301, 1200)
    )
    assert_frame_equals(merged(spark, calls), merge_sequentially(calls))


@pytest.mark.parametrize(("min_overlap", "radius"), [(0.75, 50), (0.3, 0), (1.0, 400)])
def test_merges_dense_locus_on_block_boundary(spark, min_overlap, radius):
    calls = calls_of(
        generate_jittered_svs(1, 3000, types=("DEL", "DEL", "DEL", "BND", "INS"))
    )
    merged_df = merged(spark, calls, min_overlap=min_overlap, breakend_radius=radius)
    assert_frame_equals(merged_df, merge_sequentially(calls, min_overlap, radius))


@pytest.mark.parametrize("n_callers", [1, 3])
def test_dense_calls_without_conflicts_merge_in_one_pass(spark, n_callers):
    spans = [(300 * i + 1, 300 * i + 290) for i in range(12_000)]
    calls = calls_of(
        ("DEL", start + 5 * file_id, end, file_id)
        for file_id in range(n_callers)
        for start, end in spans
    )
    with patch.object(merge, "_sweep", wraps=merge._sweep) as sweep_spy:
        merged_rows = merged(spark, calls).collect()
    assert sweep_spy.call_count == 1
    assert len(merged_rows) == len(calls)
    assert all(
        int(row.survivor_uuid) == int(row.sv_uuid) % len(spans) for row in merged_rows
    )


@pytest.mark.parametrize(("min_overlap", "radius"), [(0.75, 50), (0.3, 0), (1.0, 400)])
def test_small_isolated_loci_merge_without_grid_sweep(spark, min_overlap, radius):
    calls = calls_of(
        (
            sv_type,
            start + 10 * BLOCK_SIZE * locus,
            pos2 + 10 * BLOCK_SIZE * locus,
            file_id,
        )
        for locus in range(10)
        for sv_type, start, pos2, file_id in generate_jittered_svs(
            locus, 100, types=("DEL", "DEL", "BND", "INS")
        )
    )
    with patch.object(merge, "_sweep", wraps=merge._sweep) as sweep_spy:
        merged_df = merged(
            spark, calls, min_overlap=min_overlap, breakend_radius=radius
        )
    assert sweep_spy.call_count == 0
    assert_frame_equals(merged_df, merge_sequentially(calls, min_overlap, radius))


def test_breakend_merging_can_be_disabled(spark):
    calls = calls_of(
        [
            ("BND", 10, 500, 0),
            ("BND", 10, 500, 1),
            ("DEL", 10, 500, 0),
            ("DEL", 10, 500, 1),
        ]
    )
    merged_rows = (
        merged(spark, calls, breakend_radius=None).orderBy("sv_uuid").collect()
    )
    assert [row.kept for row in merged_rows] == [True, True, True, False]


@pytest.mark.parametrize("min_overlap", [0.75, 0.9])
def test_other_case_count_is_exact(spark, min_overlap):
    calls = calls_of(generate_jittered_svs(2, 1200, n_files=300))
    counts_df = with_other_case_count(create_calls_table(spark, calls), min_overlap)
    assert_frame_equals(
        counts_df.select("sv_uuid", "n_other_cases"),
        count_other_cases(calls, min_overlap),
    )


def generate_common_deletion_calls(n_cases):
    rng = random.Random(4)
    return calls_of(
        ("DEL", 1 + rng.randrange(200_000), 1_000_000 + rng.randrange(200_000), case_id)
        for case_id in range(n_cases)
    )


def test_other_case_count_is_exact_at_dense_locus(spark):
    calls = generate_common_deletion_calls(1500)
    counts_df = with_other_case_count(create_calls_table(spark, calls)).select(
        "sv_uuid", "n_other_cases"
    )
    assert_frame_equals(counts_df, count_other_cases(calls))


@pytest.mark.parametrize("operator", [with_other_case_count, cluster_calls])
def test_comparisons_scale_subquadratically_with_calls_per_locus(spark, operator):
    def count_comparisons(n_cases):
        with patch.object(
            recurrence, "_touching", wraps=recurrence._touching
        ) as compare_spy:
            operator(create_calls_table(spark, generate_common_deletion_calls(n_cases)))
        return sum(call.args[0].count() for call in compare_spy.call_args_list)

    assert count_comparisons(8000) < 3 * count_comparisons(4000)


@pytest.mark.parametrize("min_overlap", [0.75, 0.96])
def test_clusters_match_connected_components(spark, min_overlap):
    chain = [
        ("DUP", 1 + 250 * i + i // 40, 1000 + 250 * i + i // 40, 0) for i in range(200)
    ]
    calls = calls_of([*generate_jittered_svs(3, 700), *chain])
    assert_frame_equals(
        cluster_calls(create_calls_table(spark, calls), min_overlap),
        cluster_svs(calls, min_overlap),
    )


@pytest.mark.parametrize(
    "options",
    [{"mate_mode": "yes"}, {"min_overlap": 0}, {"breakend_radius": -1}, {"flank": -1}],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        SvOptions(**options)
