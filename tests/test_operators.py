"""Unit and property-based tests for the general-purpose operators."""

import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.functions.spans import browser_bin, shared_positions
from locusflow.functions.text import quote, to_double, to_int
from locusflow.operators.components import connected_components
from locusflow.operators.genome import Genome
from locusflow.operators.intervals import overlap_join
from locusflow.operators.keyed import with_row_number
from locusflow.operators.normalize import normalize_alleles
from locusflow.operators.range_totals import compute_range_totals
from locusflow.operators.regions import Region
from locusflow.options import AnnotationOptions, SvOptions
from locusflow.plans.small_variants import SmallVariants
from locusflow.plans.structural_variants import StructuralVariants
from locusflow.runtime.frames import create_local_dataframe
from locusflow.sources.inputs import Inputs
from locusflow.sources.schemas import INPUT_SCHEMAS
from tests.comparison import collect_dicts
from tests.naive.effects import components
from tests.naive.store import normalize
from tests.naive.values import group_by

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def evaluate_sql(spark, sql):
    return spark.sql(f"SELECT {sql}").first()[0]


@pytest.mark.parametrize(
    ("text", "integer", "decimal"),
    [
        ("12", 12, 12.0),
        ("-3", -3, -3.0),
        ("1.5", None, 1.5),
        ("1e-3", None, 0.001),
        ("3000000000", None, 3e9),
    ]
    + [
        (text, None, None)
        for text in ("", ".", " 1", "1\n", "1d", "NaN", "1e999", "it's")
    ],
)
def test_numbers_are_parsed_strictly(spark, text, integer, decimal):
    assert tuple(
        evaluate_sql(spark, f"({to_int(quote(text))}, {to_double(quote(text))})")
    ) == (integer, decimal)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (1, 131_072, 585),
        (1, 131_073, 73),
        (17_400_000, 17_700_000, 89),
        (249_239_891, 249_239_891, 2486),
        (1, 2**29 + 1, None),
    ],
)
def test_browser_bin_follows_ucsc_binning_scheme(spark, start, end, expected):
    assert evaluate_sql(spark, browser_bin(f"{start}L", f"{end}L")) == expected


def test_regions_ignore_commas_and_prefixes():
    assert Region.parse("chrM:1,000-2,000") == Region("chrM", 1000, 2000)
    assert sorted(Region.parse("chrM:1-2").spellings) == ["M", "MT", "chrM", "chrMT"]


@pytest.mark.parametrize(
    "text", ["6", "6:100", "6:a-b", ":1-2", "6:0-5", "6:9-8", "6:1-2-3"]
)
def test_malformed_regions_are_rejected(text):
    with pytest.raises(ValueError, match="malformed region"):
        Region.parse(text)


def random_spans(seed, n):
    rng = random.Random(seed)
    starts = (
        rng.choice([1, 4096, 2**18, 2**24, 2**29]) * rng.randint(0, 3)
        + rng.randint(-2, 2)
        for _ in range(n)
    )
    return [
        (start, start + rng.choice([0, 1, 4095, 2**18, 2**26 + 5000, 2**40]))
        for start in starts
    ]


def test_overlap_join_matches_brute_force(spark):
    left = random_spans(1, 60)
    right = random_spans(2, 60) + [(5, 4)]
    joined_df = overlap_join(
        create_local_dataframe(spark, left, "a bigint, b bigint"),
        create_local_dataframe(spark, right, "c bigint, d bigint"),
        ("a", "b"),
        ("c", "d"),
        on=(),
        bin_shift=22,
    )
    expected = [
        (a, b, c, d) for a, b in left for c, d in right if max(a, c) <= min(b, d)
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)


def test_range_totals_match_brute_force(spark):
    spans, items = (
        [(1, *span) for span in random_spans(seed, 80) if span[0] > 0]
        for seed in (3, 4)
    )
    items = [item for item in items if item[2] - item[1] < 2**30]
    totals_df = compute_range_totals(
        create_local_dataframe(spark, spans, "key int, start bigint, end bigint"),
        create_local_dataframe(
            spark, items, "key int, item_start bigint, item_end bigint"
        ),
        ["key"],
        {"bases": partial(shared_positions, "item_start", "item_end")},
    )
    expected = {
        (a, b): sum(max(0, min(b, d) - max(a, c) + 1) for _, c, d in items)
        for _, a, b in spans
    }
    assert (
        dict.fromkeys(expected, 0)
        | {(row.start, row.end): row.bases for row in totals_df.collect()}
        == expected
    )


def test_row_numbers_continue_across_chunks(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS team")
    numbered_df = with_row_number(df, "place", ["team"], "id DIV 64", ["id"])
    assert numbered_df.filter("place = id DIV 3 + 1").count() == 1000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    labelled_nodes = collect_dicts(
        connected_components(
            create_local_dataframe(
                spark, [*edges, (7, 7), (5000, 5000)], "a int, b int"
            )
        )
    )
    actual = [
        sorted(row["node"] for row in group)
        for group in group_by(labelled_nodes, "component").values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, components({node for edge in edges for node in edge}, edges))
    )


def normalize_to_input_columns(alleles_df, genome):
    return normalize_alleles(alleles_df, genome).selectExpr(
        "id", "release", "chrom", "start AS pos", "reference", "alternative"
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    bases=st.text("AACN", min_size=30, max_size=60),
    width=st.integers(1, 20),
    alleles=st.lists(
        st.tuples(st.integers(1, 62), *[st.text("AAC", min_size=1, max_size=6)] * 2),
        min_size=60,
        max_size=120,
        unique=True,
    ),
)
def test_normalization_matches_naive_implementation_and_is_idempotent(
    spark, bases, width, alleles
):
    genome = Genome.from_lines(
        create_local_dataframe(
            spark, [("r", "chr1", 1, bases.lower())], INPUT_SCHEMAS["genome_lines"]
        ),
        width,
    )
    rows = [(i, "r", "1", *allele) for i, allele in enumerate(alleles)]
    schema = "id int, release string, chrom string, pos bigint, reference string, alternative string"
    normalized_df = normalize_to_input_columns(
        create_local_dataframe(spark, rows, schema), genome
    )
    expected = [
        (i, "r", "1", *normalize(dict(enumerate(bases, 1)), *allele))
        for i, allele in enumerate(alleles)
    ]
    assert sorted(map(tuple, normalized_df.collect())) == expected
    assert (
        sorted(
            map(
                tuple,
                normalize_to_input_columns(
                    create_local_dataframe(spark, expected, schema), genome
                ).collect(),
            )
        )
        == expected
    )


def test_contig_pattern_is_configurable(spark, tables):
    variants = SmallVariants(
        Inputs.from_parquet(spark, tables.folder),
        AnnotationOptions(contig_pattern="X|chrX"),
    )
    assert [
        row.chrom for row in variants.split.select("chrom").distinct().collect()
    ] == ["X"]


def test_mate_mode_controls_breakend_count(spark, tables):
    def count_breakends(mode):
        svs = StructuralVariants(
            Inputs.from_parquet(spark, tables.folder), SvOptions(mate_mode=mode)
        )
        return svs.with_mates.filter("sv_type = 'BND' AND allele_no = 1").count()

    assert (
        count_breakends("false")
        < count_breakends("auto")
        < count_breakends("true")
        == 2 * count_breakends("false")
    )


def test_name_based_uuids_are_unique_across_sets_and_deterministic(
    spark, spark_with, tables
):
    def collect_uuids(session):
        svs_df = StructuralVariants(
            Inputs.from_parquet(session, tables.folder)
        ).identified
        return {
            row[:-1]: row.sv_uuid
            for row in svs_df.select(
                "file_id", "line_no", "allele_no", "is_mate", "sv_uuid"
            ).collect()
        }

    baseline_uuids = collect_uuids(spark)
    assert len(set(baseline_uuids.values())) == len(baseline_uuids)
    assert {len(uuid) for uuid in baseline_uuids.values()} == {36}
    assert collect_uuids(spark_with(NO_BROADCAST)) == baseline_uuids
