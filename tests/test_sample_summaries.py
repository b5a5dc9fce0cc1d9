"""Tests that joining sample sex from the pedigree does not shuffle the per-sample calls."""

import re

from locusflow.operators.structural.table import GENOTYPE_FIELDS, summarize_samples
from locusflow.options import SvOptions
from locusflow.runtime.frames import derive


def test_join_to_small_pedigree_of_unknown_size_does_not_shuffle_calls(spark):
    pedigree_df = spark.range(2_000_000).selectExpr(
        "1L AS set_id",
        "string(id % 2) AS sample_name",
        "if(id % 2 = 0, 'male', 'female') AS sex",
    )
    calls_df = spark.range(3).selectExpr(
        *("id DIV 3 + 1 AS set_id", "'sv' AS sv_uuid", "string(id) AS sample_name"),
        *("'GRCh37' AS release", "'X' AS chrom", "5000000 AS start", "1D AS track_anc"),
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in GENOTYPE_FIELDS.items()
        ),
    )
    summary_df = summarize_samples(
        derive(calls_df, gt="'1/1'"), pedigree_df.distinct(), SvOptions()
    )
    assert [(row.num_hemi_alt, row.num_hom_alt) for row in summary_df.collect()] == [
        (1, 2)
    ]
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*sample_name", plan)
