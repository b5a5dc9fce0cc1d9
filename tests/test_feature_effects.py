"""Tests that per-gene severity ranking and RefSeq/Ensembl pairing share one shuffle and sort."""

from locusflow.operators.structural.effects import feature_effects
from locusflow.runtime.frames import create_local_dataframe

SCHEMA = (
    "case_id bigint, set_id bigint, sv_uuid string, gene_source string, gene_id string, "
    "alt_gene_id string, accession string, coding boolean, effects array<string>"
)


def test_feature_effects_uses_single_shuffle_and_sort(spark):
    hits = [
        (None, 1, "a", "refseq", "7", None, "NM_1", True, ["intron_variant"]),
        (None, 1, "a", "refseq", "7", None, "NM_2", True, ["exon_variant"]),
        (None, 1, "a", "ensembl", "G1", None, "T1", True, ["intron_variant"]),
        (None, 1, "a", "ensembl", "G2", None, "T2", True, ["intron_variant"]),
        (None, 2, "a", "ensembl", "G1", None, "T3", True, ["exon_variant"]),
    ]
    effects_df = feature_effects(create_local_dataframe(spark, hits, SCHEMA))
    plan = effects_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
    actual = effects_df.select(
        "set_id", "ensembl_transcript_id", "refseq_transcript_id"
    ).collect()
    assert sorted(actual) == [(1, "T1", "NM_2"), (1, "T2", None), (2, "T3", None)]
