"""Filters for a family's candidate disease-causing variants, by mode of inheritance."""

from pyspark.sql import DataFrame

from locusflow.analytics.common import (
    RARE_FREQUENCY_THRESHOLD,
    SAMPLE_KEY,
    filter_carrier_calls,
    get_trio_calls,
)
from locusflow.functions.genotypes import is_carrier
from locusflow.operators.genotypes import explode_calls
from locusflow.operators.keyed import ALLELE_KEY, ALLELE_COLUMNS, RECORD_ALLELE_KEY
from locusflow.operators.lookups import MAX_FREQUENCY, with_catalogue_values
from locusflow.operators.structural.callers import extract_sample_evidence
from locusflow.operators.structural.effects import predict_transcript_effects
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize


def _is_ref_call(call: str) -> str:
    return f"{call}.zygosity IN ('hom_ref', 'hemi_ref')"


def _annotate_candidates(candidates: DataFrame, catalogues: DataFrame) -> DataFrame:
    candidates = materialize(candidates, "candidates")
    return with_catalogue_values(
        candidates, candidates.selectExpr(*ALLELE_KEY).distinct(), catalogues
    )


def find_rare_or_clinical(
    cohort: DataFrame,
    catalogues: DataFrame,
    af_threshold: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Find each case's alleles that are rare in gnomAD or listed in ClinVar, with ``carriers``."""
    candidates = filter_carrier_calls(cohort).selectExpr(
        "case_id", *ALLELE_COLUMNS, "calls.sample_name AS carriers"
    )
    return (
        _annotate_candidates(candidates, catalogues)
        .selectExpr(
            "case_id",
            *ALLELE_COLUMNS,
            "greatest(gnomad_exomes_frequency, gnomad_genomes_frequency) AS gnomad_frequency",
            "in_clinvar",
            "carriers",
        )
        .filter(f"gnomad_frequency < {af_threshold!r}D OR in_clinvar")
    )


def de_novo(
    cohort: DataFrame, min_depth: int = 10, min_quality: float = 20
) -> DataFrame:
    """Find alleles with one copy in a child and no supporting reads in either parent.

    All three calls must meet the minimum read depth and genotype quality.
    """
    conditions = ["child.zygosity IN ('het', 'hemi_alt')"]
    conditions += [
        f"{_is_ref_call(parent)} AND {parent}.ad = 0" for parent in ("father", "mother")
    ]
    conditions += [
        f"{role}.dp >= {min_depth} AND {role}.gq >= {min_quality}"
        for role in ("child", "father", "mother")
    ]
    return (
        get_trio_calls(cohort)
        .filter(" AND ".join(conditions))
        .selectExpr(
            "case_id",
            "child.sample_name",
            *ALLELE_COLUMNS,
            "child.gt",
            "child.ad",
            "child.dp",
        )
    )


def find_recessive(
    cohort: DataFrame,
    catalogues: DataFrame,
    af_threshold: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Find rare alleles homozygous or hemizygous in all affected and no unaffected members."""
    is_hom_or_hemi_alt = "c.zygosity IN ('hom_alt', 'hemi_alt')"
    is_segregating = (
        f"forall(calls, c -> c.affected IS NULL OR c.affected = ({is_hom_or_hemi_alt}))"
    )
    candidates = cohort.filter(
        f"exists(calls, c -> c.affected) AND {is_segregating}"
    ).selectExpr(
        "case_id",
        *ALLELE_COLUMNS,
        "size(filter(calls, c -> c.affected)) AS n_affected",
        "size(filter(calls, c -> NOT c.affected AND c.zygosity = 'het')) AS n_unaffected_het",
    )
    return (
        _annotate_candidates(candidates, catalogues)
        .selectExpr(*candidates.columns, f"{MAX_FREQUENCY} AS max_frequency")
        .filter(f"max_frequency < {af_threshold!r}D")
    )


def find_compound_heterozygous(
    cohort: DataFrame, qualifying_alleles: DataFrame
) -> DataFrame:
    """Find genes in which a child has both a paternal and a maternal qualifying allele.

    ``qualifying_alleles`` maps alleles to the ``gene_id`` they qualify for. An allele's parental
    origin is known if exactly one parent carries it and the other has a reference call.
    """
    origins = derive(
        get_trio_calls(cohort).filter("child.zygosity = 'het'"),
        paternal=f"{is_carrier('father.zygosity')} AND {_is_ref_call('mother')}",
        maternal=f"{is_carrier('mother.zygosity')} AND {_is_ref_call('father')}",
    )
    return summarize(
        origins.join(qualifying_alleles, ALLELE_KEY),
        ["case_id", "child.sample_name AS sample_name", "gene_id"],
        n_paternal="count_if(paternal)",
        n_maternal="count_if(maternal)",
    ).filter("n_paternal > 0 AND n_maternal > 0")


def find_second_hits(
    cohort: DataFrame,
    qualifying_alleles: DataFrame,
    svs: DataFrame,
    transcripts: DataFrame,
) -> DataFrame:
    """Find genes in which a sample has both a qualifying small variant and an exonic deletion.

    Either one alone looks like benign carrier status. ``svs`` holds normalized, unmerged SV calls.
    """
    join_key = ["set_id", "sample_name", "gene_id"]
    small_variant_counts = summarize(
        explode_calls(
            filter_carrier_calls(cohort).join(qualifying_alleles, ALLELE_KEY)
        ),
        ["case_id", *join_key],
        n_alleles="count(*)",
    )

    deletions = extract_sample_evidence(svs.filter("sv_type = 'DEL'")).filter(
        "contains(gt, '1')"
    )
    effects = predict_transcript_effects(
        deletions, transcripts.filter("gene_source = 'ensembl'"), flank=0
    )
    deletion_counts = summarize(
        effects.filter("effects[0] IN ('transcript_ablation', 'exon_loss_variant')"),
        join_key,
        n_deletion_calls=f"count(DISTINCT {', '.join(RECORD_ALLELE_KEY)})",
    )
    return small_variant_counts.join(deletion_counts, join_key).selectExpr(
        *SAMPLE_KEY, "gene_id", "n_alleles", "n_deletion_calls"
    )
