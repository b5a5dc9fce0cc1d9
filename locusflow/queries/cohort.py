"""Cohort-wide queries for candidate variants, allele frequencies and quality control."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusflow.analytics import (
    ancestry,
    duplicates,
    estimates,
    inheritance,
    population,
    quality,
)
from locusflow.analytics.common import find_damaged_genes, filter_rare_alleles
from locusflow.operators.genotypes import explode_calls, with_calls
from locusflow.operators.headers import POPULATION_KINDS
from locusflow.operators.keyed import ALLELE_COLUMNS
from locusflow.operators.pedigrees import collect_samples_by_file
from locusflow.operators.transcripts import transcript_models
from locusflow.plans.assembly import Assembly
from locusflow.plans.cohort import CohortTable, cohort_rows, get_latest_case_variants
from locusflow.plans.small_variants import SmallVariants
from locusflow.plans.store import ALLELE_KINDS, catalogue_rows
from locusflow.plans.structural_variants import StructuralVariants
from locusflow.queries import OPTIONS, RECEIVED_BEFORE_CUTOFF, SV_OPTIONS
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize, new_scratch_path, write_and_read
from locusflow.sources.inputs import Inputs


def _current(spark: SparkSession, folder: str) -> SmallVariants:
    return get_latest_case_variants(Inputs.from_parquet(spark, folder), OPTIONS)


def _load_cohort_and_catalogues(
    spark: SparkSession, folder: str, kinds: Sequence[str]
) -> list[DataFrame]:
    """Load the cohort rows and the catalogue rows for the given kinds."""
    variants = _current(spark, folder)
    return run_concurrently(
        partial(cohort_rows, variants),
        partial(catalogue_rows, variants.inputs, kinds, variants.assembly),
    )


def _load_rare_damaging_variants(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the cohort rows for rare damaging alleles, along with their allele-to-gene mapping."""
    variants = _current(spark, folder)
    (alleles, transcripts), frequencies, _ = run_concurrently(
        variants.distinct_with_transcripts,
        partial(catalogue_rows, variants.inputs, POPULATION_KINDS, variants.assembly),
        lambda: variants.people,
    )
    qualifying_alleles = find_damaged_genes(
        filter_rare_alleles(alleles, frequencies), transcripts
    )
    qualifying_alleles = materialize(qualifying_alleles, "qualifying")
    return cohort_rows(variants, only=qualifying_alleles), qualifying_alleles


def case_set_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the call files into a cohort table by quarter and return its calls.

    For a resubmitted case, the newer set supersedes the older one regardless of arrival order.
    """
    inputs = Inputs.from_parquet(spark, folder)
    table = CohortTable(
        spark, new_scratch_path(spark, "cohort"), Assembly(inputs), OPTIONS
    )
    table.load_by_quarter(inputs)
    return explode_calls(table.read()).selectExpr(
        "case_id",
        "set_id",
        *ALLELE_COLUMNS,
        "sample_name",
        "gt",
        "ad",
        "dp",
        "gq",
        "zygosity"
    )


def rare_or_clinvar_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List the alleles carried by each family that are rare in gnomAD or present in ClinVar."""
    return inheritance.find_rare_or_clinical(
        *_load_cohort_and_catalogues(spark, folder, ALLELE_KINDS)
    )


def cohort_allele_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Write an in-house allele frequency table, counting each case once, and read it back."""
    frequencies = population.compute_allele_frequencies(
        cohort_rows(_current(spark, folder))
    )
    return write_and_read(frequencies, new_scratch_path(spark, "frequencies"))


def de_novo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find well-supported alleles that are present in a child and absent from both parents."""
    return inheritance.de_novo(cohort_rows(_current(spark, folder)))


def recessive_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rare alleles homozygous or hemizygous in a family's affected members and no others."""
    return inheritance.find_recessive(
        *_load_cohort_and_catalogues(spark, folder, POPULATION_KINDS)
    )


def compound_het_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Find genes in which a child has inherited a rare damaging allele from each parent."""
    return inheritance.find_compound_heterozygous(
        *_load_rare_damaging_variants(spark, folder)
    )


def deletion_second_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Find genes in which an individual has both an exon deletion and a rare damaging allele."""
    svs = StructuralVariants(Inputs.from_parquet(spark, folder), SV_OPTIONS)
    (cohort, qualifying_alleles), sv_alleles = run_concurrently(
        partial(_load_rare_damaging_variants, spark, folder), lambda: svs.described
    )
    models = transcript_models(svs.inputs["transcript_exons"])
    return inheritance.find_second_hits(cohort, qualifying_alleles, sv_alleles, models)


def gene_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Count affected and unaffected carriers of rare damaging alleles per gene."""
    return population.compute_gene_burden(*_load_rare_damaging_variants(spark, folder))


def clinvar_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases that need review because they carry an allele added by a ClinVar update."""
    variants = _current(spark, folder)
    previous_clinvar = catalogue_rows(
        variants.inputs.of_files(RECEIVED_BEFORE_CUTOFF), ["clinvar"]
    )
    current_clinvar = catalogue_rows(variants.inputs, ["clinvar"])
    new_alleles, _ = run_concurrently(
        lambda: materialize(
            population.find_new_clinvar_alleles(previous_clinvar, current_clinvar),
            "listed",
        ),
        lambda: variants.alleles,
    )
    return population.count_carriers(cohort_rows(variants, new_alleles))


def sample_qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each sample's calls: counts, transition-to-transversion ratio and mean depth."""
    return quality.compute_sample_metrics(cohort_rows(_current(spark, folder)))


def sample_sex_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sample's pedigree sex with the sex inferred from its X-chromosome calls."""
    return quality.check_sex(cohort_rows(_current(spark, folder)), OPTIONS.par)


def mendelian_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Mendelian error rate per trio to detect sample swaps and genotyping errors."""
    return quality.count_mendelian_errors(cohort_rows(_current(spark, folder)))


def sample_relatedness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise kinship within each family to validate its pedigree."""
    return quality.compute_relatedness(cohort_rows(_current(spark, folder)))


def duplicate_sample_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples from different cases with nearly identical allele sets."""
    return duplicates.find_duplicate_samples(cohort_rows(_current(spark, folder)))


def ancestry_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project each sample onto two principal components of common alleles and save the markers."""
    return ancestry.ancestry_components(
        cohort_rows(_current(spark, folder)), new_scratch_path(spark, "markers")
    )


def approx_distinct_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct alleles in the call files, per contig and overall."""
    return estimates.distinct_allele_counts(
        SmallVariants(Inputs.from_parquet(spark, folder)).alleles
    )


def approx_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper read-depth quantiles of each sample's calls."""
    variants = SmallVariants(Inputs.from_parquet(spark, folder))
    return estimates.depth_quantiles(
        explode_calls(
            with_calls(variants.split, collect_samples_by_file(variants.files))
        )
    )


def approx_recurrent_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Find alleles that are called frequently but are rare in the population catalogues."""
    variants = SmallVariants(Inputs.from_parquet(spark, folder))
    alleles, frequencies = run_concurrently(
        lambda: variants.alleles,
        partial(catalogue_rows, variants.inputs, POPULATION_KINDS, variants.assembly),
    )
    recurrent_alleles = estimates.recurrent_rare_alleles(alleles, frequencies)
    return recurrent_alleles.selectExpr(*ALLELE_COLUMNS, "n_calls AS approx_count")
