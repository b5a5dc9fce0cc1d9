"""Cohort-wide aggregations, such as allele frequencies and gene burden."""

from pyspark.sql import DataFrame

from locusflow.analytics.common import SAMPLE_KEY, filter_carrier_calls
from locusflow.functions.genotypes import CARRIER_COUNTS
from locusflow.operators.genotypes import explode_calls, with_genotype_counts
from locusflow.operators.keyed import ALLELE_KEY, ALLELE_COLUMNS, join_by_release
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize


def compute_allele_frequencies(cohort: DataFrame) -> DataFrame:
    """Compute the in-house frequency of each allele with at least one carrier.

    ``case_frequency`` is the fraction of the release's cases that have a carrier.
    """
    per_case = with_genotype_counts(cohort.filter("size(calls) > 0"))
    per_case = materialize(
        per_case.selectExpr("case_id", *ALLELE_KEY, *CARRIER_COUNTS), "counts"
    )
    totals = summarize(per_case, ["release"], n_all="count(DISTINCT case_id)")
    counts = summarize(
        per_case.filter(f"{' + '.join(CARRIER_COUNTS)} > 0"),
        ALLELE_COLUMNS,
        **{name: f"sum({name})" for name in CARRIER_COUNTS},
        allele_count="sum(num_het + 2 * num_hom_alt + num_hemi_alt)",
        n_cases="count(*)",
    )
    return derive(
        join_by_release(counts, totals), case_frequency="n_cases / n_all"
    ).drop("n_all")


def compute_gene_burden(cohort: DataFrame, qualifying_alleles: DataFrame) -> DataFrame:
    """Count the observed qualifying alleles per gene, and the cases and samples that carry them.

    ``qualifying_alleles`` maps alleles to the ``gene_id`` they qualify for.
    """
    sample_id = f"struct({', '.join(SAMPLE_KEY)})"
    return summarize(
        explode_calls(
            filter_carrier_calls(cohort).join(qualifying_alleles, ALLELE_KEY)
        ),
        ["release", "gene_id"],
        n_alleles="count(DISTINCT chrom, start, reference, alternative)",
        n_cases="count(DISTINCT case_id)",
        n_affected=f"count(DISTINCT {sample_id}) FILTER (WHERE affected)",
        n_unaffected=f"count(DISTINCT {sample_id}) FILTER (WHERE NOT affected)",
    )


def find_new_clinvar_alleles(
    old_clinvar: DataFrame, new_clinvar: DataFrame
) -> DataFrame:
    """Find the alleles added between two versions of the stored ClinVar table."""

    def select_allele_keys(clinvar: DataFrame) -> DataFrame:
        return clinvar.selectExpr(
            "release", "chrom", "start", "ref AS reference", "alt AS alternative"
        )

    return select_allele_keys(new_clinvar).join(
        select_allele_keys(old_clinvar), ALLELE_KEY, "left_anti"
    )


def count_carriers(cohort: DataFrame) -> DataFrame:
    """Count carriers per case and allele, omitting rows with no carriers."""
    return filter_carrier_calls(cohort).selectExpr(
        "case_id", *ALLELE_COLUMNS, "size(calls) AS n_carriers"
    )
