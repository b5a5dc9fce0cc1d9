"""Shared analysis helpers for selecting carriers, trios, and rare or damaging alleles."""

from pyspark.sql import DataFrame

from locusflow.functions.genotypes import is_carrier
from locusflow.operators.effects import (
    DAMAGING_SEVERITY_THRESHOLD,
    ADJACENT_FLANK,
    predict_effects,
    severity,
)
from locusflow.operators.keyed import ALLELE_KEY
from locusflow.operators.lookups import MAX_FREQUENCY, lookup_catalogue_values
from locusflow.runtime.frames import derive, summarize

RARE_FREQUENCY_THRESHOLD = 0.01
SAMPLE_KEY = ["case_id", "sample_name"]


def filter_carrier_calls(cohort: DataFrame) -> DataFrame:
    """Filter ``calls`` to carrier calls and drop rows that have none."""
    carriers = derive(cohort, calls=f"filter(calls, c -> {is_carrier('c.zygosity')})")
    return carriers.filter("size(calls) > 0")


def get_trio_calls(cohort: DataFrame) -> DataFrame:
    """Explode each cohort row to one row per trio, with ``child``, ``father`` and ``mother`` calls.

    A trio is a child and both pedigree parents, present as three distinct samples in the file.
    """
    has_distinct_members = "c.father != c.mother AND c.sample_name != c.father AND c.sample_name != c.mother"
    children = cohort.selectExpr(
        "*", f"explode(filter(calls, c -> {has_distinct_members})) AS child"
    )
    parent_calls = {
        parent: f"get(calls, int(array_position(calls.sample_name, child.{parent})) - 1)"
        for parent in ("father", "mother")
    }
    trios = derive(children, **parent_calls).drop("calls")
    return trios.filter("father IS NOT NULL AND mother IS NOT NULL")


def filter_rare_alleles(
    alleles: DataFrame,
    catalogues: DataFrame,
    af_threshold: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose allele frequency is below ``af_threshold`` in all population catalogues."""
    common_alleles = lookup_catalogue_values(
        alleles, catalogues.filter(f"af >= {af_threshold!r}D")
    )
    return alleles.join(
        common_alleles.filter(f"{MAX_FREQUENCY} >= {af_threshold!r}D"),
        ALLELE_KEY,
        "left_anti",
    )


def find_damaged_genes(alleles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return one row per allele and Ensembl ``gene_id`` whose protein or splice site it alters."""
    ensembl_transcripts = transcripts.filter("gene_source = 'ensembl'")
    effects = predict_effects(alleles, ensembl_transcripts, ADJACENT_FLANK)
    most_severe = summarize(
        effects, [*ALLELE_KEY, "gene_id"], severity=f"min({severity('terms')})"
    )
    return most_severe.filter(f"severity <= {DAMAGING_SEVERITY_THRESHOLD}").drop(
        "severity"
    )
