"""Allele pathogenicity prediction, trained on ClinVar labels."""

from pyspark.sql import DataFrame

from locusflow.functions.sequence import is_bases, upper_bases
from locusflow.models.training import fit_and_score
from locusflow.operators.effects import (
    DAMAGING_SEVERITY_THRESHOLD,
    EFFECT_TERMS,
    has_term,
    predict_effects,
    severity,
)
from locusflow.operators.keyed import ALLELE_KEY, CONTIG
from locusflow.operators.lookups import MAX_FREQUENCY, lookup_catalogue_values
from locusflow.operators.normalize import normalize_alleles
from locusflow.plans.assembly import Assembly
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.scratch import materialize

_LABEL_EXPR = r"""CASE
    WHEN pathogenicity RLIKE r'(?i)\A(likely )?pathogenic\z' THEN 1
    WHEN pathogenicity RLIKE r'(?i)\A(likely )?benign\z' THEN 0 END"""

_FEATURES = {
    "log_frequency": f"log10(greatest({MAX_FREQUENCY}, 1e-6D))",
    "unseen": f"coalesce({MAX_FREQUENCY}, 0D) = 0",
    "is_indel": "length(reference) != length(alternative)",
    "near_gene": "terms IS NOT NULL",
    "log_exon_dist": "log10(1 + coalesce(exon_dist, 10000))",
    "loss_of_function": has_term(
        "terms", *EFFECT_TERMS[: EFFECT_TERMS.index("missense_variant")]
    ),
    "damaging": f"{severity('terms')} <= {DAMAGING_SEVERITY_THRESHOLD}",
    "splice_region": has_term("terms", "splice_region_variant"),
    "synonymous": has_term("terms", "synonymous_variant"),
}


def score_pathogenicity(
    clinvar: DataFrame, assembly: Assembly, catalogues: DataFrame, model_path: str
) -> DataFrame:
    """Fit a model to ClinVar alleles, save it to ``model_path``, and return a ``score`` per allele.

    ``clinvar`` is the output of ``get_latest_clinvar_alleles``. Features use only an allele's
    bases, population frequencies and transcript effects, so the model also applies to alleles
    that are not in ClinVar.
    """
    labelled = clinvar.selectExpr(
        *CONTIG,
        "start AS pos",
        "ref",
        "alt",
        f"{upper_bases('ref')} AS reference",
        f"{upper_bases('alt')} AS alternative",
        f"{_LABEL_EXPR} AS label",
    )
    is_sequence = f"{is_bases('ref')} AND {is_bases('alt')}"
    normalized = materialize(
        normalize_alleles(labelled.filter(is_sequence), assembly.genome), "clinvar"
    )
    alleles = normalized.selectExpr(*ALLELE_KEY, "end").distinct()
    effects = summarize(
        predict_effects(alleles, assembly.transcripts),
        ALLELE_KEY,
        terms="bit_or(terms)",
        exon_dist="min(exon_dist)",
    )
    frequencies = lookup_catalogue_values(alleles, catalogues)
    annotated = normalized.join(effects, ALLELE_KEY, "left").join(
        frequencies, ALLELE_KEY, "left"
    )
    model_input = union_all([annotated, labelled.filter(f"NOT ({is_sequence})")])
    scored = fit_and_score(
        derive(model_input, start="pos"),
        [*CONTIG, "start", "ref", "alt"],
        _FEATURES,
        model_path,
    )
    return scored.drop("predicted")
