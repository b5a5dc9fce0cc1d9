"""Build the annotated small-variant table for loading into a variant database."""

from pyspark.sql import DataFrame

from locusflow.functions.genotypes import COUNT_COLUMNS
from locusflow.functions.spans import browser_bin
from locusflow.operators.genes import join_genes
from locusflow.operators.genotypes import with_genotype_json, with_genotype_counts
from locusflow.operators.keyed import ALLELE_KEY
from locusflow.operators.lookups import FREQUENCY_COLUMNS, POPULATION_COLUMNS
from locusflow.operators.transcripts import GENE_SOURCES
from locusflow.runtime.frames import derive
from locusflow.runtime.scratch import materialize

_ROW_KEY_FIELDS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "allele_no": "int",
    "gene_key": "string",
}
_PER_SOURCE_FIELDS = {
    "gene_id": "string",
    "transcript_id": "string",
    "transcript_coding": "boolean",
    "hgvs_c": "string",
    "hgvs_p": "string",
    "effect": "array<string>",
    "exon_dist": "bigint",
}
_EXPORT_FIELDS = {
    "release": "string",
    "chromosome": "string",
    "chromosome_no": "int",
    "start": "bigint",
    "end": "bigint",
    "bin": "int",
    "reference": "string",
    "alternative": "string",
    "var_type": "string",
    "case_id": "bigint",
    "set_id": "bigint",
    "info": "string",
    "genotype": "string",
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    "in_clinvar": "boolean",
    **{
        name: "double" if name in FREQUENCY_COLUMNS else "int"
        for name in POPULATION_COLUMNS
    },
    **{
        f"{source}_{name}": dtype
        for source in GENE_SOURCES
        for name, dtype in _PER_SOURCE_FIELDS.items()
    },
}

SMALL_VARIANT_COLUMNS = list(_EXPORT_FIELDS)
SMALL_VARIANT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in (_ROW_KEY_FIELDS | _EXPORT_FIELDS).items()
)


def build_allele_annotations(
    catalogue_values: DataFrame, gene_annotations: DataFrame
) -> DataFrame:
    """Join and materialize ``lookup_catalogue_values`` and ``build_gene_annotations`` results.

    The calls are by far the largest table, so pre-joining these shuffles the calls once, not twice.
    """
    return materialize(
        gene_annotations.join(catalogue_values, ALLELE_KEY, "full"), "annotations"
    )


def build_variant_table(calls: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return one ``SMALL_VARIANT_SCHEMA`` row per called allele and gene.

    Takes the results of ``with_calls`` and ``build_allele_annotations``. A catalogue's columns are
    null if it has no match for the allele; use ``fill_missing_with_zero`` to fill them.
    """
    enriched_calls = derive(
        with_genotype_json(with_genotype_counts(calls)),
        bin=browser_bin("start", "`end`"),
        info="'{}'",
    )
    return join_genes(enriched_calls, annotations).selectExpr(
        *_ROW_KEY_FIELDS, *_EXPORT_FIELDS
    )
