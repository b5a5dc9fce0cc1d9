"""Queries for the effects of small variants on transcripts and genes.

Each query runs on the distinct alleles and joins its result back to all matching records.
"""

from pyspark.sql import DataFrame, SparkSession

from locusflow.operators import effects, genes
from locusflow.operators.hgvs import IS_SNV, with_hgvs_c, with_hgvs_p
from locusflow.operators.keyed import ALLELE_KEY, RECORD_ALLELE_KEY, join_by_allele
from locusflow.operators.transcripts import GENE_SOURCES, find_nearest_transcripts
from locusflow.plans.small_variants import SmallVariants
from locusflow.queries import OPTIONS
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize
from locusflow.sources.inputs import Inputs

_TRANSCRIPT_KEY = ["gene_source", "accession"]


def _load_variants(spark: SparkSession, folder: str) -> SmallVariants:
    return SmallVariants(Inputs.from_parquet(spark, folder), OPTIONS)


def _get_alleles_and_transcripts(variants: SmallVariants) -> list[DataFrame]:
    """Return distinct alleles and transcripts, omitting sequences (only coding effects need them)."""
    return run_concurrently(
        lambda: variants.distinct, lambda: variants.assembly.segmented
    )


def _join_to_records(
    variants: SmallVariants, per_allele: DataFrame, *columns: str
) -> DataFrame:
    records = variants.alleles.selectExpr(*RECORD_ALLELE_KEY, *ALLELE_KEY)
    return join_by_allele(records, per_allele.selectExpr(*ALLELE_KEY, *columns)).drop(
        *ALLELE_KEY
    )


def transcript_overlap_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each allele to the transcripts within 5 kb and compute its distance to their exons."""
    variants = _load_variants(spark, folder)
    pairs = effects.join_alleles_to_transcripts(*_get_alleles_and_transcripts(variants))
    return _join_to_records(
        variants, pairs, *_TRANSCRIPT_KEY, "gene_id", "inside", "exon_dist"
    )


def nearest_transcript_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest transcript to each intergenic allele, separately for each gene source."""
    variants = _load_variants(spark, folder)
    nearest = find_nearest_transcripts(*_get_alleles_and_transcripts(variants))
    return _join_to_records(variants, nearest, *_TRANSCRIPT_KEY, "gene_id", "exon_dist")


def region_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each allele-transcript pair by region: flank, UTR, intron, splice site or CDS."""
    variants = _load_variants(spark, folder)
    pairs = effects.join_alleles_to_transcripts(*_get_alleles_and_transcripts(variants))
    terms_expr = effects.term_list("region_terms", sorted(effects.EFFECT_TERMS))
    return _join_to_records(
        variants,
        effects.with_region_terms(pairs),
        *_TRANSCRIPT_KEY,
        f"{terms_expr} AS effects",
    )


def coding_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the protein effect of each allele in a coding sequence."""
    variants = _load_variants(spark, folder)
    pairs = effects.get_coding_pairs(*variants.distinct_with_transcripts())
    return _join_to_records(
        variants, pairs, *_TRANSCRIPT_KEY, "coding_effect AS effect"
    )


def hgvs_cdna(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HGVS cDNA notation of each allele for each nearby transcript."""
    variants = _load_variants(spark, folder)
    pairs = effects.join_alleles_to_transcripts(*_get_alleles_and_transcripts(variants))
    return _join_to_records(variants, with_hgvs_c(pairs), *_TRANSCRIPT_KEY, "hgvs_c")


def hgvs_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HGVS protein notation of each SNV for each nearby transcript."""
    variants = _load_variants(spark, folder)
    alleles, transcripts = variants.distinct_with_transcripts()
    snvs = alleles.filter(f"{IS_SNV} AND reference != alternative")
    pairs = with_hgvs_p(effects.predict_effects(snvs, transcripts))
    return _join_to_records(variants, pairs, *_TRANSCRIPT_KEY, "hgvs_p")


def hgvs_protein_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HGVS protein notation of each coding indel and multi-nucleotide variant.

    Returns one row per allele and transcript, with ``effect``, ``hgvs_c`` and ``hgvs_p``.
    """
    variants = _load_variants(spark, folder)
    alleles, transcripts = variants.distinct_with_transcripts()
    non_snvs = alleles.filter(f"NOT {IS_SNV} AND reference != alternative")
    pairs = with_hgvs_p(with_hgvs_c(effects.get_coding_pairs(non_snvs, transcripts)))
    return _join_to_records(
        variants, pairs, *_TRANSCRIPT_KEY, "coding_effect AS effect", "hgvs_c", "hgvs_p"
    )


def worst_effect_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Select the transcript with the most severe effect for each allele and gene."""
    variants = _load_variants(spark, folder)
    pairs = effects.predict_effects(*variants.distinct_with_transcripts())
    return _join_to_records(
        variants,
        genes.select_most_severe_per_gene(pairs),
        *("gene_source", "gene_id", "accession", "severity"),
        f"{effects.term_list('terms')} AS effects",
        "exon_dist",
    )


def gene_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each allele's RefSeq and Ensembl genes, so that every gene is reported once."""
    variants = _load_variants(spark, folder)
    alleles, transcripts = variants.distinct_with_transcripts()
    gene_effects = genes.select_most_severe_per_gene(
        effects.predict_effects(alleles, transcripts)
    )
    annotations = genes.build_gene_annotations(
        genes.pair_genes(gene_effects, find_nearest_transcripts(alleles, transcripts))
    )
    id_columns = [
        f"{source}_{name}"
        for source in GENE_SOURCES
        for name in ("gene_id", "transcript_id")
    ]
    per_allele = materialize(
        annotations.selectExpr(*ALLELE_KEY, "gene_key", *id_columns), "genes"
    )
    annotated = genes.join_genes(variants.alleles, per_allele)
    return annotated.selectExpr(*RECORD_ALLELE_KEY, "gene_key", *id_columns)


def gene_xref_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group gene IDs connected by cross-references to find ambiguous mappings."""
    return genes.group_cross_referenced_genes(
        Inputs.from_parquet(spark, folder)["transcript_exons"]
    )
