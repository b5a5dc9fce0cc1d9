"""Queries on structural variants: callers, evidence, merging, effects and exports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusflow.analytics.quality import compute_caller_concordance
from locusflow.analytics.sv_inheritance import infer_sv_origins
from locusflow.functions.text import is_in
from locusflow.operators.coverage import gene_coverage
from locusflow.operators.headers import POPULATION_KINDS
from locusflow.operators.keyed import CONTIG, RECORD_KEY, RECORD_ALLELE_KEY
from locusflow.operators.lookups import with_clinical_counts
from locusflow.operators.pedigrees import get_family_members
from locusflow.operators.structural import describe, recurrence
from locusflow.operators.structural.callers import (
    EVIDENCE_FIELDS,
    detect_callers,
    label_callers,
    extract_sample_evidence,
)
from locusflow.operators.structural.consequences import predict_coding_consequences
from locusflow.operators.structural.describe import IS_POINT
from locusflow.operators.structural.effects import (
    FEATURE_EFFECT_COLUMNS,
    FEATURE_EFFECT_ORDER,
    predict_transcript_effects,
)
from locusflow.operators.structural.merge import merge_calls
from locusflow.operators.transcripts import transcript_models
from locusflow.plans.output import Output
from locusflow.plans.store import catalogue_rows
from locusflow.plans.structural_variants import (
    DepthTracks,
    StructuralVariants,
    write_annotation,
)
from locusflow.queries import SV_OPTIONS
from locusflow.queries.store import tested_store
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize, new_scratch_path
from locusflow.sinks.parquet import write_by_set
from locusflow.sinks.reports import Reports
from locusflow.sinks.tsv import (
    SV_OPT_OUTS,
    export_feature_effects,
    export_svs,
    sv_layout,
)
from locusflow.sources.inputs import Inputs
from locusflow.sources.tsv import read_sv_tsv, read_tsv

_SV_KEY = ["set_id", "sv_uuid"]
_SPAN_COLUMNS = ["chrom AS chromosome", "start", "end", "sv_type"]
_DESCRIPTION_COLUMNS = [
    *("set_id", *_SPAN_COLUMNS, "alt", "chromosome2", "pos2", "pe_orientation"),
    *describe.CONFIDENCE_INTERVAL_COLUMNS,
    *describe.CARRIER_COLUMNS,
]


def _load_svs(spark: SparkSession, folder: str) -> StructuralVariants:
    return StructuralVariants(Inputs.from_parquet(spark, folder), SV_OPTIONS)


def _merged(svs: StructuralVariants, condition: str) -> DataFrame:
    """Merge the SV types selected by ``condition``; filtering is safe as types never cross-match."""
    return merge_calls(svs.identified.filter(condition), svs.checked_files, svs.options)


def caller_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each SV file's caller from its header."""
    files = Inputs.from_parquet(spark, folder)["input_files"]
    return detect_callers(files).select("file_id", "caller")


def caller_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each SV file with its caller and that caller's version."""
    svs = _load_svs(spark, folder)
    return label_callers(svs.checked_files, svs.inputs["sv_records"])


def sv_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SV record's verdict (accepted or an exclusion reason) and report exclusions."""
    svs = _load_svs(spark, folder)
    svs.report(Reports.in_scratch(spark))
    return svs.judged.selectExpr(*RECORD_KEY, "verdict")


def sv_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Derive SV types, loci, confidence intervals and carrier counts; quarantine unusable ALTs."""
    svs = _load_svs(spark, folder)
    svs.report(Reports.in_scratch(spark))
    return svs.described.selectExpr(*RECORD_ALLELE_KEY, *_DESCRIPTION_COLUMNS)


def bnd_mates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SVs plus generated mate records for breakends reported from only one side."""
    return _load_svs(spark, folder).with_mates.selectExpr(
        *RECORD_ALLELE_KEY, "is_mate", *_DESCRIPTION_COLUMNS
    )


def sv_assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential, UUID-formatted IDs to each set's SVs in input order."""
    with_ids = describe.assign_ids(_load_svs(spark, folder).with_mates, SV_OPTIONS)
    return with_ids.selectExpr(*RECORD_ALLELE_KEY, "is_mate", *_SV_KEY)


def sv_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Map each caller's per-sample fields to a common evidence schema."""
    svs = describe.filter_accepted_svs(
        describe.parse_sv_alleles(_load_svs(spark, folder).verdicts)
    )
    return extract_sample_evidence(svs).selectExpr(
        *RECORD_ALLELE_KEY, "sample_name", "caller", "gt", "ft", "gq", *EVIDENCE_FIELDS
    )


def sv_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Average each sample's read depth and mapping quality over every copy-number variant."""
    calls = _load_svs(spark, folder).copy_number_calls()
    return calls.selectExpr(
        *RECORD_ALLELE_KEY, "sample_name", "n_windows", "track_anc AS anc", "amq"
    )


def sv_merge_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each set's deletions, duplications, inversions and CNVs by reciprocal overlap."""
    merged = _merged(_load_svs(spark, folder), f"NOT {IS_POINT}")
    return merged.selectExpr(*_SV_KEY, *_SPAN_COLUMNS, "kept", "survivor_uuid")


def sv_merge_breakends(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each set's breakends and insertions by their distance at both loci."""
    return _merged(_load_svs(spark, folder), IS_POINT).selectExpr(
        *_SV_KEY,
        "chrom AS chromosome",
        "start",
        "chromosome2",
        "pos2",
        "sv_type",
        "kept",
        "survivor_uuid",
    )


def sv_caller_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merged SV's callers (its own first) and the number of calls merged into it."""
    return _load_svs(spark, folder).kept.selectExpr(
        *_SV_KEY, *_SPAN_COLUMNS, "callers", "n_absorbed"
    )


def sv_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Join every SV to the transcripts within 5 kb and predict its effect on each."""
    svs = _load_svs(spark, folder)
    with_mates, models = run_concurrently(
        lambda: svs.with_mates, lambda: svs.assembly.models
    )
    effects = predict_transcript_effects(
        describe.assign_ids(with_mates, SV_OPTIONS), models
    )
    return effects.selectExpr(
        *_SV_KEY, "gene_source", "accession", "gene_id", "effects"
    )


def sv_coding_consequences(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each SV's coding consequences for the transcripts it affects.

    Returns one row per SV and transcript, with the affected exons and codons, and ``consequences``
    such as truncation, frameshift, start or stop loss, or splice site disruption.
    """
    svs = _load_svs(spark, folder)
    with_ids, transcripts = run_concurrently(
        lambda: svs.identified, lambda: svs.assembly.transcripts
    )
    return predict_coding_consequences(with_ids, transcripts).selectExpr(
        *(
            *_SV_KEY,
            "gene_source",
            "accession",
            "gene_id",
            "sv_type",
            "first_exon",
            "last_exon",
        ),
        *("coding_bases", "first_codon", "last_codon", "consequences"),
    )


def sv_caller_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise SV concordance between callers that ran on the same sets."""
    svs = StructuralVariants(
        Inputs.from_parquet(spark, folder), replace(SV_OPTIONS, sequential_ids=False)
    )
    return compute_caller_concordance(svs.merged, svs.files)


def sv_background_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other cases with a match for each merged SV, to identify common events."""
    merged_svs = _merged(_load_svs(spark, folder), f"NOT {IS_POINT}").filter(
        "kept AND case_id IS NOT NULL"
    )
    spans = merged_svs.selectExpr(
        *_SV_KEY, "case_id", *CONTIG, "start", "end", "sv_type"
    )
    with_counts = recurrence.with_other_case_count(spans)
    return with_counts.selectExpr(
        *_SV_KEY, "case_id", "release", *_SPAN_COLUMNS, "n_other_cases"
    )


def sv_cohort_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the overlapping SV calls of all sets into a catalogue of recurrent events."""
    spans = _load_svs(spark, folder).described.filter(f"NOT {IS_POINT}")
    return recurrence.cluster_calls(spans).withColumnRenamed("chrom", "chromosome")


def sv_trio_inheritance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each child's merged SVs as de novo or inherited; list genes with affected exons."""
    svs = _load_svs(spark, folder)
    merged, models = run_concurrently(lambda: svs.merged, lambda: svs.assembly.models)
    members = get_family_members(svs.inputs["pedigree_rows"], svs.inputs["input_files"])
    return infer_sv_origins(merged, members, models.filter("gene_source = 'ensembl'"))


def sv_clinical_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ClinVar alleles and HGMD loci inside each deletion, duplication and CNV."""
    svs = _load_svs(spark, folder)
    spans = svs.described.filter(is_in("sv_type", describe.COPY_NUMBER_TYPES))
    with_counts = with_clinical_counts(
        spans, catalogue_rows(svs.inputs, ["clinvar", "hgmd"])
    )
    return with_counts.selectExpr(
        *RECORD_ALLELE_KEY, *_SPAN_COLUMNS, "n_clinvar", "n_hgmd"
    )


def gene_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report exon coverage per sample and Ensembl gene from the depth tracks."""
    inputs = Inputs.from_parquet(spark, folder)
    models = transcript_models(
        inputs["transcript_exons"].filter("gene_source = 'ensembl'")
    )
    return gene_coverage(DepthTracks(inputs).windows, models).selectExpr(
        "set_id",
        "sample_name",
        "gene_id",
        "n_exon_bases",
        "n_measured",
        "n_low",
        "mean_cv",
    )


def annotate_structural_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store, run the full SV pipeline, and return the merged, annotated SVs."""
    svs = _load_svs(spark, folder)
    output = Output(new_scratch_path(spark, "annotation"))
    run_concurrently(
        partial(tested_store, svs.inputs, POPULATION_KINDS, output),
        lambda: svs.kept,
        lambda: svs.depth_tracks,
    )
    annotated, _ = write_annotation(svs, output)
    return annotated


def annotate_sv_feature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per merged SV and gene, pairing RefSeq with Ensembl, and read them back."""
    effects = _load_svs(spark, folder).feature_effects()
    path = new_scratch_path(spark, "feature-effects")
    return write_by_set(effects, path, FEATURE_EFFECT_ORDER)


def _export_and_read_svs(
    spark: SparkSession, folder: str, opt_outs: tuple[str, ...]
) -> DataFrame:
    svs = _load_svs(spark, folder)
    path = f"{new_scratch_path(spark, 'svs')}.tsv"
    export_svs(svs.annotated(), svs.files, path, opt_outs)
    return read_tsv(spark, [path], sv_layout(opt_outs)).drop("document")


def sv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each set's merged SVs to TSV in genomic order and read back the raw values."""
    return _export_and_read_svs(spark, folder, opt_outs=())


def sv_export_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``sv_export``, but in the 18-column layout for consumers that opt out of newer features."""
    return _export_and_read_svs(spark, folder, SV_OPT_OUTS)


def feature_effects_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the gene effects of each set's merged SVs to TSV and read back the raw values."""
    svs = _load_svs(spark, folder)
    path = f"{new_scratch_path(spark, 'feature-effects')}.tsv"
    export_feature_effects(svs.feature_effects(), svs.files, path)
    return read_tsv(spark, [path], FEATURE_EFFECT_COLUMNS).drop("document", "row_no")


def sv_tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export the SVs in both layouts, and read them back as one typed row per SV and sample."""
    svs = _load_svs(spark, folder)
    annotated = materialize(svs.annotated(), "annotated")
    root = new_scratch_path(spark, "layouts")
    layouts = {f"{root}/full": (), f"{root}/legacy": SV_OPT_OUTS}
    run_concurrently(
        *(
            partial(export_svs, annotated, svs.files, *layout)
            for layout in layouts.items()
        )
    )
    parsed_svs = read_sv_tsv(spark, list(layouts))
    calls = parsed_svs.selectExpr("*", "explode(genotype) AS (sample_name, call)")
    return calls.selectExpr(
        "split_part(document, '/', -2) AS layout",
        *(
            *_SV_KEY,
            "sample_name",
            "case_id",
            "chromosome",
            "start",
            "end",
            "sv_type",
            "chromosome2",
        ),
        *("info.pos2", "num_het", "callers", "caller", "call.gt"),
        "coalesce(call.ft, array()) AS ft",
        *(
            f"call.{name}"
            for name in ("gq", "pec", "pev", "src", "srv", "cn", "anc", "amq", "pc")
        ),
    )
