"""Explicit schemas for the input tables. Schema inference is never used."""

_SITE_SCHEMA = (
    "file_id bigint, line_no bigint, chrom string, pos bigint, vcf_id string, ref_allele string, "
    "alt_alleles string, qual double, filters string, info string"
)
_SITE_WITH_CALLS_SCHEMA = f"{_SITE_SCHEMA}, format_keys string, samples array<string>"
_CATALOGUE_ROW_SCHEMA = (
    "file_id bigint, line_no bigint, genome_release string, chromosome string, "
    "start_pos bigint, end_pos bigint"
)

INPUT_SCHEMAS = {
    "input_files": (
        "file_id bigint, kind string, set_id bigint, case_id bigint, genome_release string, "
        "file_rank int, file_path string, received_at timestamp, header_lines array<string>"
    ),
    "small_variant_records": _SITE_WITH_CALLS_SCHEMA,
    "sv_records": _SITE_WITH_CALLS_SCHEMA,
    "coverage_records": _SITE_WITH_CALLS_SCHEMA,
    "population_records": _SITE_SCHEMA,
    "clinvar_rows": f"{_CATALOGUE_ROW_SCHEMA}, reference string, alternative string, pathogenicity string",
    "hgmd_rows": f"{_CATALOGUE_ROW_SCHEMA}, variation_name string",
    "pedigree_rows": (
        "file_id bigint, line_no bigint, family_name string, sample_name string, "
        "father string, mother string, sex int, affected int"
    ),
    "genome_lines": "genome_release string, chrom string, start_pos bigint, bases string",
    "transcript_exons": (
        "accession string, genome_release string, gene_source string, gene_id string, "
        "alt_gene_id string, chrom string, strand string, cds_start bigint, cds_end bigint, "
        "exon_start bigint, exon_end bigint"
    ),
    "release_entries": "entry_no bigint, genome_release string, entry string",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string, sent_at timestamp",
}
