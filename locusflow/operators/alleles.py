"""Split VCF records into one row per alternative allele."""

from pyspark.sql import DataFrame

from locusflow.functions.contigs import (
    MAIN_CONTIG_PATTERN,
    normalize_contig,
    contig_number,
    strip_chr_prefix,
)
from locusflow.functions.sequence import is_bases, upper_bases
from locusflow.functions.text import is_full_match
from locusflow.operators.genome import GAP, Genome
from locusflow.operators.keyed import join_by_file
from locusflow.runtime.frames import derive, derive_once, summarize


def explode_alts(records: DataFrame) -> DataFrame:
    """Explode each record into one row per ALT, adding ``alt`` and a 1-based ``allele_no``."""
    alts = records.selectExpr(
        "*", "posexplode(split(alt_alleles, ',')) AS (allele_no, alt)"
    )
    return derive(alts, allele_no="allele_no + 1")


def sequence_alleles(records: DataFrame) -> DataFrame:
    """Return one row per ALT that is a base sequence, dropping the others without renumbering.

    ``chrom`` is normalised, and ``reference`` and ``alternative`` are uppercased.
    """
    alleles = derive_once(
        explode_alts(records).filter(is_bases("alt")),
        chrom=normalize_contig("chrom"),
        reference=upper_bases("ref_allele"),
        alternative=upper_bases("alt"),
    )
    return alleles.drop("ref_allele", "alt")


def split_alleles(
    records: DataFrame, call_files: DataFrame, contig_pattern: str = MAIN_CONTIG_PATTERN
) -> DataFrame:
    """Return the ``sequence_alleles`` of ``call_files`` on contigs matching ``contig_pattern``.

    Adds the file's ``release``, ``set_id`` and ``case_id``, plus the display columns ``chromosome``
    and ``chromosome_no``. The ``chr`` prefix is stripped from HG19 names, per GRCh37 convention.
    """
    files = call_files.selectExpr("file_id", "release", "build", "set_id", "case_id")
    filtered = join_by_file(
        records.filter(is_full_match("chrom", contig_pattern)), files
    )
    with_display_cols = derive(
        filtered,
        chromosome=f"if(build = 'HG19', {strip_chr_prefix('chrom')}, chrom)",
        chromosome_no=contig_number(normalize_contig("chrom")),
    )
    return sequence_alleles(with_display_cols).drop(
        "build", "vcf_id", "alt_alleles", "qual", "filters", "info"
    )


def aggregate_sites(
    records: DataFrame, call_files: DataFrame, contig_pattern: str = MAIN_CONTIG_PATTERN
) -> DataFrame:
    """Compute the site counts needed before reading calls, in one scan that skips the call data.

    Records on contigs matching ``contig_pattern`` are grouped by site. The rest are grouped by
    file and contig, and only those rows have a non-null ``file_id``.
    """
    matches_contig = is_full_match("chrom", contig_pattern)
    site_exprs = (
        f"if(wanted, {name}, NULL) AS {name}"
        for name in ("pos", "ref_allele", "alt_alleles")
    )
    with_release = join_by_file(
        derive(records, wanted=matches_contig), call_files.select("file_id", "release")
    )
    return summarize(
        with_release.selectExpr(
            *site_exprs, "release", "chrom", "if(wanted, NULL, file_id) AS file_id"
        ),
        ["pos", "release", "chrom", "ref_allele", "alt_alleles", "file_id"],
        n_records="count(*)",
    )


def skipped_contigs(sites: DataFrame) -> DataFrame:
    """Return record counts per file and excluded contig from the output of ``aggregate_sites``."""
    return sites.filter("file_id IS NOT NULL").select("file_id", "chrom", "n_records")


def check_reference_alleles(
    records: DataFrame, call_files: DataFrame, genome: Genome
) -> DataFrame:
    """Count the records per file whose REF matches the genome, mismatches, or cannot be checked.

    A high mismatch rate means the file was called against a different reference genome. A record
    cannot be checked if its REF overlaps a gap or an N in the genome.
    """
    ref_alleles = join_by_file(
        records, call_files.selectExpr("file_id", "release")
    ).selectExpr(
        "file_id",
        "line_no",
        "release",
        f"{normalize_contig('chrom')} AS chrom",
        "pos",
        f"{upper_bases('ref_allele')} AS reference",
    )
    ref_substring = (
        "substring(reference, CAST(piece_start - pos + 1 AS INT), length(piece))"
    )
    tile_checks = genome.pieces(
        ref_alleles, "pos", "pos + length(reference) - 1"
    ).selectExpr(
        "file_id",
        "line_no",
        "length(piece) = length(reference) AS whole",
        f"contains(piece, 'N') OR contains(piece, '{GAP}') AS unknown",
        f"piece != {ref_substring} AS differs",
    )
    # Records within one tile are pre-aggregated. Only the few that span tiles carry their line
    # number through the shuffle, so their per-tile results can be merged.
    outcomes = summarize(
        tile_checks,
        [
            "file_id",
            "if(whole, NULL, line_no) AS split_line",
            "whole AND unknown AS whole_unknown",
            "whole AND differs AS whole_differs",
        ],
        n="greatest(count_if(whole), 1L)",
        unknown="bool_or(unknown)",
        differs="bool_or(differs)",
    )
    counts = summarize(
        outcomes,
        ["file_id"],
        n_match="sum(if(NOT unknown AND NOT differs, n, 0))",
        n_mismatch="sum(if(NOT unknown AND differs, n, 0))",
        n_unknown="sum(if(unknown, n, 0))",
    )
    per_file = call_files.select("file_id").join(counts, "file_id", "left").fillna(0)
    return derive(
        per_file, mismatch_rate="try_divide(n_mismatch, n_match + n_mismatch)"
    )
