"""Parse declarations, sample names and the genome build from input file headers."""

from pyspark.sql import DataFrame

from locusflow.functions import headers
from locusflow.functions.text import is_in
from locusflow.runtime.frames import derive

CALL_KINDS = ("small_variants", "sv")
POPULATION_KINDS = ("exac", "thousand_genomes", "gnomad_exomes", "gnomad_genomes")
VCF_KINDS = (*CALL_KINDS, "coverage", *POPULATION_KINDS)
KINDS_BY_VCF_TABLE = {
    "small_variant_records": ("small_variants",),
    "sv_records": ("sv",),
    "coverage_records": ("coverage",),
    "population_records": POPULATION_KINDS,
}


def filter_files_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Filter ``input_files`` to the given kinds and rename ``genome_release`` to ``release``."""
    return files.filter(is_in("kind", kinds)).withColumnRenamed(
        "genome_release", "release"
    )


def parse_header_lines(files: DataFrame) -> DataFrame:
    """Parse each VCF header line into a row with its key, value and declared metadata."""
    lines = filter_files_by_kind(files, *VCF_KINDS).selectExpr(
        "file_id", "posexplode(header_lines) AS (place, line)"
    )
    return lines.selectExpr(
        "file_id",
        "place + 1 AS header_no",
        f"{headers.header_key('line')} AS header_key",
        f"{headers.header_value('line')} AS header_value",
        f"{headers.declared_id('line')} AS declared_id",
        f"{headers.contig_length('line')} AS contig_length",
        f"if(startswith(line, '#CHROM'), {headers.parse_column_line_samples('line')}, NULL) AS samples",
    )


def check_builds(files: DataFrame, *kinds: str) -> DataFrame:
    """Return files of the given kinds with ``sample_names``, the header's ``build`` and ``ok``.

    ``ok`` is false if the build does not match the declared release, because every coordinate in
    the file would be misinterpreted. An unknown build is null and passes validation.
    """
    with_metadata = derive(
        filter_files_by_kind(files, *kinds),
        build=headers.genome_build("header_lines"),
        sample_names=headers.sample_names("header_lines"),
    )
    map_entries = ", ".join(
        f"'{build}', '{release}'" for build, release in headers.RELEASE_BY_BUILD.items()
    )
    return derive(
        with_metadata, ok=f"coalesce(map({map_entries})[build] = release, true)"
    )


def get_build_warnings(checked_files: DataFrame) -> DataFrame:
    """Return ``check_builds`` results that need manual review, with the reason in ``finding``."""
    return checked_files.filter("NOT ok OR build IS NULL").selectExpr(
        "file_id",
        "file_path",
        "release",
        "build",
        "if(ok, 'unknown_build', 'refused') AS finding",
    )
