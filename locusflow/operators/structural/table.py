"""Build the annotated structural variant table for loading into a variant database."""

from pyspark.sql import DataFrame

from locusflow.functions.cells import format_json_cell
from locusflow.functions.contigs import contig_number, is_x_specific
from locusflow.functions.genotypes import COUNT_COLUMNS, ZYGOSITIES, zygosity
from locusflow.functions.spans import browser_bin
from locusflow.operators.structural.describe import CONFIDENCE_INTERVAL_COLUMNS
from locusflow.options import SvOptions
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize

SV_COLUMNS = [
    *("release", "chromosome", "chromosome_no", "bin"),
    *("chromosome2", "chromosome_no2", "bin2", "pe_orientation"),
    *("start", "end", *CONFIDENCE_INTERVAL_COLUMNS),
    *("case_id", "set_id", "sv_uuid", "callers", "sv_type", "sv_sub_type", "info"),
    *(*COUNT_COLUMNS, "genotype"),
]
GENOMIC_ORDER = ["chromosome_no IS NULL", "chromosome_no", "start", "end", "sv_uuid"]

# Per-sample fields of the genotype JSON column, in output order.
GENOTYPE_FIELDS = {
    "amq": "int",
    "anc": "double",
    "cn": "int",
    "ft": "array<string>",
    "gq": "int",
    "gt": "string",
    "pc": "int",
    "pec": "int",
    "pev": "int",
    "src": "int",
    "srv": "int",
}

_SV_KEY = ["set_id", "sv_uuid"]
_SAMPLE_KEY = ["set_id", "sample_name"]


def summarize_samples(
    calls: DataFrame, members: DataFrame, options: SvOptions
) -> DataFrame:
    """Aggregate each SV's samples into the five zygosity counts and the ``genotype`` JSON column.

    ``calls`` holds rows from ``extract_sample_evidence`` with their mean depth. Normalised coverage
    reported by the caller takes precedence over the coverage track's value.
    """
    # Materialize so Spark knows whether it can broadcast this lookup and avoid shuffling the calls.
    males = materialize(
        members.filter("sex = 'male'").select(*_SAMPLE_KEY, "sex"), "males"
    )
    calls_with_sex = calls.join(males, _SAMPLE_KEY, "left")
    is_haploid = (
        f"sex = 'male' AND {is_x_specific('release', 'chrom', 'start', options.par)}"
    )
    genotypes = derive(
        calls_with_sex,
        zygosity=zygosity("gt", is_haploid),
        anc="coalesce(anc, track_anc)",
        ft="if(size(ft) = 0, NULL, ft)",
    )
    entry = f"struct(sample_name, struct({', '.join(GENOTYPE_FIELDS)}))"
    return summarize(
        genotypes,
        _SV_KEY,
        genotype=format_json_cell(
            f"map_from_entries(sort_array(collect_list({entry})))"
        ),
        **{f"num_{name}": f"int(count_if(zygosity = '{name}'))" for name in ZYGOSITIES},
    )


def build_sv_table(
    merged_svs: DataFrame, sample_summary: DataFrame, options: SvOptions
) -> DataFrame:
    """Join merged SVs to the output of ``summarize_samples`` and return the ``SV_COLUMNS``.

    ``merged_svs`` must already have a ``callers`` column.
    """
    info = """struct(
        affected_carriers AS affectedCarriers,
        background_carriers AS backgroundCarriers,
        if(sv_type = 'BND', chromosome2, NULL) AS chr2,
        if(sv_type = 'BND', pos2, NULL) AS pos2,
        unaffected_carriers AS unaffectedCarriers)"""
    span_bin = browser_bin("start", "`end`")
    second_locus = "start + 1" if options.compat else "pos2"
    return derive(
        merged_svs.join(sample_summary, _SV_KEY, "left"),
        chromosome="chrom",
        chromosome_no=contig_number("chrom"),
        bin=span_bin,
        chromosome_no2=contig_number("chromosome2"),
        bin2=f"if(sv_type = 'BND', {browser_bin(second_locus, second_locus)}, {span_bin})",
        sv_sub_type="sv_type",
        info=format_json_cell(info),
        genotype="coalesce(genotype, '{}')",
        **{name: f"coalesce({name}, 0)" for name in COUNT_COLUMNS},
    ).selectExpr(*SV_COLUMNS)
