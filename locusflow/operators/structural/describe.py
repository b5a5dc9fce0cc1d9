"""Parse SV records into one row per structural variant and assign IDs."""

from pyspark.sql import DataFrame

from locusflow.functions import breakends
from locusflow.functions.contigs import normalize_contig
from locusflow.functions.info import info_list, info_subset, info_value
from locusflow.functions.text import (
    first_matching_label,
    is_in,
    is_missing,
    is_full_match,
    string_array,
    to_int,
    to_long,
)
from locusflow.operators.alleles import explode_alts
from locusflow.operators.keyed import LINE_BUCKET, join_by_file, with_row_number
from locusflow.operators.structural.callers import DELLY_METHOD_PREFIX
from locusflow.options import SvOptions
from locusflow.runtime.frames import derive, derive_once

SV_TYPES = ("DEL", "DUP", "INV", "INS", "CNV", "BND")
COPY_NUMBER_TYPES = ("DEL", "DUP", "CNV")
# Breakends and insertions are point events; the other types have a length to compare.
IS_POINT = "(sv_type IN ('BND', 'INS'))"

CONFIDENCE_INTERVAL_COLUMNS = [
    "start_ci_left",
    "start_ci_right",
    "end_ci_left",
    "end_ci_right",
]
CARRIER_COLUMNS = ["affected_carriers", "background_carriers", "unaffected_carriers"]

_INFO_KEYS = [
    "SVTYPE",
    "END",
    "CIPOS",
    "CIEND",
    "SVMETHOD",
    *map(str.upper, CARRIER_COLUMNS),
]


def classify_records(
    records: DataFrame, sv_files: DataFrame, options: SvOptions
) -> DataFrame:
    """Add a ``verdict`` to each record: ``kept``, or the reason it is excluded.

    Also joins the file metadata that later steps need from ``sv_files``, the output of
    ``detect_callers``.
    """
    file_metadata = sv_files.selectExpr(
        "file_id",
        "set_id",
        "case_id",
        "release",
        "file_rank",
        "caller",
        "sample_names",
        "ok",
    )
    first_alt = "substring_index(alt_alleles, ',', 1)"
    is_bnd = f"{info_value('info', 'SVTYPE')} = 'BND'"
    target = breakends.target_contig(first_alt)
    verdict = first_matching_label(
        {
            "wrong_build": "NOT ok",
            "filtered": (
                f"arrays_overlap(split(filters, ';'), {string_array(options.skip_filters)})"
            ),
            "no_alt": is_missing("alt_alleles"),
            "contig": f"NOT {is_full_match('chrom', options.contig_pattern)}",
            "bad_breakend": f"NOT {breakends.is_breakend(first_alt)} AND {is_bnd}",
            "target_contig": f"NOT {is_full_match(target, options.contig_pattern)} AND {is_bnd}",
        },
        otherwise="kept",
    )
    enriched = join_by_file(
        derive(records, info=info_subset("info", _INFO_KEYS)), file_metadata
    )
    return derive_once(enriched, verdict=verdict).drop("ok")


def parse_sv_alleles(classified_records: DataFrame) -> DataFrame:
    """Return one row per ALT of the kept records, with its parsed SV fields.

    These are the type, loci, confidence intervals and carrier counts. ``rejection`` is the reason
    an allele cannot be annotated, or null if it is valid. ``depth_relevant`` is true if the record
    declares a copy number change.
    """
    info_type = info_value("info", "SVTYPE")
    symbolic_type = r"regexp_extract(alt, r'\A<([^:>]*)', 1)"
    alleles = derive_once(
        explode_alts(classified_records.filter("verdict = 'kept'")),
        sv_type=f"if(alt LIKE '<%>', {symbolic_type}, {info_type})",
        stated_end=to_long(info_value("info", "END")),
    )
    end = """CASE sv_type
        WHEN 'BND' THEN pos WHEN 'INS' THEN coalesce(stated_end, pos) ELSE stated_end END"""
    ci_bounds = [
        f"get({info_list('info', key)}, {i})"
        for key in ("CIPOS", "CIEND")
        for i in (0, 1)
    ]
    int_fields = dict(zip(CONFIDENCE_INTERVAL_COLUMNS, ci_bounds))
    int_fields |= {name: info_value("info", name.upper()) for name in CARRIER_COLUMNS}
    parsed = derive(
        alleles,
        chrom=normalize_contig("chrom"),
        start="pos",
        end=end,
        chromosome2=f"if(sv_type = 'BND', {breakends.target_contig('alt')}, chrom)",
        pos2=f"if(sv_type = 'BND', {breakends.target_position('alt')}, {end})",
        pe_orientation=breakends.paired_end_orientation("sv_type", "alt"),
        depth_relevant=f"coalesce({is_in(f'left({info_type}, 3)', COPY_NUMBER_TYPES)}, false)",
        sv_method=info_value("info", "SVMETHOD"),
        **{name: f"coalesce({to_int(expr)}, 0)" for name, expr in int_fields.items()},
    )
    rejection_rules = {
        "unknown_type": f"NOT coalesce({is_in('sv_type', SV_TYPES)}, false)",
        "bad_breakend": f"sv_type = 'BND' AND (NOT {breakends.is_breakend('alt')} OR pos2 IS NULL)",
        "no_end": "`end` IS NULL",
        "end_before_start": "`end` < start",
    }
    validated = derive(
        parsed,
        chromosome2=normalize_contig("chromosome2"),
        rejection=first_matching_label(rejection_rules),
    )
    return validated.drop(
        "verdict", "pos", "stated_end", "info", "vcf_id", "alt_alleles"
    )


def filter_accepted_svs(alleles: DataFrame) -> DataFrame:
    """Return the rows from ``parse_sv_alleles`` that were not rejected."""
    return alleles.filter("rejection IS NULL").drop("rejection")


def add_mates(svs: DataFrame, options: SvOptions) -> DataFrame:
    """Add mate records for breakends, flagged ``is_mate``, so both sides can be queried by locus.

    A mate swaps the two loci and their confidence intervals, with ALT and orientation mirrored to
    match. Its other fields are copied.
    """
    needs_mate = {
        "true": "true",
        "false": "false",
        "auto": f"startswith(sv_method, '{DELLY_METHOD_PREFIX}')",
    }[options.mate_mode]
    mate_flags = f"if(sv_type = 'BND' AND allele_no = 1 AND {needs_mate}, array(false, true), array(false))"
    mate_alt = breakends.mirrored_breakend("alt", "chrom", "start")
    mate_columns = {
        "chrom": "chromosome2",
        "chromosome2": "chrom",
        "start": "pos2",
        "end": "pos2",
        "pos2": "start",
        "alt": mate_alt,
        "pe_orientation": breakends.paired_end_orientation("'BND'", mate_alt),
        "start_ci_left": "end_ci_left",
        "start_ci_right": "end_ci_right",
        "end_ci_left": "start_ci_left",
        "end_ci_right": "start_ci_right",
    }
    return derive(
        svs.selectExpr("*", f"explode({mate_flags}) AS is_mate"),
        **{
            name: f"if(is_mate, {expr}, `{name}`)"
            for name, expr in mate_columns.items()
        },
    ).drop("sv_method")


def assign_ids(svs: DataFrame, options: SvOptions) -> DataFrame:
    """Add ``sv_uuid``, the key that joins an SV to its gene effects.

    IDs are deterministic across reruns and retries. Sequential IDs number each set's SVs from 0 in
    input order, with a mate after its source record. Otherwise, IDs are name-based UUIDs derived
    from the SV's location in the input, which avoids a shuffle.
    """
    if options.sequential_ids:
        chunk = f"struct(file_rank, file_id, {LINE_BUCKET} AS run)"
        numbered = with_row_number(
            svs, "sv_uuid", ["set_id"], chunk, ["line_no", "is_mate", "allele_no"]
        )
        return derive(
            numbered,
            sv_uuid="format_string('00000000-0000-0000-0000-%012x', sv_uuid - 1)",
        )
    digest = "md5(concat_ws('/', set_id, file_id, line_no, allele_no, is_mate))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return derive(
        svs, sv_uuid=f"regexp_replace({digest}, '{uuid_pattern}', '$1-$2-3$3-8$4-$5')"
    )
