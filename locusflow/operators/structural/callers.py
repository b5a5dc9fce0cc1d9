"""Detect SV callers and map their VCF dialects to a common evidence schema.

To support another caller, add a ``Caller`` to ``CALLERS``. The dialects become branches of one
CASE expression, so a cohort with any mix of callers is still read in a single scan.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from locusflow.functions.genotypes import recode_genotype
from locusflow.functions.headers import first_capture
from locusflow.functions.info import info_value
from locusflow.functions.text import (
    first_matching_label,
    quote,
    split_or_empty,
    to_double,
    to_int,
)
from locusflow.operators.genotypes import explode_samples, sample_field
from locusflow.operators.headers import check_builds
from locusflow.runtime.frames import derive, derive_once, summarize

GENERIC = "GENERIC"
DELLY_METHOD_PREFIX = "EMBL.DELLYv"

# The common evidence schema: paired-end coverage and variant support, split-read coverage and
# variant support, copy number, average normalized coverage and point count.
EVIDENCE_FIELDS = ("pec", "pev", "src", "srv", "cn", "anc", "pc")


@dataclass(frozen=True)
class Caller:
    """The VCF dialect of an SV caller.

    Attributes:
        name: The caller name used in labels.
        header_marks: Regular expressions that must each match the start of some header line.
        version: SQL for its version, from ``header_lines`` or the first record's ``sv_method``.
        evidence: SQL for each of the ``EVIDENCE_FIELDS`` that the caller reports.
    """

    name: str
    header_marks: tuple[str, ...]
    version: str = "'UNKNOWN'"
    evidence: Mapping[str, str] = field(default_factory=dict)


def _declaration_patterns(key: str, *ids: str) -> tuple[str, ...]:
    return tuple(rf"##{key}=<ID={name}([,>]|\z)" for name in ids)


def _extract_from_header(pattern: str) -> str:
    return first_capture("header_lines", rf"(?s)\A{pattern}")


def _int_field(key: str, default: str = "0") -> str:
    return f"coalesce({to_int(sample_field(key))}, {default})"


def _double_field(key: str) -> str:
    return f"coalesce({to_double(sample_field(key))}, 0D)"


def _field_element(key: str, index: int) -> str:
    element = f"get(split({sample_field(key)}, ','), {index})"
    return f"coalesce({to_int(element)}, 0)"


def _sum_field_pair(key: str) -> str:
    return f"try_add({_field_element(key, 0)}, {_field_element(key, 1)})"


_MANTA_EVIDENCE = {
    "pec": _sum_field_pair("PR"),
    "pev": _field_element("PR", 1),
    "src": _sum_field_pair("SR"),
    "srv": _field_element("SR", 1),
}

# Order matters: a file is attributed to the first caller whose header patterns all match.
CALLERS = (
    Caller(
        "MELT",
        ("##source=MELTv", *_declaration_patterns("FILTER", "hDP")),
        _extract_from_header("##source=.*?MELTv(.*)"),
        {
            "pec": _int_field("DP", default="-1"),
            "pev": _field_element("AD", 0),
            "src": "0",
            "srv": "0",
        },
    ),
    Caller(
        "MANTA",
        ("##source=GenerateSVCandidates",),
        _extract_from_header("##source=GenerateSVCandidates[^ ]* (.*)"),
        _MANTA_EVIDENCE,
    ),
    Caller(
        "DELLY2_SV",
        (
            *_declaration_patterns("FILTER", "LowQual"),
            *_declaration_patterns("INFO", "CT", "IMPRECISE"),
        ),
        f"""if(startswith(sv_method, '{DELLY_METHOD_PREFIX}'),
            substring(sv_method, {len(DELLY_METHOD_PREFIX) + 1}), NULL)""",
        {
            "pec": f"try_add({_int_field('DR')}, {_int_field('DV')})",
            "pev": _int_field("DV"),
            "src": f"try_add({_int_field('RR')}, {_int_field('RV')})",
            "srv": _int_field("RV"),
            "cn": _int_field("RDCN", default="NULL"),
        },
    ),
    Caller(
        "DRAGEN_CNV",
        (
            r"##DRAGENVersion(=|\z)",
            r"##DRAGENCommandLine(=|\z)",
            *_declaration_patterns("FILTER", "cnvBinSupportRatio"),
        ),
        _extract_from_header('##DRAGEN(?=Version=).*?Version="([^"]*)"'),
        {
            "anc": _double_field("SM"),
            "pc": _int_field("BC"),
            "pev": _sum_field_pair("PE"),
        },
    ),
    Caller(
        "DRAGEN_SV",
        (
            "##source=DRAGEN",
            *_declaration_patterns("FILTER", "MinQUAL"),
            *_declaration_patterns("INFO", "MATEID"),
        ),
        _extract_from_header("##source=DRAGEN[^ ]* (.*)"),
        _MANTA_EVIDENCE,
    ),
    Caller(
        "GATK_GCNV",
        _declaration_patterns("FORMAT", "QSE", "QSS"),
        evidence={"cn": _int_field("CN"), "pc": _int_field("NP")},
    ),
    Caller(
        "XHMM",
        _declaration_patterns("FORMAT", "NDQ", "DSCVR"),
        "'2016_01_04.cc14e52'",
        {"anc": _double_field("RD")},
    ),
)


def _case_by_caller(expressions: Mapping[str, str], otherwise: str = "NULL") -> str:
    branches = " ".join(
        f"WHEN {quote(name)} THEN {sql}" for name, sql in expressions.items()
    )
    return f"CASE caller {branches} ELSE {otherwise} END"


def detect_callers(files: DataFrame) -> DataFrame:
    """Return the SV files from ``check_builds``, with the ``caller`` detected from each header."""

    def matches_header(caller: Caller) -> str:
        return " AND ".join(
            f"exists(header_lines, line -> line RLIKE {quote('^' + pattern)})"
            for pattern in caller.header_marks
        )

    caller_expr = first_matching_label(
        {caller.name: matches_header(caller) for caller in CALLERS}, GENERIC
    )
    # Skip contig lines: they do not identify the caller, and there can be thousands.
    non_contig_lines = "filter(header_lines, line -> NOT startswith(line, '##contig='))"
    return derive(
        derive(check_builds(files, "sv"), header_lines=non_contig_lines),
        caller=caller_expr,
    )


def label_callers(
    sv_files: DataFrame, records: DataFrame, default_label: str | None = None
) -> DataFrame:
    """Return the ``caller`` and ``label`` (e.g. ``MANTAv1.6.0``) per file from ``detect_callers``.

    A missing version is rendered as the string ``null``. ``default_label`` overrides the label of
    files from unrecognized callers.
    """
    with_method = derive_once(records, sv_method=info_value("info", "SVMETHOD"))
    first_records = summarize(
        with_method, ["file_id"], sv_method="min_by(sv_method, line_no)"
    )
    version = _case_by_caller(
        {caller.name: caller.version for caller in CALLERS}, "'UNKNOWN'"
    )
    label = f"concat(caller, 'v', coalesce({version}, 'null'))"
    if default_label is not None:
        label = _case_by_caller({GENERIC: quote(default_label)}, label)
    joined = sv_files.join(first_records, "file_id", "left")
    return joined.selectExpr("file_id", "caller", f"{label} AS label")


def extract_sample_evidence(svs: DataFrame) -> DataFrame:
    """Explode SVs to one row per sample, with ``gt``, ``ft``, ``gq`` and the ``EVIDENCE_FIELDS``.

    ``ft`` lists the call's failed filters. Fields that the SV's caller does not report are null.
    """
    evidence = {
        name: _case_by_caller(
            {c.name: c.evidence[name] for c in CALLERS if name in c.evidence}
        )
        for name in EVIDENCE_FIELDS
    }
    sample_calls = derive(
        explode_samples(svs), gt=sample_field("GT"), ft=sample_field("FT")
    )
    return derive(
        sample_calls,
        gt=recode_genotype("gt", "allele_no"),
        ft=f"if(ft = 'PASS', array(), {split_or_empty('ft', ';')})",
        gq=to_int(sample_field("GQ")),
        **evidence,
    ).drop("keys", "fields", "place")
