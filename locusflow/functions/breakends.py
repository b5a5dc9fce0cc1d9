"""Breakend ALTs: ``t[c:p[``, ``t]c:p]``, ``]c:p]t`` and ``[c:p[t`` (VCF 4.2, section 5.4)."""

from locusflow.functions.text import is_full_match, quote, to_long

_TARGET_PATTERN = r"(?:\[[^\[\]]+:[0-9]+\[|\][^\[\]]+:[0-9]+\])"
_TARGET_PARTS_PATTERN = quote(r"[\[\]](.+):([0-9]+)[\[\]]")


def is_breakend(alt: str) -> str:
    """Check whether an ALT matches one of the four breakend forms."""
    return is_full_match(alt, f"[A-Za-z]+{_TARGET_PATTERN}|{_TARGET_PATTERN}[A-Za-z]+")


def target_contig(alt: str) -> str:
    """Extract the mate contig from a breakend ALT, without normalising its name."""
    return f"regexp_extract({alt}, {_TARGET_PARTS_PATTERN}, 1)"


def target_position(alt: str) -> str:
    """Extract the mate position from a breakend ALT."""
    return to_long(f"regexp_extract({alt}, {_TARGET_PARTS_PATTERN}, 2)")


def mirrored_breakend(alt: str, chrom: str, position: str) -> str:
    """Build the mate breakend's ALT, which describes the same junction from the other side."""
    template = f"""CASE
        WHEN endswith({alt}, '[') THEN ']%s:%d]N'
        WHEN endswith({alt}, ']') THEN 'N]%s:%d]'
        WHEN startswith({alt}, ']') THEN 'N[%s:%d['
        ELSE '[%s:%d[N' END"""
    return f"format_string({template}, {chrom}, {position})"


def paired_end_orientation(sv_type: str, alt: str) -> str:
    """Return the paired-end orientation of a structural variant; null for insertions and CNVs."""
    return f"""CASE {sv_type}
        WHEN 'DEL' THEN '3to5'
        WHEN 'DUP' THEN '5to3'
        WHEN 'INV' THEN '3to3'
        WHEN 'BND' THEN CASE
            WHEN contains({alt}, '[') THEN '3to5'
            WHEN startswith({alt}, ']') THEN '5to3'
            ELSE '3to3' END
        END"""
