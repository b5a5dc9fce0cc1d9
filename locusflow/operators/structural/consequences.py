"""Predict detailed reading-frame and splicing consequences of structural variants.

Each SV is first modelled as an edit of a transcript's spliced sequence that replaces the exon
bases it overlaps. Protein-level consequence terms are derived by translating the edited codons.
"""

from pyspark.sql import DataFrame

from locusflow.functions.sequence import (
    orient_to_strand,
    is_bases,
    subsequence,
    translate_codons,
    upper_bases,
)
from locusflow.functions.spans import overlaps, shared_positions
from locusflow.operators.transcripts import (
    join_nearby_transcripts,
    strand_span,
    with_sequence_where,
)
from locusflow.runtime.frames import derive, derive_once

_COVERS_TRANSCRIPT = (
    "(sv_lo <= tx_lo AND sv_hi >= tx_hi AND sv_type NOT IN ('BND', 'INS'))"
)
_WITHIN_TRANSCRIPT = "(sv_lo > tx_lo AND sv_hi < tx_hi)"
_IN_ONE_EXON = "exists(exons_hit, s -> s.lo <= sv_lo AND sv_hi <= s.hi)"
_IS_EXONIC_INVERSION = f"(sv_type = 'INV' AND {_WITHIN_TRANSCRIPT} AND {_IN_ONE_EXON})"
# Sequence inverted together with a splice site is skipped in splicing, so treat it as deleted.
_REMOVES_SEQUENCE = f"(NOT {_COVERS_TRANSCRIPT} AND (sv_type = 'DEL' OR sv_type = 'INV' AND {_WITHIN_TRANSCRIPT} AND NOT turns))"
_IS_CODING_INSERTION = "(sv_type = 'INS' AND size(exons_hit) > 0 AND coding_before BETWEEN 1 AND cds_length - 1)"
_OVERLAPS_START_CODON = "(in_cds AND coding_before < 3)"
_OVERLAPS_STOP_CODON = "(in_cds AND coding_before + coding_bases > cds_length - 3)"


def _replacement_sequence() -> str:
    """Build SQL for the sequence that replaces the affected exon bases, or null if unknown."""

    def alt_bases(n_bases: str) -> str:
        return orient_to_strand(upper_bases(f"substring(alt, 2, {n_bases})"), "strand")

    affected_bases = subsequence("spliced", "exon_before + 1", "exon_bases")
    return f"""CASE
        WHEN turns THEN {orient_to_strand(affected_bases, "'-'")}
        WHEN removes THEN if({is_bases("alt")} AND {_IN_ONE_EXON}, {alt_bases("length(alt)")}, '')
        WHEN sv_type = 'DUP' THEN repeat({affected_bases}, 2)
        WHEN sv_type = 'INS' AND {is_bases("alt")} AND length(alt) > length(ref_allele)
            THEN {alt_bases("length(alt) - length(ref_allele)")} END"""


def _translate_residues(sequence: str, coding_offset: str, n_bases: str) -> str:
    codons = subsequence(
        sequence, f"int(utr5_length + {coding_offset} + 1)", f"int({n_bases})"
    )
    return translate_codons(codons, "chrom")


def _loses_codon(coding_offset: str) -> str:
    """Build a predicate for an affected codon being removed or translated differently.

    Duplications never match, because they leave one copy intact.
    """
    old_residue, new_residue = (
        _translate_residues(sequence, coding_offset, "3")
        for sequence in ("spliced", "edited")
    )
    return f"(removes OR (turns OR sv_type = 'INS') AND {old_residue} IS DISTINCT FROM {new_residue})"


def _with_protein_change(hits: DataFrame) -> DataFrame:
    """Add start/stop loss flags, the coding length change (``growth``) and the changed residues."""
    edited = derive_once(
        hits,
        edited=f"""if(in_cds, concat(
            {subsequence("spliced", "1", "exon_before")},
            {_replacement_sequence()},
            {subsequence("spliced", "exon_before + exon_bases + 1")}), NULL)""",
    )
    with_loss_flags = derive_once(
        edited,
        start_lost=f"{_OVERLAPS_START_CODON} AND {_loses_codon('0')}",
        stop_lost=f"{_OVERLAPS_STOP_CODON} AND {_loses_codon('cds_length - 3')}",
    )
    in_cds_interior = f"NOT {_OVERLAPS_STOP_CODON} AND (sv_type = 'INS' OR NOT {_OVERLAPS_START_CODON})"
    length_change = "octet_length(edited) - octet_length(spliced)"
    with_length_change = derive(
        with_loss_flags,
        growth=f"if(NOT start_lost AND (turns OR {in_cds_interior}), {length_change}, NULL)",
    )
    codon_start = "(coding_before - coding_before % 3)"
    n_bases = f"least((coding_before + coding_bases + 2) DIV 3 * 3, cds_length - 3) - {codon_start}"
    residues = {
        "old_residues": _translate_residues("spliced", codon_start, n_bases),
        "new_residues": _translate_residues(
            "edited", codon_start, f"{n_bases} + growth"
        ),
    }
    in_frame_residues = {
        name: f"if(growth % 3 = 0, {sql}, NULL)" for name, sql in residues.items()
    }
    return derive_once(with_length_change, **in_frame_residues).drop(
        "edited", "spliced"
    )


def _breaks_splice_site(spliced_end: str, site_lo: str, site_hi: str) -> str:
    """Build a predicate for the SV disrupting a splice site of an at least partly retained exon."""
    return f"""(removes OR sv_type IN ('INS', 'BND')) AND exists(segments, s -> s.{spliced_end}
        AND {overlaps("sv_lo", "sv_hi", site_lo, site_hi)} AND (sv_lo > s.lo OR sv_hi < s.hi))"""


_GAINS_STOP = "instr(new_residues, '*') NOT IN (0, instr(old_residues, '*'))"

# All matching consequence terms are reported, in this order.
_CONSEQUENCES = {
    "transcript_ablation": f"{_COVERS_TRANSCRIPT} AND sv_type = 'DEL'",
    "transcript_amplification": f"{_COVERS_TRANSCRIPT} AND sv_type = 'DUP'",
    "feature_truncation": (
        f"sv_type = 'BND' OR sv_type IN ('DEL', 'INV') AND NOT {_COVERS_TRANSCRIPT} AND NOT {_WITHIN_TRANSCRIPT}"
    ),
    "start_lost": "start_lost",
    "stop_lost": "stop_lost",
    "frameshift_variant": "growth % 3 != 0",
    "stop_gained": _GAINS_STOP,
    "splice_acceptor_variant": _breaks_splice_site(
        "spliced_lo", "s.lo - 2", "s.lo - 1"
    ),
    "splice_donor_variant": _breaks_splice_site("spliced_hi", "s.hi + 1", "s.hi + 2"),
    "exon_loss_variant": "removes AND exists(exons_hit, s -> sv_lo <= s.lo AND s.hi <= sv_hi)",
    "inframe_deletion": "growth < 0 AND growth % 3 = 0",
    "inframe_insertion": "growth > 0 AND growth % 3 = 0",
    "missense_variant": f"growth = 0 AND old_residues != new_residues AND NOT {_GAINS_STOP}",
    "synonymous_variant": "growth = 0 AND old_residues = new_residues AND NOT stop_lost "
    "AND NOT contains(old_residues, 'X')",
    "copy_number_change": "sv_type = 'CNV'",
    "partial_transcript_duplication": f"sv_type = 'DUP' AND NOT {_COVERS_TRANSCRIPT} AND NOT {_WITHIN_TRANSCRIPT}",
    "transcript_inversion": f"{_COVERS_TRANSCRIPT} AND sv_type = 'INV'",
}

# Fallback when no consequence matches: report only the region that the SV falls in.
_REGION_TERM = """CASE
    WHEN in_cds THEN 'coding_sequence_variant'
    WHEN size(exons_hit) = 0 THEN 'intron_variant'
    WHEN NOT coding THEN 'non_coding_transcript_exon_variant'
    WHEN sv_hi < cds_lo THEN '5_prime_UTR_variant'
    ELSE '3_prime_UTR_variant' END"""


def _locate_in_transcripts(svs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Join SVs to overlapping transcripts and count exon and coding bases before and in each SV.

    The affected bases run from ``sv_lo`` to ``sv_hi``. For an insertion, this is the empty span at
    the insertion point.
    """

    def count_exon_bases(lo: str, hi: str) -> str:
        overlap_length = shared_positions("s.lo", "s.hi", lo, hi)
        return f"aggregate(segments, 0L, (n, s) -> n + if(s.is_exon, {overlap_length}, 0L))"

    def count_coding_bases(lo: str, hi: str) -> str:
        return f"if(coding, {count_exon_bases(f'greatest({lo}, cds_lo)', f'least({hi}, cds_hi)')}, 0L)"

    first_pos = (
        "CASE sv_type WHEN 'INS' THEN start + 1 ELSE least(start + 1, `end`) END"
    )
    sv_lo, sv_hi = strand_span(first_pos, "`end`")
    spans = derive(svs, end="if(sv_type = 'INS', start, `end`)")
    pairs = join_nearby_transcripts(spans, transcripts.drop("spliced"), flank=0)
    # An insertion at an exon boundary leaves the splice site intact, so it extends the exon.
    overlaps_segment = overlaps(
        "s.lo", "s.hi", "least(sv_lo, sv_hi)", "greatest(sv_lo, sv_hi)"
    )
    return derive_once(
        derive(pairs, sv_lo=sv_lo, sv_hi=sv_hi).filter(
            overlaps("sv_lo", "sv_hi", "tx_lo", "tx_hi")
        ),
        exons_hit=f"filter(segments, s -> s.is_exon AND {overlaps_segment})",
        exon_before=f"int({count_exon_bases('tx_lo', 'sv_lo - 1')})",
        exon_bases=f"int({count_exon_bases('sv_lo', 'sv_hi')})",
        coding_before=count_coding_bases("tx_lo", "sv_lo - 1"),
        coding_bases=count_coding_bases("sv_lo", "sv_hi"),
    )


def predict_coding_consequences(svs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return one row per SV and affected transcript, with the predicted consequences.

    As in VCF, the base at ``start`` is a padding base: a span begins after it, and an insertion
    lies between it and the next base. Duplications are assumed to be tandem.

    ``transcripts`` must include segments and sequence. Adds the ``first_exon`` and ``last_exon``
    affected, the number of ``coding_bases`` overlapped (0 for an insertion), the ``first_codon``
    and ``last_codon`` changed, and ``consequences``, which is never empty.
    """
    hits = derive(
        _locate_in_transcripts(svs, transcripts),
        in_cds=f"coding_bases > 0 OR {_IS_CODING_INSERTION}",
        turns=_IS_EXONIC_INVERSION,
    )
    hits = with_sequence_where(
        derive(hits, removes=_REMOVES_SEQUENCE), transcripts, "in_cds"
    )
    term_exprs = ", ".join(
        f"if({condition}, '{term}', NULL)" for term, condition in _CONSEQUENCES.items()
    )
    return derive(
        derive(_with_protein_change(hits), found=f"concat_ws(',', {term_exprs})"),
        first_exon="array_min(exons_hit.number)",
        last_exon="array_max(exons_hit.number)",
        first_codon="if(in_cds, coding_before DIV 3 + 1, NULL)",
        last_codon="if(in_cds, (coding_before + greatest(coding_bases, 1) + 2) DIV 3, NULL)",
        consequences=f"split(if(found = '', {_REGION_TERM}, found), ',')",
    )
