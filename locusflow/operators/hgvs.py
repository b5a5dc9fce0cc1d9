"""Annotate small variants with HGVS notation (den Dunnen et al. 2016)."""

from pyspark.sql import DataFrame

from locusflow.functions.sequence import (
    UNKNOWN_RESIDUE,
    orient_to_strand,
    shared_prefix_length,
    shared_suffix_length,
    subsequence,
    truncate_after_first_stop,
    translate_codons,
)
from locusflow.functions.spans import overlaps
from locusflow.functions.text import let
from locusflow.operators.effects import SHARES_FIRST_BASE, has_term
from locusflow.runtime.frames import derive

IS_SNV = "(length(reference) = 1 AND length(alternative) = 1)"

_N_REMOVED = f"(length(reference) - if({SHARES_FIRST_BASE}, 1, 0))"
_INSERTED = orient_to_strand(
    f"substring(alternative, if({SHARES_FIRST_BASE}, 2, 1))", "strand"
)
_SPLICE_TERMS = (
    "splice_acceptor_variant",
    "splice_donor_variant",
    "splice_region_variant",
)


def _format_exon_position(index: str) -> str:
    """Format the ``index``-th exonic position: negative before the CDS, ``*``-prefixed after it."""
    coding_index = f"({index} - utr5_length)"
    return f"""CASE
        WHEN {coding_index} <= 0 THEN string({coding_index} - 1)
        WHEN coding AND {coding_index} > cds_length THEN concat('*', {coding_index} - cds_length)
        ELSE string({coding_index}) END"""


def _format_cdna_position(position: str) -> str:
    """Format a cDNA position, using an offset from the nearest exonic base within introns."""
    donor_offset = f"({position} - s.lo + 1)"
    acceptor_offset = f"(s.hi - {position} + 1)"
    return f"""get(transform(
        filter(segments, s -> s.lo <= {position} AND {position} <= s.hi),
        s -> CASE
            WHEN s.is_exon THEN {_format_exon_position(f"s.before + {position} - s.lo + 1")}
            WHEN {donor_offset} <= {acceptor_offset}
                THEN concat({_format_exon_position("s.before")}, '+', {donor_offset})
            ELSE concat({_format_exon_position("s.before + 1")}, '-', {acceptor_offset}) END), 0)"""


def with_hgvs_c(pairs: DataFrame) -> DataFrame:
    """Add ``hgvs_c``, such as ``c.51+12T>C``, ``c.*7_*9del`` or ``n.30_31insTG``.

    The value is null if REF equals ALT or an affected base is outside the transcript. The allele
    is described at its normalised position, without 3' shifting.
    """
    ref_base = orient_to_strand("reference", "strand")
    notation = f"""concat(
        if(coding, 'c.', 'n.'),
        {_format_cdna_position("hit_lo")},
        if(hit_hi = hit_lo, '', concat('_', {_format_cdna_position("hit_hi")})),
        CASE
            WHEN {IS_SNV} THEN concat({ref_base}, '>')
            WHEN {_N_REMOVED} = 0 THEN 'ins'
            WHEN {SHARES_FIRST_BASE} AND length(alternative) = 1 THEN 'del'
            ELSE 'delins' END,
        {_INSERTED})"""
    can_annotate = "reference != alternative AND hit_lo >= tx_lo AND hit_hi <= tx_hi"
    return derive(pairs, hgvs_c=f"if({can_annotate}, {notation}, NULL)")


def with_hgvs_p(pairs: DataFrame) -> DataFrame:
    """Add ``hgvs_p`` in one-letter notation. Requires the ``coding_effect`` column.

    Examples: ``p.K41E``, ``p.W7*``, ``p.K23_V25del``, ``p.A3dup``, ``p.K2_G3insQS``,
    ``p.C28delinsWV``, ``p.R97Pfs*23`` and ``p.*110Qext*17``. ``p.=`` means no change, ``p.0?`` a
    start loss, and ``p.?`` an unpredictable change, such as at a splice site. The value is null
    for non-coding transcripts, outside the transcript and when REF equals ALT.
    """
    substitution = "concat('p.', codons.old, codons.number, codons.new)"
    snv_notation = f"""CASE coding_effect
        WHEN 'synonymous_variant' THEN 'p.='
        WHEN 'coding_sequence_variant' THEN 'p.?'
        WHEN 'start_lost' THEN 'p.0?'
        WHEN 'stop_lost' THEN concat({substitution}, 'ext*?')
        ELSE {substitution} END"""
    in_intron = f"exists(segments, s -> NOT s.is_exon AND {overlaps('s.lo', 's.hi', 'hit_lo', 'hit_hi')})"
    in_transcript = overlaps("hit_lo", "hit_hi", "tx_lo", "tx_hi")
    hgvs_p = f"""CASE
        WHEN NOT coding OR reference = alternative OR NOT {in_transcript} THEN NULL
        WHEN coding_effect IS NULL
            THEN if({has_term("region_terms", *_SPLICE_TERMS)} AND {in_intron}, 'p.?', 'p.=')
        WHEN {IS_SNV} THEN {snv_notation}
        WHEN {_N_REMOVED} = 0 AND (hit_lo < cds_lo OR hit_hi > cds_hi) THEN 'p.='
        ELSE coalesce({_protein_change()}, if(hit_lo < cds_lo, 'p.0?', 'p.?')) END"""
    return derive(pairs, hgvs_p=hgvs_p)


def _protein_change() -> str:
    """Build SQL for a multi-base allele's protein change by comparing REF and ALT translations.

    Translation starts a few codons before the change, enough to detect a duplication, and ends at
    the next stop codon. The result is null unless the allele lies within one exon or is an
    insertion at an exon boundary, which leaves the splice site intact.
    """

    def translate_protein(bases: str) -> str:
        return f"concat(lead_in, {translate_codons(truncate_after_first_stop(bases, 'chrom'), 'chrom')})"

    insertion_offset = f"if({_N_REMOVED} = 0, 1, 0)"
    translation_start = "int(utr5_length + 3 * skipped + 1)"
    codon_start = "int(kept_bases - (kept_bases - utr5_length) % 3 + 1)"
    alt_sequence = f"""concat(
        {subsequence("spliced", codon_start, f"kept_bases - {codon_start} + 1")},
        put_in,
        {subsequence("spliced", "kept_bases + n_replaced + 1")})"""
    # Only the first difference matters for a frameshift, so truncate the reference protein.
    ref_length = (
        "if(growth % 3 = 0, octet_length(spliced), 3 * length(new_protein) + 3)"
    )
    is_stop_retained = "3 * (length(new_protein) - length(old_protein)) = growth"
    change = let(
        _format_protein_change(),
        untouched=f"int(s.before + hit_lo - s.lo + {insertion_offset})",
        kept_bases="int(greatest(untouched, utr5_length))",
        n_replaced=f"{_N_REMOVED} - (kept_bases - untouched)",
        put_in=_coding_replacement_bases(),
        growth="length(put_in) - n_replaced",
        skipped="int(greatest((kept_bases - utr5_length - length(alternative)) DIV 3 - 1, 0L))",
        lead_in=translate_codons(
            subsequence(
                "spliced", translation_start, f"{codon_start} - {translation_start}"
            ),
            "chrom",
        ),
        new_protein=translate_protein(alt_sequence),
        old_protein=translate_protein(subsequence("spliced", codon_start, ref_length)),
        same=shared_prefix_length("old_protein", "new_protein"),
        same_tail=f"""least(
            if({is_stop_retained}, {shared_suffix_length("old_protein", "new_protein")}, 0),
            length(old_protein) - same, length(new_protein) - same)""",
    )
    within_segment = (
        f"s.lo - {insertion_offset} <= hit_lo AND hit_hi <= s.hi + {insertion_offset}"
    )
    return f"get(transform(filter(segments, s -> s.is_exon AND {within_segment}), s -> {change}), 0)"


def _coding_replacement_bases() -> str:
    """Build SQL for the bases that replace the ``n_replaced`` coding bases.

    An allele that begins before the CDS can leave a start codon in frame with the downstream
    sequence. Otherwise, translation starts at the original transcript offset.
    """
    in_frame_bases = f"right(concat({subsequence('spliced', '1', 'untouched')}, {_INSERTED}), n_replaced)"
    downstream_bases = subsequence("spliced", "kept_bases + n_replaced + 1", "3")
    start_codon = subsequence("spliced", "kept_bases + 1", "3")
    starts_in_frame = (
        f"startswith(concat({in_frame_bases}, {downstream_bases}), {start_codon})"
    )
    return f"""if(kept_bases > untouched AND {starts_in_frame},
        {in_frame_bases}, substring({_INSERTED}, kept_bases - untouched + 1))"""


def _format_protein_change() -> str:
    """Format the change from ``old_protein`` to ``new_protein`` as HGVS; null if undetermined.

    Both sequences begin after ``skipped`` codons. They share a prefix of ``same`` residues and a
    suffix of ``same_tail`` residues.
    """

    def format_residue(index: str) -> str:
        return f"concat(substring(old_protein, {index}, 1), skipped + {index})"

    def format_residue_range(first: str, last: str) -> str:
        range_suffix = f"if({first} = {last}, '', concat('_', {format_residue(last)}))"
        return f"concat({format_residue(first)}, {range_suffix})"

    def format_stop_position(distance: str) -> str:
        return f"if(endswith(new_protein, '*'), string({distance}), '?')"

    ref_aa = "substring(old_protein, same + 1, 1)"
    alt_aa = "substring(new_protein, same + 1, 1)"
    first_change = f"'p.', {format_residue('same + 1')}"
    alt_suffix_length = "length(new_protein) - same"
    deleted_range = format_residue_range("same + 1", "same + length(lost)")
    notation = f"""CASE
        WHEN old_protein = new_protein
            THEN if(contains(new_protein, '{UNKNOWN_RESIDUE}'), NULL, 'p.=')
        WHEN skipped + same = 0 THEN 'p.0?'
        WHEN {ref_aa} IN ('', '{UNKNOWN_RESIDUE}') OR {alt_aa} IN ('', '{UNKNOWN_RESIDUE}') THEN NULL
        WHEN {ref_aa} = '*' AND lost != ''
            THEN concat({first_change}, {alt_aa}, 'ext*', {format_stop_position(f"{alt_suffix_length} - 1")})
        WHEN {alt_aa} = '*' AND gained != '' THEN concat({first_change}, '*')
        WHEN growth % 3 != 0 THEN concat({first_change}, {alt_aa}, 'fs*', {format_stop_position(alt_suffix_length)})
        WHEN endswith(lost, '*') AND NOT endswith(new_protein, '*') THEN NULL
        WHEN 3 * (length(new_protein) - length(old_protein)) < growth
            THEN concat({first_change}, 'delins', gained)
        WHEN gained = '' THEN concat('p.', {deleted_range}, 'del')
        WHEN lost = '' AND endswith(left(old_protein, same), gained)
            THEN concat('p.', {format_residue_range("same - length(gained) + 1", "same")}, 'dup')
        WHEN lost = '' THEN concat('p.', {format_residue_range("same", "same + 1")}, 'ins', gained)
        WHEN length(lost) = 1 AND length(gained) = 1 THEN concat({first_change}, gained)
        ELSE concat('p.', {deleted_range}, 'delins', gained) END"""
    return let(
        notation,
        lost="substring(old_protein, same + 1, length(old_protein) - same - same_tail)",
        gained="substring(new_protein, same + 1, length(new_protein) - same - same_tail)",
    )
