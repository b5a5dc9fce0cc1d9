"""Predict the effects of small variants on transcripts as Sequence Ontology terms.

The operators work on allele-transcript pairs, with transcripts from ``with_segments``. A set of
terms is encoded as an integer bitmask, which is cheap to combine, rank and shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from locusflow.functions.sequence import orient_to_strand, subsequence, translate_codons
from locusflow.functions.spans import overlaps
from locusflow.functions.text import first_matching_label, let
from locusflow.operators.transcripts import (
    join_nearby_transcripts,
    strand_span,
    with_sequence_where,
)
from locusflow.options import DEFAULT_FLANK
from locusflow.runtime.frames import derive, derive_once

# Ordered from most to least severe. A term's severity is its 1-based index.
EFFECT_TERMS = (
    "frameshift_variant",
    "stop_gained",
    "stop_lost",
    "start_lost",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "missense_variant",
    "inframe_insertion",
    "inframe_deletion",
    "splice_region_variant",
    "synonymous_variant",
    "coding_sequence_variant",
    "coding_transcript_intron_variant",
    "5_prime_UTR_exon_variant",
    "3_prime_UTR_exon_variant",
    "5_prime_UTR_intron_variant",
    "3_prime_UTR_intron_variant",
    "non_coding_transcript_exon_variant",
    "non_coding_transcript_intron_variant",
    "upstream_gene_variant",
    "downstream_gene_variant",
    "intergenic_variant",
)
DAMAGING_SEVERITY_THRESHOLD = EFFECT_TERMS.index("inframe_deletion") + 1

# An insertion just outside a transcript still affects its outermost base.
ADJACENT_FLANK = 1

LENGTH_DELTA = "(length(alternative) - length(reference))"
SHARES_FIRST_BASE = "(left(reference, 1) = left(alternative, 1))"


def term_bit(term: str) -> int:
    """Return the bitmask for a single term."""
    return 1 << EFFECT_TERMS.index(term)


def has_term(mask: str, *terms: str) -> str:
    """Build SQL that checks whether a bitmask contains any of the given terms."""
    return f"(({mask} & {sum(map(term_bit, terms))}) != 0)"


def term_list(mask: str, order: Sequence[str] = EFFECT_TERMS) -> str:
    """Build SQL that decodes a non-zero bitmask into term names, most severe first by default."""
    names = ", ".join(f"if({has_term(mask, term)}, '{term}', NULL)" for term in order)
    return f"split(concat_ws(',', {names}), ',')"


def severity(mask: str) -> str:
    """Build SQL for the most severe term's rank: the 1-based index of the lowest set bit."""
    return f"bit_count({mask} ^ ({mask} - 1))"


def _build_term_bitmask(conditions: Mapping[str, str]) -> str:
    return " | ".join(
        f"if({condition}, {term_bit(term)}, 0)"
        for term, condition in conditions.items()
    )


def join_alleles_to_transcripts(
    alleles: DataFrame, transcripts: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Join normalised alleles to nearby transcripts and map them to strand coordinates.

    Adds ``inside``, the distance ``exon_dist`` to the closest exon, and two ranges in strand
    coordinates: the allele's span (``ref_lo`` to ``ref_hi``) and its affected bases (``hit_lo`` to
    ``hit_hi``). Affected bases exclude the anchor base; for an insertion they are the two flanking
    bases. ``segments`` is filtered to those overlapping the allele, usually one.
    """
    is_insertion = f"{SHARES_FIRST_BASE} AND length(reference) = 1"
    ref_lo, ref_hi = strand_span("start", "`end`")
    hit_lo, hit_hi = strand_span(
        f"if({SHARES_FIRST_BASE} AND length(reference) > 1, start + 1, start)",
        f"if({is_insertion}, start + 1, `end`)",
    )
    pairs = derive(
        join_nearby_transcripts(alleles, transcripts.drop("spliced"), flank),
        inside=overlaps("start", "`end`", "tx_start", "tx_end"),
        ref_lo=ref_lo,
        ref_hi=ref_hi,
        hit_lo=hit_lo,
        hit_hi=hit_hi,
    )
    overlaps_allele = overlaps(
        "s.lo", "s.hi", "least(ref_lo, hit_lo)", "greatest(ref_hi, hit_hi)"
    )
    distance = """greatest(0L, if(s.is_exon,
        greatest(s.lo - ref_hi, ref_lo - s.hi), least(ref_lo - s.lo, s.hi - ref_hi) + 1))"""
    return derive(
        derive(pairs, segments=f"filter(segments, s -> {overlaps_allele})"),
        exon_dist=f"""if(inside, array_min(transform(segments, s -> {distance})),
            greatest(tx_start - `end`, start - tx_end))""",
    )


def _affects_range(low: str, high: str) -> str:
    """Build SQL that checks for an affected base of segment ``s`` in ``[low, high]``."""
    return f"greatest(hit_lo, s.lo, {low}) <= least(hit_hi, s.hi, {high})"


_BEFORE_CDS = "coding AND greatest(hit_lo, s.lo) < cds_lo"
_AFTER_CDS = "coding AND least(hit_hi, s.hi) > cds_hi"
_WITHIN_CDS = f"coding AND {_affects_range('cds_lo', 'cds_hi')}"
_EXON_TERMS = {
    "5_prime_UTR_exon_variant": _BEFORE_CDS,
    "coding_sequence_variant": _WITHIN_CDS,
    "3_prime_UTR_exon_variant": _AFTER_CDS,
    "non_coding_transcript_exon_variant": "NOT coding",
    "splice_region_variant": (
        "s.spliced_lo AND hit_lo <= s.lo + 2 OR s.spliced_hi AND hit_hi >= s.hi - 2"
    ),
}
_INTRON_TERMS = {
    "5_prime_UTR_intron_variant": _BEFORE_CDS,
    "coding_transcript_intron_variant": _WITHIN_CDS,
    "3_prime_UTR_intron_variant": _AFTER_CDS,
    "non_coding_transcript_intron_variant": "NOT coding",
    "splice_donor_variant": "hit_lo <= s.lo + 1",
    "splice_acceptor_variant": "hit_hi >= s.hi - 1",
    "splice_region_variant": f"{_affects_range('s.lo + 2', 's.lo + 7')} OR {_affects_range('s.hi - 7', 's.hi - 2')}",
}
_FLANK_TERMS = {
    "upstream_gene_variant": "hit_lo < tx_lo",
    "downstream_gene_variant": "hit_hi > tx_hi",
}


def with_region_terms(pairs: DataFrame) -> DataFrame:
    """Add ``region_terms``, a bitmask of the transcript regions the affected bases overlap."""
    segment_mask = f"""CASE
        WHEN NOT {overlaps("s.lo", "s.hi", "hit_lo", "hit_hi")} THEN 0
        WHEN s.is_exon THEN {_build_term_bitmask(_EXON_TERMS)}
        ELSE {_build_term_bitmask(_INTRON_TERMS)} END"""
    region_mask = f"aggregate(segments, {_build_term_bitmask(_FLANK_TERMS)}, (terms, s) -> terms | {segment_mask})"
    return derive_once(pairs, region_terms=region_mask)


def with_coding_effect(pairs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Add ``coding_effect`` (null outside the coding sequence) and the final ``terms`` bitmask.

    Requires ``region_terms``. Coding hits get the ``spliced`` sequence. Substitutions also get
    ``codons``: the ``number`` of the first affected codon, and the ``old`` and ``new`` residues of
    all affected codons. The original bases come from the genome, not from REF.
    """
    in_cds = has_term("region_terms", "coding_sequence_variant")
    translated = derive(
        with_sequence_where(pairs, transcripts, in_cds),
        codons=f"if({in_cds} AND {LENGTH_DELTA} = 0, {_build_alt_codons()}, NULL)",
    )

    def has_unmatched_stop(residues: str, other: str) -> str:
        return f"""contains({residues}, '*') AND exists(sequence(1, length({residues})),
            i -> substring({residues}, i, 1) = '*' AND substring({other}, i, 1) != '*')"""

    effect = first_matching_label(
        {
            "frameshift_variant": f"{LENGTH_DELTA} % 3 != 0",
            "inframe_insertion": f"{LENGTH_DELTA} > 0",
            "inframe_deletion": f"{LENGTH_DELTA} < 0",
            "coding_sequence_variant": "codons.unreadable",
            "start_lost": "codons.number = 1 AND left(codons.old, 1) != left(codons.new, 1)",
            "stop_gained": has_unmatched_stop("codons.new", "codons.old"),
            "stop_lost": has_unmatched_stop("codons.old", "codons.new"),
            "missense_variant": "codons.old != codons.new",
        },
        otherwise="synonymous_variant",
    )
    classified = derive(translated, coding_effect=f"if({in_cds}, {effect}, NULL)")
    effect_bit = (
        f"shiftleft(1, find_in_set(coding_effect, '{','.join(EFFECT_TERMS)}') - 1)"
    )
    refined_mask = (
        f"(region_terms ^ {term_bit('coding_sequence_variant')}) | {effect_bit}"
    )
    return derive(classified, terms=f"coalesce({refined_mask}, region_terms)")


def _build_alt_codons() -> str:
    """Build SQL that applies a substitution to the affected codons, which may span exons."""
    lo = "greatest(s.lo, ref_lo, cds_lo)"
    hi = "least(s.hi, ref_hi, cds_hi)"
    alt_bases = f"""substring(
        {orient_to_strand("alternative", "strand")}, int({lo} - ref_lo + 1), int({hi} - {lo} + 1))"""
    codon_start = "(cds_offset - cds_offset % 3)"
    n_bases = "(cds_offset % 3 + length(put_in) + 2) DIV 3 * 3"
    alt_codons = "overlay(old_codons, put_in, cds_offset % 3 + 1)"
    return let(
        f"""struct(
            cds_offset DIV 3 + 1 AS number,
            {translate_codons("old_codons", "chrom")} AS old,
            {translate_codons(alt_codons, "chrom")} AS new,
            length(old_codons) % 3 != 0 OR contains(concat(old_codons, put_in), 'N')
                AS unreadable)""",
        exons=f"filter(segments, s -> s.is_exon AND {lo} <= {hi})",
        cds_offset=f"get(transform(exons, s -> int(s.before + {lo} - s.lo - utr5_length)), 0)",
        put_in=f"array_join(transform(exons, s -> {alt_bases}), '')",
        old_codons=subsequence(
            "spliced",
            f"int(utr5_length + {codon_start} + 1)",
            f"int(least({n_bases}, cds_length - {codon_start}))",
        ),
    )


def predict_effects(
    alleles: DataFrame, transcripts: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Return one row per allele and nearby transcript, with region terms and coding effect."""
    pairs = with_region_terms(join_alleles_to_transcripts(alleles, transcripts, flank))
    return with_coding_effect(pairs, transcripts)


def get_coding_pairs(alleles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return allele-transcript pairs that affect coding sequence, with their ``coding_effect``."""
    pairs = with_region_terms(
        join_alleles_to_transcripts(
            alleles, transcripts.filter("coding"), ADJACENT_FLANK
        )
    )
    coding_pairs = pairs.filter(has_term("region_terms", "coding_sequence_variant"))
    return with_coding_effect(coding_pairs, transcripts)
