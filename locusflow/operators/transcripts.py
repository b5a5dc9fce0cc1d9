"""Build transcript models and join variants to overlapping or nearby transcripts."""

from pyspark.sql import DataFrame

from locusflow.functions.contigs import normalize_contig
from locusflow.functions.sequence import orient_to_strand
from locusflow.functions.spans import shared_positions
from locusflow.functions.text import let
from locusflow.operators.genome import GAP, Genome
from locusflow.operators.intervals import overlap_join
from locusflow.operators.keyed import CONTIG
from locusflow.options import DEFAULT_FLANK
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.parallel import fits_broadcast
from locusflow.runtime.scratch import materialize

GENE_SOURCES = ("refseq", "ensembl")
TRANSCRIPT_KEY = ["release", "gene_source", "accession"]

_POSITION_SENTINEL = f"{2**40}L"


def transcript_models(exon_rows: DataFrame) -> DataFrame:
    """Return one row per transcript, with its gene, span, coding span and ascending ``exons``.

    Exons are deduplicated, and conflicting values within a transcript resolve to the minimum.
    A transcript is ``coding`` if both ``cds_start`` and ``cds_end`` are set.
    """
    models = summarize(
        exon_rows,
        ["genome_release AS release", "gene_source", "accession"],
        gene_id="min(gene_id)",
        alt_gene_id="min(alt_gene_id)",
        chrom=f"min({normalize_contig('chrom')})",
        strand="min(strand)",
        tx_start="min(exon_start)",
        tx_end="max(exon_end)",
        cds_start="min(cds_start)",
        cds_end="min(cds_end)",
        exons="sort_array(collect_set(struct(exon_start, exon_end)))",
    )
    is_coding = "cds_start IS NOT NULL AND cds_end IS NOT NULL"
    return derive(
        models,
        n_exons="size(exons)",
        coding=is_coding,
        cds_length=f"if({is_coding}, {_count_exon_bases('cds_start', 'cds_end')}, 0L)",
    )


def _count_exon_bases(start: str, end: str) -> str:
    overlap_length = shared_positions("e.exon_start", "e.exon_end", start, end)
    return f"aggregate(exons, 0L, (total, e) -> total + {overlap_length})"


def with_spliced_sequence(models: DataFrame, genome: Genome) -> DataFrame:
    """Add ``spliced``: the concatenated exons in strand orientation, with N for missing bases."""
    exons = models.selectExpr(*TRANSCRIPT_KEY, "chrom", "inline_outer(exons)")
    sequences = summarize(
        genome.pieces(exons, "exon_start", "exon_end"),
        TRANSCRIPT_KEY,
        spliced="array_join(sort_array(collect_list(struct(piece_start, piece))).piece, '')",
    )
    spliced = orient_to_strand(f"replace(spliced, '{GAP}', 'N')", "strand")
    return derive(models.join(sequences, TRANSCRIPT_KEY), spliced=spliced)


def with_sequence_where(
    pairs: DataFrame, transcripts: DataFrame, condition: str
) -> DataFrame:
    """Add the transcript's ``spliced`` sequence where ``condition`` is true, and null elsewhere.

    Sequences are long and few pairs need one, so they are excluded from interval joins. If they are
    too large to broadcast, only the pairs that satisfy ``condition`` are shuffled for the join.
    """
    sequences = transcripts.filter("coding").selectExpr(
        *TRANSCRIPT_KEY, "spliced", "true AS _needed"
    )
    flagged = derive(pairs, _needed=f"({condition}) IS TRUE")
    join_key = [*TRANSCRIPT_KEY, "_needed"]
    if fits_broadcast(transcripts):
        return flagged.join(sequences.hint("broadcast"), join_key, "left").drop(
            "_needed"
        )
    flagged = materialize(flagged, "pairs")
    enriched = flagged.filter("_needed").join(sequences.hint("merge"), join_key, "left")
    return union_all([enriched, flagged.filter("NOT _needed")]).drop("_needed")


def strand_span(start: str, end: str) -> tuple[str, str]:
    """Return SQL for a span in strand coordinates, which always increase from 5' to 3'.

    Positions are negated on the ``-`` strand, so transcript rules only need to handle one direction.
    """
    return (
        f"if(strand = '-', -({end}), {start})",
        f"if(strand = '-', -({start}), {end})",
    )


def with_segments(models: DataFrame) -> DataFrame:
    """Convert transcripts to strand coordinates for effect prediction.

    ``tx_lo`` to ``tx_hi`` is the transcript span and ``cds_lo`` to ``cds_hi`` the coding span;
    ``utr5_length`` counts the exon bases before the coding span. ``segments`` replaces ``exons``
    and lists exons and introns from 5' to 3'. Each has its span (``lo`` to ``hi``), ``is_exon``,
    the exon ``number`` (of the preceding exon for introns), the count of exon bases ``before`` it
    and, for exons, whether each end is a splice site.
    """
    tx_lo, tx_hi = strand_span("tx_start", "tx_end")
    cds_lo, cds_hi = strand_span("cds_start", "cds_end")
    exon_lo, exon_hi = strand_span("e.exon_start", "e.exon_end")
    utr5_length = _count_exon_bases(
        "if(strand = '-', cds_end + 1, tx_start)",
        "if(strand = '-', tx_end, cds_start - 1)",
    )
    oriented = derive(
        models,
        tx_lo=tx_lo,
        tx_hi=tx_hi,
        cds_lo=f"if(coding, {cds_lo}, NULL)",
        cds_hi=f"if(coding, {cds_hi}, NULL)",
        utr5_length=f"if(coding, {utr5_length}, 0L)",
        exons=f"sort_array(transform(exons, e -> struct({exon_lo} AS lo, {exon_hi} AS hi)))",
    )
    offsets = """aggregate(exons, array(0L),
        (sums, e) -> array_append(sums, element_at(sums, -1) + e.hi - e.lo + 1))"""
    exon_and_intron = """array(
        struct(e.lo AS lo, e.hi AS hi, true AS is_exon, i + 1 AS number, offsets[i] AS before,
            coalesce(get(exons, i - 1).hi + 1 < e.lo, false) AS spliced_lo,
            coalesce(get(exons, i + 1).lo - 1 > e.hi, false) AS spliced_hi),
        struct(e.hi + 1 AS lo, get(exons, i + 1).lo - 1 AS hi, false AS is_exon, i + 1 AS number,
            offsets[i + 1] AS before, false AS spliced_lo, false AS spliced_hi))"""
    interleaved = f"flatten(transform(exons, (e, i) -> {exon_and_intron}))"
    segments = let(f"filter({interleaved}, s -> s.lo <= s.hi)", offsets=offsets)
    return derive(oriented, segments=segments).drop("exons", "cds_start", "cds_end")


def join_nearby_transcripts(
    variants: DataFrame, transcripts: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Join each variant to every transcript within ``flank`` bases of it."""
    padded_span = (f"tx_start - {flank}", f"tx_end + {flank}")
    return overlap_join(variants, transcripts, ("start", "end"), padded_span)


def find_nearest_transcripts(
    alleles: DataFrame, transcripts: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Find the nearest transcript for each allele and gene source with none within ``flank``.

    Only the allele's contig is searched. Adds ``gene_source``, ``accession``, ``gene_id``,
    ``coding`` and the distance as ``exon_dist``. Ties are broken by the smallest accession. Each
    such allele lies in exactly one intergenic gap, whose row holds both neighbouring transcripts,
    so the alleles need not be sorted.
    """
    gaps = _intergenic_gaps(transcripts, flank)
    intergenic_alleles = overlap_join(
        alleles, gaps, ("start", "start"), ("gap_start", "gap_end"), bin_shift=22
    ).filter("`end` <= gap_end")

    def build_candidate(side: str, distance: str) -> str:
        fields = ", ".join(
            f"{side}.{name} AS {name}" for name in ("accession", "gene_id", "coding")
        )
        return f"if({side} IS NULL, NULL, struct({distance} AS exon_dist, {fields}))"

    preceding = build_candidate("behind", "start + behind.negated_end")
    following = build_candidate("ahead", "ahead.tx_start - `end`")
    return intergenic_alleles.selectExpr(
        *alleles.columns,
        "gene_source",
        f"inline(array(least({preceding}, {following})))",
    )


def _intergenic_gaps(transcripts: DataFrame, flank: int) -> DataFrame:
    """Return the intervals outside all flanked transcripts, with the transcript on either side.

    Among transcripts that start within ``2 * flank`` of each other, only the first can be preceded
    by a gap. Transcripts are therefore pre-aggregated into bins by start position, which bounds the
    window partition size by the contig length, regardless of the number of transcripts.
    """
    partition_key = [*CONTIG, "gene_source"]
    bins = summarize(
        transcripts,
        [*partition_key, f"tx_start DIV {2 * flank + 1} AS cell"],
        opening="min(struct(tx_start, accession, gene_id, coding))",
        closing="min(struct(-tx_end AS negated_end, accession, gene_id, coding))",
    )
    window = f"PARTITION BY {', '.join(partition_key)} ORDER BY cell"
    windowed_bins = derive(
        bins,
        earlier=f"min(closing) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        is_last=f"lead(cell) OVER ({window}) IS NULL",
    )
    neighbours = windowed_bins.selectExpr(
        *partition_key,
        """inline(slice(
            array(
                struct(earlier AS behind, opening AS ahead),
                struct(least(earlier, closing) AS behind, NULL AS ahead)),
            1, if(is_last, 2, 1)))""",
    )
    return derive(
        neighbours,
        gap_start=f"coalesce(-behind.negated_end + {flank + 1}, -{_POSITION_SENTINEL})",
        gap_end=f"coalesce(ahead.tx_start - {flank + 1}, {_POSITION_SENTINEL})",
    )
