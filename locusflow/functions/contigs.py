"""Genome releases, contig names and pseudo-autosomal regions."""

from collections.abc import Mapping, Sequence

from locusflow.functions.text import is_in, quote

RELEASES = ("GRCh37", "GRCh38")
AUTOSOMES = tuple(str(number) for number in range(1, 23))
NUCLEAR_CONTIGS = (*AUTOSOMES, "X", "Y")
MAIN_CONTIG_PATTERN = "(chr)?([0-9]+|X|Y|M|MT)"

ParRanges = Mapping[str, Sequence[tuple[int, int]]]

# The pseudo-autosomal regions of X, as published with each assembly.
PUBLISHED_PAR: ParRanges = {
    "GRCh37": ((60_001, 2_699_520), (154_931_044, 155_260_560)),
    "GRCh38": ((10_001, 2_781_479), (155_701_383, 156_030_895)),
}
# Many existing variant databases were populated with the two assemblies' ranges swapped. Counts
# that must match such a database need the same ranges.
SWAPPED_PAR: ParRanges = {
    "GRCh37": PUBLISHED_PAR["GRCh38"],
    "GRCh38": PUBLISHED_PAR["GRCh37"],
}


def check_release(release: str) -> str:
    """Return ``release`` if it is supported, else raise ``ValueError``."""
    if release not in RELEASES:
        raise ValueError(
            f"unknown genome release {release!r}; expected one of {RELEASES}"
        )
    return release


def strip_chr_prefix(contig: str) -> str:
    """Remove a leading ``chr`` from a contig name."""
    return f"if(startswith({contig}, 'chr'), substring({contig}, 4), {contig})"


def normalize_contig(contig: str) -> str:
    """Normalise a contig name to the join key all tables use: no ``chr``, and ``MT`` for ``M``."""
    return f"if({contig} IN ('M', 'chrM'), 'MT', {strip_chr_prefix(contig)})"


def contig_number(chrom: str) -> str:
    """Map a normalised contig to 1-22 for autosomes, 23 for X, 24 for Y, 25 for MT, else null."""
    names = ",".join((*NUCLEAR_CONTIGS, "MT"))
    return f"nullif(find_in_set({chrom}, '{names}'), 0)"


def is_autosome(chrom: str) -> str:
    """Check whether a normalised contig is one of 1 to 22."""
    return is_in(chrom, AUTOSOMES)


def is_x_specific(
    release: str, chrom: str, position: str, par_ranges: ParRanges
) -> str:
    """Check whether a position is on X outside the pseudo-autosomal regions (haploid in males)."""
    par_conditions = [
        f"({release} = {quote(release_name)} AND {position} BETWEEN {start} AND {end})"
        for release_name, ranges in par_ranges.items()
        for start, end in ranges
    ]
    return f"({chrom} = 'X' AND NOT ({' OR '.join(par_conditions) or 'false'}))"
