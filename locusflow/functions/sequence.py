"""DNA and protein sequence expressions."""

from collections.abc import Callable
from itertools import product

from locusflow.functions.text import is_full_match

# The standard and the vertebrate mitochondrial genetic code (NCBI tables 1 and 2), as one amino
# acid per codon in the order TTT, TTC, TTA, ..., GGG.
CODONS = tuple(map("".join, product("TCAG", repeat=3)))
STANDARD_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
MITOCHONDRIAL_CODE = "FFLLSSSSYY**CCWWLLLLPPPPHHQQRRRRIIMMTTTTNNKKSS**VVVVAAAADDEEGGGG"
UNKNOWN_RESIDUE = "X"


def is_bases(text: str) -> str:
    """Check whether ``text`` consists of one or more of the letters ACGTN, ignoring case."""
    return is_full_match(text, "[ACGTNacgtn]+")


def upper_bases(bases: str) -> str:
    """Upper-case bases without ``upper``, which takes seconds per JVM to load Unicode tables."""
    for base in "ACGTN":
        bases = f"replace({bases}, '{base.lower()}', '{base}')"
    return bases


def orient_to_strand(bases: str, strand: str) -> str:
    """Reverse-complement upper-case bases on the ``-`` strand; otherwise leave them unchanged."""
    return f"if({strand} = '-', reverse(translate({bases}, 'ACGT', 'TGCA')), {bases})"


def variant_type(ref: str, alt: str) -> str:
    """Classify a variant as ``snv``, ``mnv`` or ``indel``."""
    return f"""CASE
        WHEN length({ref}) != length({alt}) THEN 'indel'
        WHEN length({ref}) = 1 THEN 'snv'
        ELSE 'mnv' END"""


def subsequence(bases: str, position: str, length: str | None = None) -> str:
    """Take a substring of long ASCII text by byte offset, which avoids scanning from the start."""
    return f"string(substring(binary({bases}), {position}{f', {length}' if length else ''}))"


def _shared_length(seq_a: str, seq_b: str, slice_fn: Callable[[str, str], str]) -> str:
    """Binary search for the greatest length at which ``slice_fn`` of two ASCII strings is equal."""
    max_length = f"least(octet_length({seq_a}), octet_length({seq_b}))"
    candidate = "(shared + shiftleft(1, power))"
    return f"""if({max_length} = 0 OR {slice_fn(seq_a, "1")} != {slice_fn(seq_b, "1")}, 0, aggregate(
        sequence(length(bin({max_length})) - 1, 0, -1), 0,
        (shared, power) -> if(
            {candidate} <= {max_length} AND {slice_fn(seq_a, candidate)} = {slice_fn(seq_b, candidate)},
            {candidate}, shared)))"""


def shared_prefix_length(seq_a: str, seq_b: str) -> str:
    """Return the length of the longest common prefix of two sequences."""
    return _shared_length(seq_a, seq_b, lambda seq, n: subsequence(seq, "1", n))


def shared_suffix_length(seq_a: str, seq_b: str) -> str:
    """Return the length of the longest common suffix of two sequences."""
    return _shared_length(seq_a, seq_b, lambda seq, n: subsequence(seq, f"-{n}", n))


def rotate_right(text: str, shift: str) -> str:
    """Rotate a non-empty string right by ``shift`` characters."""
    offset = f"CAST(({shift}) % length({text}) AS INT)"
    return f"concat(right({text}, {offset}), left({text}, length({text}) - {offset}))"


def translate_codons(bases: str, chrom: str) -> str:
    """Translate complete codons to one-letter amino acids. Codons containing N become X."""
    genetic_code = f"""if({chrom} = 'MT',
        '{UNKNOWN_RESIDUE}{MITOCHONDRIAL_CODE}', '{UNKNOWN_RESIDUE}{STANDARD_CODE}')"""
    return f"""array_join(transform(
        regexp_extract_all({bases}, '...', 0),
        codon -> substring({genetic_code}, find_in_set(codon, '{",".join(CODONS)}') + 1, 1)), '')"""


def truncate_after_first_stop(bases: str, chrom: str) -> str:
    """Truncate ``bases`` after the first in-frame stop codon, if there is one."""

    def build_pattern(genetic_code: str) -> str:
        stop_codons = "|".join(
            codon for codon, residue in zip(CODONS, genetic_code) if residue == "*"
        )
        return f"'^(?:...)*?(?:{stop_codons})|.*'"

    pattern = f"if({chrom} = 'MT', {build_pattern(MITOCHONDRIAL_CODE)}, {build_pattern(STANDARD_CODE)})"
    return f"regexp_extract({bases}, {pattern}, 0)"
