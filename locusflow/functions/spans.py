"""Interval arithmetic on genomic spans. Coordinates are 1-based and inclusive at both ends."""

# Shift and first bin number of each level of the UCSC Genome Browser binning scheme, finest first
# (Kent et al. 2002).
BROWSER_BIN_LEVELS = ((17, 585), (20, 73), (23, 9), (26, 1), (29, 0))

# No human contig reaches this position. Larger positions are clamped to the last join bin, so that
# a corrupt coordinate cannot explode into billions of rows.
POSITION_LIMIT = 2**29


def overlaps(start_a: str, end_a: str, start_b: str, end_b: str) -> str:
    """Check whether two non-empty spans overlap."""
    return f"({start_a} <= {end_b} AND {start_b} <= {end_a})"


def shared_positions(start_a: str, end_a: str, start_b: str, end_b: str) -> str:
    """Return the overlap length of two spans."""
    return f"greatest(0L, least({end_a}, {end_b}) - greatest({start_a}, {start_b}) + 1)"


def reciprocal_overlap(start_a: str, end_a: str, start_b: str, end_b: str) -> str:
    """Return the overlap length of two spans as a fraction of the longer span."""
    max_length = f"greatest({end_a} - {start_a} + 1, {end_b} - {start_b} + 1, 1L)"
    return f"({shared_positions(start_a, end_a, start_b, end_b)} / {max_length})"


def floor_log2(number: str) -> str:
    """Return the base-2 logarithm of ``number`` rounded down, with a minimum of 0."""
    return f"(length(bin(greatest(1L, CAST({number} AS BIGINT)))) - 1)"


def join_bin(position: str, shift: int) -> str:
    """Return the index of the bin containing a position, for bins of size ``2 ** shift``."""
    return f"shiftright(least(greatest({position}, 0L), {POSITION_LIMIT}L), {shift})"


def join_bins(start: str, end: str, shift: int) -> str:
    """Return the indices of all join bins that a non-empty span overlaps."""
    return f"sequence({join_bin(start, shift)}, {join_bin(end, shift)})"


def browser_bin(start: str, end: str) -> str:
    """Return the smallest UCSC Genome Browser bin that contains a span; null if none does."""
    first = f"({start} - 1)"
    last = f"(greatest({start}, {end}) - 1)"
    branches = " ".join(
        f"WHEN shiftright({first}, {shift}) = shiftright({last}, {shift}) "
        f"THEN {offset} + shiftright({first}, {shift})"
        for shift, offset in BROWSER_BIN_LEVELS
    )
    return f"try_cast(CASE {branches} END AS INT)"
