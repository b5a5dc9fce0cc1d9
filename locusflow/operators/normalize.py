"""Left-align and trim alleles so that equivalent variants share a key (Tan et al. 2015).

The standard algorithm shifts an allele one base at a time, with a genome lookup per step. This
module uses a closed form instead. An allele is shiftable only if one of REF and ALT equals the
other prefixed with a repeat ``unit``. It shifts left for as long as the genome repeats that unit,
which reduces to a string comparison. Only distinct shiftable alleles are therefore joined to the
genome; all others are trimmed in place.
"""

from pyspark.sql import DataFrame

from locusflow.functions.sequence import (
    rotate_right,
    shared_prefix_length,
    shared_suffix_length,
    subsequence,
    variant_type,
)
from locusflow.operators.genome import GAP, Genome
from locusflow.operators.keyed import CONTIG
from locusflow.runtime.frames import derive, derive_once, summarize, union_all
from locusflow.runtime.parallel import fits_broadcast
from locusflow.runtime.scratch import materialize

_SHIFT_KEY = ["pos", *CONTIG, "unit"]
_INITIAL_SEARCH_WINDOW = 4096
_SEARCH_WINDOW_MULTIPLIER = 16


def normalize_alleles(alleles: DataFrame, genome: Genome) -> DataFrame:
    """Normalize upper-case ``reference`` and ``alternative`` at ``release``, ``chrom``, ``pos``.

    Replaces both alleles, adds ``start``, ``end`` and ``var_type``, and preserves all rows and
    other columns. REF is not validated against the genome; identical REF and ALT stay unchanged.
    """
    return shift_alleles(alleles, compute_shifts(alleles, genome))


def _with_repeat_unit(alleles: DataFrame) -> DataFrame:
    length_diff = "length(reference) - length(alternative)"
    return derive_once(
        alleles,
        unit=f"""CASE
            WHEN {length_diff} > 0 AND endswith(reference, alternative) THEN left(reference, {length_diff})
            WHEN {length_diff} < 0 AND endswith(alternative, reference)
                THEN left(alternative, -({length_diff})) END""",
    )


def shift_alleles(alleles: DataFrame, shifts: DataFrame) -> DataFrame:
    """Normalize alleles using the output of ``compute_shifts`` for them or for a superset."""
    with_unit = _with_repeat_unit(alleles)
    shiftable = with_unit.filter("unit IS NOT NULL")
    if fits_broadcast(shifts):
        with_shift = with_unit.join(shifts.hint("broadcast"), _SHIFT_KEY, "left")
    else:
        with_shift = union_all(
            [shiftable.join(shifts, _SHIFT_KEY), with_unit.filter("unit IS NULL")]
        )
    return derive(
        _trim_shared_bases(_apply_shift(with_shift)),
        end="start + length(reference) - 1",
        var_type=variant_type("reference", "alternative"),
    )


def compute_shifts(alleles: DataFrame, genome: Genome) -> DataFrame:
    """Compute each shiftable allele's left ``shift`` and the ``anchor`` base or gap that ends it.

    Alleles in a repeat longer than the search window are retried with a larger window. The gap
    before the first base of a contig guarantees termination.
    """
    pending = (
        _with_repeat_unit(alleles)
        .filter("unit IS NOT NULL")
        .selectExpr(*_SHIFT_KEY)
        .distinct()
    )
    resolved = []
    window_size = _INITIAL_SEARCH_WINDOW
    while True:
        shifts = materialize(
            _find_nearest_mismatch(pending, genome, window_size), "shifts"
        )
        resolved.append(shifts.filter("shift IS NOT NULL"))
        pending = shifts.filter("shift IS NULL").selectExpr(*_SHIFT_KEY)
        if pending.isEmpty():
            return union_all(resolved)
        window_size *= _SEARCH_WINDOW_MULTIPLIER


def _find_nearest_mismatch(
    shiftable: DataFrame, genome: Genome, window_size: int
) -> DataFrame:
    """Compare each tile in the search window with the repeat unit and keep the nearest mismatch."""
    flanks = genome.pieces(
        shiftable, f"least(pos - 1, greatest(pos - {window_size}, 0))", "pos - 1"
    )
    offset = "(pos - piece_start - octet_length(piece))"
    n_copies = "CAST(octet_length(piece) DIV length(unit) + 1 AS INT)"
    expected = derive(
        flanks, repeated=f"repeat({rotate_right('unit', offset)}, {n_copies})"
    )
    compared = derive(expected, alike=shared_suffix_length("piece", "repeated"))
    anchor = subsequence("piece", "-alike - 1", "1")
    mismatch = f"""if(alike < octet_length(piece),
        struct({offset} + alike AS shift, {anchor} AS anchor), NULL)"""
    return summarize(compared, _SHIFT_KEY, stop=f"min({mismatch})").selectExpr(
        *_SHIFT_KEY, "stop.*"
    )


def _apply_shift(alleles: DataFrame) -> DataFrame:
    """Left-align shiftable alleles. At a gap, the padding base goes on the right instead."""
    rotated = derive(
        alleles,
        unit=rotate_right("unit", "shift"),
        is_deletion="length(reference) > length(alternative)",
    )
    has_anchor = f"anchor != '{GAP}'"
    shorter = f"""CASE
        WHEN {has_anchor} THEN anchor
        WHEN shift > 0 THEN left(unit, 1)
        WHEN shift = 0 THEN left(if(is_deletion, alternative, reference), 1) END"""
    longer = f"if({has_anchor}, concat(anchor, unit), concat(unit, {shorter}))"
    shifted = derive(
        rotated,
        start=f"coalesce(pos - shift - if({has_anchor}, 1, 0), pos)",
        reference=f"coalesce(if(is_deletion, {longer}, {shorter}), reference)",
        alternative=f"coalesce(if(is_deletion, {shorter}, {longer}), alternative)",
    )
    return shifted.drop("unit", "shift", "anchor", "is_deletion")


def _trim_shared_bases(alleles: DataFrame) -> DataFrame:
    """Trim the common suffix, then the common prefix, leaving at least one base in each allele."""
    max_trim = "(least(length(reference), length(alternative)) - 1)"
    skip_trim = f"{max_trim} = 0 OR reference = alternative"
    with_shared_lengths = derive(
        alleles,
        tail=f"if({skip_trim}, 0, {shared_suffix_length('reference', 'alternative')})",
        head=f"if({skip_trim}, 0, {shared_prefix_length('reference', 'alternative')})",
    )
    prefix_length = f"least(head, {max_trim} - tail)"

    def trim_allele(allele: str) -> str:
        return f"substring({allele}, {prefix_length} + 1, length({allele}) - {prefix_length} - tail)"

    trimmed = derive_once(
        with_shared_lengths,
        start=f"start + {prefix_length}",
        reference=trim_allele("reference"),
        alternative=trim_allele("alternative"),
    )
    return trimmed.drop("head", "tail")
