"""Genomic interval joins, implemented as equi-joins on position bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusflow.functions.spans import join_bin, join_bins, overlaps
from locusflow.operators.keyed import CONTIG
from locusflow.runtime.frames import derive
from locusflow.runtime.parallel import broadcast_threshold, fits_broadcast

Span = tuple[str, str]

# Approximate text-to-file size ratio; Spark's broadcast threshold assumes compressed files.
_TEXT_PER_FILE_BYTE = 8


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    on: Sequence[str] = tuple(CONTIG),
    bin_shift: int = 16,
) -> DataFrame:
    """Inner join rows that match on the join keys in ``on`` and have overlapping spans.

    Both sides are exploded into the bins of ``2 ** bin_shift`` positions that they overlap. A pair
    is kept only in the bin of its first shared position, which avoids duplicates without a
    ``distinct``. Apart from ``on``, the two sides must have different column names.

    ``right`` is broadcast if it is small enough after binning; otherwise both sides are shuffled
    for a sort-merge join. The strategy is hinted explicitly because Spark's size estimates do not
    account for long spans being replicated across bins.
    """

    def explode_bins(df: DataFrame, span: Span) -> DataFrame:
        start, end = span
        bins = f"explode({join_bins(start, end, bin_shift)}) AS _bin"
        return df.filter(f"{start} <= {end}").selectExpr("*", bins)

    strategy = (
        "broadcast" if _can_broadcast_binned(right, right_span, bin_shift) else "merge"
    )
    first_shared_bin = join_bin(f"greatest({left_span[0]}, {right_span[0]})", bin_shift)
    return (
        explode_bins(left, left_span)
        .join(explode_bins(right, right_span).hint(strategy), ["_bin", *on])
        .filter(f"{overlaps(*left_span, *right_span)} AND _bin = {first_shared_bin}")
        .drop("_bin")
    )


def _can_broadcast_binned(df: DataFrame, span: Span, bin_shift: int) -> bool:
    if not fits_broadcast(df):
        return False
    n_bins = f"greatest({join_bin(span[1], bin_shift)} - {join_bin(span[0], bin_shift)} + 1, 0)"
    (n_bytes,) = df.selectExpr(
        f"sum({n_bins} * octet_length(string(struct(*))))"
    ).first()
    return (n_bytes or 0) <= _TEXT_PER_FILE_BYTE * broadcast_threshold(df)


def trim_overlaps(
    spans: DataFrame, group_keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Trim each group's spans so that they are disjoint but still cover the same positions.

    Each group is processed by a single task, so ``group_keys`` should include a bin column.
    """
    prev_max_end = f"""max({end}) OVER (PARTITION BY {", ".join(group_keys)} ORDER BY {start}, {end}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    trimmed = derive(spans, **{start: f"greatest({start}, {prev_max_end} + 1)"})
    return trimmed.filter(f"{start} <= {end}")
