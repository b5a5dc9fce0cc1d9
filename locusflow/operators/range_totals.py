"""Range aggregation over the items in a span, at a cost nearly independent of span length.

A 50 Mb deletion overlaps half a million coverage windows. Joining it to each of them would
dominate a job, so items are pre-aggregated at three bin sizes. A span joins individual items only
in the two smallest bins containing its endpoints, and uses the largest bins that fit in between.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame

from locusflow.functions.spans import POSITION_LIMIT, join_bin, join_bins
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.scratch import materialize

_BIN_SHIFT = 12
# Bin size at each level, as log2 of the number of smallest bins it contains.
_LEVEL_SHIFTS = (0, 6, 12)
_ITEM_LEVEL = -1

_FIRST_BIN = join_bin("start", _BIN_SHIFT)
_LAST_BIN = join_bin("`end`", _BIN_SHIFT)
_BIN_START = f"shiftleft(_bin, {_BIN_SHIFT})"
_BIN_END = (
    f"if({_BIN_START} < {POSITION_LIMIT}, {_BIN_START} + {2**_BIN_SHIFT - 1}, {2**62}L)"
)

# Builds SQL for an item's contribution to a total over positions ``low`` to ``high``. Must be
# additive: splitting the range must give two values that sum to the value of the whole range.
ContributionFn = Callable[[str, str], str]


def _interior_bins() -> str:
    """Build SQL for the fewest (level, bin) pairs covering all bins strictly between a span's ends."""

    def interior_bounds(shift: int) -> tuple[str, str]:
        return f"(shiftright(_first, {shift}) + 1)", f"(shiftright(_last, {shift}) - 1)"

    def bin_range(level: int, first: str, last: str) -> str:
        bins = f"if({first} <= {last}, sequence({first}, {last}), array())"
        return f"transform({bins}, bin -> struct({level} AS _level, bin AS _bin))"

    ranges = []
    for level, (shift, coarse_shift) in enumerate(
        zip_longest(_LEVEL_SHIFTS, _LEVEL_SHIFTS[1:])
    ):
        first, last = interior_bounds(shift)
        if coarse_shift is None:
            ranges.append(bin_range(level, first, last))
            continue
        coarse_first, coarse_last = interior_bounds(coarse_shift)
        before = bin_range(
            level, first, f"shiftleft({coarse_first}, {coarse_shift - shift}) - 1"
        )
        after = bin_range(
            level, f"shiftleft({coarse_last} + 1, {coarse_shift - shift})", last
        )
        flanking_bins = f"concat({before}, {after})"
        ranges.append(
            f"if({coarse_first} <= {coarse_last}, {flanking_bins}, {bin_range(level, first, last)})"
        )
    return f"concat({', '.join(ranges)})"


def compute_range_totals(
    spans: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    totals: Mapping[str, ContributionFn],
    at_end: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum item contributions over each distinct span. Spans overlapping no item may be omitted.

    Args:
        spans: The ``on`` columns, ``start`` and ``end``.
        items: The ``on`` columns, ``item_start``, ``item_end`` and any columns the totals use.
        totals: Maps each total's name to a function giving an item's contribution to it.
        at_end: Additional totals over the items that overlap the bin containing a span's end.
            These expressions may reference the span's ``start`` and ``end``.
    """
    at_end = at_end or {}
    span_key = [*on, "start", "end"]
    binned_items = items.selectExpr(
        "*", f"explode({join_bins('item_start', 'item_end', _BIN_SHIFT)}) AS _bin"
    )
    parent_bins = ", ".join(
        f"struct({level} AS level, shiftright(_bin, {shift}) AS bin)"
        for level, shift in enumerate(_LEVEL_SHIFTS)
    )
    bin_totals = summarize(
        binned_items.selectExpr("*", f"explode(array({parent_bins})) AS _parent"),
        [*on, "_parent.level AS _level", "_parent.bin AS _bin"],
        **{
            name: f"sum({contribution(_BIN_START, _BIN_END)})"
            for name, contribution in totals.items()
        },
    )
    index = union_all([derive(binned_items, _level=str(_ITEM_LEVEL)), bin_totals])

    boundary_bins = f"""transform(
        array_distinct(array(_first, _last)),
        bin -> struct({_ITEM_LEVEL} AS _level, bin AS _bin))"""
    probes = derive(
        spans.selectExpr(*span_key).distinct(), _first=_FIRST_BIN, _last=_LAST_BIN
    )
    probes = probes.selectExpr(
        "*", f"inline(concat({boundary_bins}, {_interior_bins()}))"
    )

    low = f"greatest(start, {_BIN_START})"
    high = f"least(`end`, {_BIN_END})"
    is_item = f"_level = {_ITEM_LEVEL}"
    return summarize(
        materialize(probes, "probes").join(index, ["_bin", "_level", *on]),
        span_key,
        **{
            name: f"sum(if({is_item}, {contribution(low, high)}, {name}))"
            for name, contribution in totals.items()
        },
        **{
            name: f"sum(if({is_item} AND _bin = _last, {sql}, 0))"
            for name, sql in at_end.items()
        },
    )
