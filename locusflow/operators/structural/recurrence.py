"""Find structural variants that recur across a cohort.

A common deletion is called in most cases with slightly different breakpoints, so a self-join would
be quadratic in the cohort size. Instead, calls are grouped into *cliques*: grid cells small enough
that all spans in a cell match each other. Each call is compared with the bounding box of each
nearby clique. It usually matches the whole box or none of it, so the members need not be compared.
Partially matched boxes are subdivided recursively, so a call is compared only with boxes on the
boundary of its match region: roughly the square root of the number of calls at a dense locus.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from locusflow.functions.spans import floor_log2, reciprocal_overlap
from locusflow.operators.components import connected_components
from locusflow.operators.keyed import CONTIG
from locusflow.operators.structural.grid import (
    grid_cell,
    overlap_tolerance,
    candidate_cells,
)
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.parallel import prepare_lookup_for_join
from locusflow.runtime.scratch import materialize

_MATCH_KEY = [*CONTIG, "sv_type"]
_LENGTH = "(`end` - start + 1)"
_BOUNDING_BOX_AGGREGATES = {
    "start_lo": "min(start)",
    "start_hi": "max(start)",
    "end_lo": "min(`end`)",
    "end_hi": "max(`end`)",
}
# Number of splits per axis. A box with at most _NUM_SPLITS**2 spans is split into single spans.
_NUM_SPLITS = 6


def _meets_min_overlap(start: str, end: str, min_overlap: float) -> str:
    return f"{reciprocal_overlap('start', '`end`', start, end)} >= {min_overlap!r}D"


def _with_clique(spans: DataFrame, min_overlap: float) -> DataFrame:
    level = floor_log2(f"{_LENGTH} * {(1 - min_overlap) / 2!r}D")
    cell = f"{level}, shiftright(start, {level}), shiftright(`end`, {level})"
    return materialize(
        derive(spans, clique=f"concat_ws(' ', {', '.join(_MATCH_KEY)}, {cell})"),
        "spans",
    )


def _touching(pairs: DataFrame, min_overlap: float) -> DataFrame:
    """Keep the probe-box pairs that match at least partially, flagging full matches as ``wholly``.

    The spans that match a probe form a convex set, so a box matches fully if all its corners do.
    """
    closest_point = (
        "least(greatest(start, start_lo), start_hi)",
        "least(greatest(`end`, end_lo), end_hi)",
    )
    all_corners_match = " AND ".join(
        _meets_min_overlap(start, end, min_overlap)
        for start in ("start_lo", "start_hi")
        for end in ("end_lo", "end_hi")
    )
    matches = derive(
        pairs.filter(_meets_min_overlap(*closest_point, min_overlap)),
        wholly=all_corners_match,
    )
    return materialize(matches.drop(*_BOUNDING_BOX_AGGREGATES), "nearby")


def _join_candidate_cliques(
    probes: DataFrame, spans: DataFrame, min_overlap: float
) -> DataFrame:
    """Join each probe to the cliques of ``spans`` whose bounding box it matches at least partially.

    The clique ID is returned as both ``clique`` and ``box``.
    """
    boxes = derive(
        summarize(spans, [*_MATCH_KEY, "clique"], **_BOUNDING_BOX_AGGREGATES),
        box="clique",
    )
    min_length = "(end_lo - start_hi + 1)"
    max_length = "(end_hi - start_lo + 1)"
    cells = candidate_cells(
        ("start_lo", "start_hi"),
        ("end_lo", "end_hi"),
        overlap_tolerance(max_length, min_overlap),
        (
            overlap_tolerance(f"{min_length} * {min_overlap!r}D", min_overlap),
            overlap_tolerance(f"{max_length} / {min_overlap!r}D", min_overlap),
        ),
    )
    binned = derive(
        probes,
        cell=grid_cell("start", "`end`", overlap_tolerance(_LENGTH, min_overlap)),
    )
    pairs = binned.join(
        boxes.selectExpr("*", f"explode({cells}) AS cell"), [*_MATCH_KEY, "cell"]
    )
    return _touching(pairs.drop(*_MATCH_KEY, "cell"), min_overlap)


def _iter_full_matches(
    candidates: DataFrame,
    calls: DataFrame,
    key_columns: Sequence[str],
    min_overlap: float,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Subdivide boxes until no partial matches remain.

    One full match resolves all probes with the same values in ``key_columns``. Each level yields
    its matched keys and its spans with their ``box``.
    """
    spans = calls.selectExpr("clique", "start", "end", "clique AS box").distinct()
    cell = ", ".join(
        f"{_NUM_SPLITS} * (`{axis}` - {axis}_lo) DIV ({axis}_hi - {axis}_lo + 1)"
        for axis in ("start", "end")
    )
    child_box = f"if(n_spans > {_NUM_SPLITS**2}, concat_ws(' ', box, {cell}), concat_ws(' ', box, start, `end`))"
    while True:
        matched_keys = prepare_lookup_for_join(
            candidates.filter("wholly").select(*key_columns).distinct()
        )
        yield matched_keys, spans
        unresolved = candidates.filter("NOT wholly").join(
            matched_keys, list(key_columns), "left_anti"
        )
        unresolved = materialize(
            unresolved.withColumnRenamed("box", "parent"), "borderline"
        )
        if unresolved.isEmpty():
            return
        parents = summarize(
            spans, ["box"], n_spans="count(*)", **_BOUNDING_BOX_AGGREGATES
        ).join(unresolved.selectExpr("parent AS box").distinct(), "box")
        parent_spans = spans.join(prepare_lookup_for_join(parents), "box")
        spans = materialize(
            parent_spans.selectExpr(
                "clique", "start", "end", "box AS parent", f"{child_box} AS box"
            ),
            "boxes",
        )
        boxes = summarize(spans, ["parent", "box"], **_BOUNDING_BOX_AGGREGATES)
        candidates = _touching(
            unresolved.join(boxes, "parent").drop("parent"), min_overlap
        )


def cluster_calls(svs: DataFrame, min_overlap: float = 0.75) -> DataFrame:
    """Cluster spans of the same type that are transitively connected by reciprocal overlap.

    Returns one row per cluster, identified by its first member, with the span covering all members,
    the call count ``n_calls`` and the distinct set count ``n_sets``.
    """
    member_key = ["file_id", "line_no", "allele_no"]
    calls = _with_clique(
        svs.selectExpr(*member_key, "set_id", *_MATCH_KEY, "start", "end"), min_overlap
    )
    spans = calls.selectExpr(*_MATCH_KEY, "start", "end", "clique").distinct()
    candidates = _join_candidate_cliques(
        spans.withColumnRenamed("clique", "a"), calls, min_overlap
    )
    levels = _iter_full_matches(
        candidates.filter("a < clique"), calls, ["a", "clique"], min_overlap
    )
    components = connected_components(
        union_all(edges.toDF("a", "b") for edges, _ in levels)
    )

    extent = {"start": "min(start)", "end": "max(`end`)"}
    per_set = summarize(
        calls,
        [*_MATCH_KEY, "clique AS node", "set_id"],
        member=f"min(struct({', '.join(member_key)}))",
        n_calls="count(*)",
        **extent,
    )
    clusters = summarize(
        per_set.join(components, "node", "left"),
        [*_MATCH_KEY, "coalesce(component, node) AS cluster"],
        member="min(member)",
        n_calls="sum(n_calls)",
        n_sets="count(DISTINCT set_id)",
        **extent,
    )
    return clusters.selectExpr(
        "member.*", *_MATCH_KEY, "start", "end", "n_calls", "n_sets"
    )


def with_other_case_count(svs: DataFrame, min_overlap: float = 0.75) -> DataFrame:
    """Add ``n_other_cases``: the exact number of other cases with a matching same-type span."""
    calls = _with_clique(svs, min_overlap)
    carriers = calls.selectExpr(*_MATCH_KEY, "start", "end", "case_id").distinct()
    candidates = _join_candidate_cliques(carriers, calls, min_overlap)

    # Count each case once per span, in the largest enclosing box that the case fully matches.
    per_level = union_all(
        spans.join(
            prepare_lookup_for_join(summarize(cases, ["box"], n_cases="count(*)")),
            "box",
        )
        for cases, spans in _iter_full_matches(
            candidates, calls, ["box", "case_id"], min_overlap
        )
    )
    span_key = ["clique", "start", "end"]
    other_case_counts = summarize(per_level, span_key, n_other_cases="sum(n_cases) - 1")
    return calls.join(materialize(other_case_counts, "carriers"), span_key).drop(
        "clique"
    )
