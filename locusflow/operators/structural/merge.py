"""Merge duplicate calls of the same event from multiple SV callers.

Calls are deduplicated greedily in merge order: by file, then position. A call is a duplicate if it
matches an earlier kept call; otherwise it is kept. Unlike clustering, this is not transitive. If A
matches B and B matches C, but A does not match C, then A and C are both kept.

The rule is sequential, but only among nearby calls. Calls are therefore first partitioned into
*islands* (as in gaps-and-islands), with no matches between them. Nearly all islands are small and
are resolved in a single step.

Large islands are resolved iteratively. Each pass applies the rule to small regions in parallel,
removes calls that match a newly kept call, and leaves the rest for the next pass. The first pass
uses grid cells and keeps every call with no earlier match, regardless of call density. Only real
conflicts remain, such as chains of calls that each match the next. Later passes resolve these
within genomic blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from locusflow.functions.spans import join_bin, join_bins, reciprocal_overlap
from locusflow.functions.text import let
from locusflow.operators.structural.describe import IS_POINT
from locusflow.operators.structural.grid import (
    grid_cell,
    overlap_tolerance,
    candidate_cells,
)
from locusflow.options import SvOptions
from locusflow.runtime.frames import derive, derive_once, summarize, union_all
from locusflow.runtime.parallel import prepare_lookup_for_join
from locusflow.runtime.scratch import materialize

MERGE_ORDER = "struct(file_rank, file_id, start, `end`, line_no, is_mate, allele_no)"

# Calls can match only if all of these columns are equal.
_MERGE_KEY = ["set_id", "chrom", "sv_type", "chromosome2", "_orientation"]
_IS_MERGE_CANDIDATE = " AND ".join(
    ["multi_caller", *(f"{name} IS NOT NULL" for name in _MERGE_KEY)]
)
# Columns that the merge reads and therefore carries through with each call.
_PASSTHROUGH_COLUMNS = {
    *("set_id", "file_rank", "file_id", "line_no", "allele_no", "is_mate", "sv_uuid"),
    *("sv_type", "chrom", "start", "end", "chromosome2", "pos2", "pe_orientation"),
}
_ISLAND_KEY = [*_MERGE_KEY, "_share", "_by_start", "_by_pos2"]
_BLOCK_SHIFT = 22
# Maximum calls per region in one pass, earliest first. Spark applies limits of up to 1000 both
# before and after the shuffle, so a dense locus is never collected into a single task.
_CALLS_PER_CELL, _CALLS_PER_BLOCK = 100, 1000
# Each merge key group is sorted in one task to find its islands, and each island is collected into
# one row. Groups and islands above these limits fall back to the grid.
_CALLS_PER_KIND, _CALLS_PER_ISLAND = 10_000, 100


@dataclass(frozen=True)
class _RegionExpressions:
    """SQL for the ``home`` region of ``_call`` and the ``visited`` regions that may hold a match."""

    home: str
    visited: str
    calls_per_pass: int


@dataclass(frozen=True)
class _MatchExpressions:
    """Build SQL to match call structs of ``turn`` (merge order), ``start``, ``pos2`` and ``id``."""

    min_overlap: float
    max_distance: int

    def slack(self, call: str, length_factor: float = 1.0) -> str:
        length = f"({call}.pos2 - {call}.start + 1) * {length_factor!r}D"
        return f"if({IS_POINT}, {self.max_distance}D, {overlap_tolerance(length, self.min_overlap)})"

    def reach(self, call: str) -> str:
        return f"(CAST({self.slack(call)} AS BIGINT) + 1)"

    def matches(self, a: str, b: str) -> str:
        max_offset = f"greatest(abs({a}.start - {b}.start), abs({a}.pos2 - {b}.pos2))"
        meets_overlap = f"{self._overlap(a, b)} >= {self.min_overlap!r}D"
        return f"if({IS_POINT}, {max_offset} <= {self.max_distance}, {meets_overlap})"

    def distance(self, a: str, b: str) -> str:
        total_offset = f"abs({a}.start - {b}.start) + abs({a}.pos2 - {b}.pos2)"
        return f"if({IS_POINT}, double({total_offset}), -{self._overlap(a, b)})"

    def survivor(self, call: str, kept: str) -> str:
        earlier_matches = (
            f"filter({kept}, r -> r.turn < {call}.turn AND {self.matches('r', call)})"
        )
        sort_key = f"struct({self.distance('r', call)} AS distance, r.start, r.pos2, r.id AS id)"
        return f"array_min(transform({earlier_matches}, r -> {sort_key})).id"

    def cells(self) -> _RegionExpressions:
        ratio = self.min_overlap
        tolerance = self.slack("_call")
        search_cells = candidate_cells(
            ("_call.start", "_call.start"),
            ("_call.pos2", "_call.pos2"),
            tolerance,
            (self.slack("_call", ratio), self.slack("_call", 1 / ratio)),
        )
        return _RegionExpressions(
            grid_cell("_call.start", "_call.pos2", tolerance),
            search_cells,
            _CALLS_PER_CELL,
        )

    def blocks(self) -> _RegionExpressions:
        radius = self.reach("_call")
        search_bins = join_bins(
            f"_call.start - {radius}", f"_call.start + {radius}", _BLOCK_SHIFT
        )
        return _RegionExpressions(
            join_bin("_call.start", _BLOCK_SHIFT), search_bins, _CALLS_PER_BLOCK
        )

    @staticmethod
    def _overlap(a: str, b: str) -> str:
        return reciprocal_overlap(f"{a}.start", f"{a}.pos2", f"{b}.start", f"{b}.pos2")


def multi_caller_sets(sv_files: DataFrame) -> DataFrame:
    """Return the sets with at least two accepted SV files. Only these are merged."""
    counts = summarize(sv_files.filter("ok"), ["set_id"], n_files="count(*)")
    return counts.filter("n_files > 1").selectExpr("set_id", "true AS multi_caller")


def merge_calls(svs: DataFrame, sv_files: DataFrame, options: SvOptions) -> DataFrame:
    """Add ``kept``, ``survivor_uuid`` and ``multi_caller`` to SVs with assigned IDs.

    Spans match if their reciprocal overlap is at least ``options.min_overlap``. Breakends and
    insertions match if both loci are within twice ``options.breakend_radius``. A duplicate's
    survivor is the most similar earlier kept call; a kept call is its own survivor. ``svs`` is read
    more than once and should be materialized.

    If ``svs`` has only passthrough columns, rows are rebuilt directly from the merge result. Wider
    inputs are joined back to the result, which costs another full shuffle on large tables.
    """
    radius = options.breakend_radius
    matching = _MatchExpressions(
        options.min_overlap, -1 if radius is None else 2 * radius
    )
    calls = derive(
        svs.join(
            prepare_lookup_for_join(multi_caller_sets(sv_files)), "set_id", "left"
        ),
        multi_caller="multi_caller IS NOT NULL",
    )
    is_passthrough = _PASSTHROUGH_COLUMNS.issuperset(svs.columns)
    fields = f"{MERGE_ORDER} AS turn, start, pos2, sv_uuid AS id"
    packed = derive(
        calls,
        _orientation="coalesce(pe_orientation, '')",
        _call=(
            f"struct({fields}, pe_orientation)"
            if is_passthrough
            else f"struct({fields})"
        ),
    )
    resolved = _resolve_survivors(
        packed.filter(_IS_MERGE_CANDIDATE).select(*_MERGE_KEY, "_call"),
        matching,
        is_passthrough,
    )
    if is_passthrough:
        call_columns = [
            "_call.turn.*",
            "_call.pos2",
            "_call.pe_orientation",
            "_call.id AS sv_uuid",
        ]
        candidates = resolved.selectExpr(
            *_MERGE_KEY, *call_columns, "survivor_uuid", "true AS multi_caller"
        )
        merged = union_all(
            [candidates, packed.filter(f"NOT ({_IS_MERGE_CANDIDATE})").drop("_call")]
        )
    else:
        duplicates = resolved.selectExpr(
            "set_id", "_call.id AS sv_uuid", "survivor_uuid"
        )
        merged = calls.join(duplicates, ["sv_uuid", "set_id"], "left")
    return merged.selectExpr(
        *(f"`{name}`" for name in calls.columns),
        "coalesce(survivor_uuid, sv_uuid) AS survivor_uuid",
        "coalesce(survivor_uuid, sv_uuid) = sv_uuid AS kept",
    )


def _resolve_survivors(
    calls: DataFrame, matching: _MatchExpressions, include_all: bool
) -> DataFrame:
    """Return one row per duplicate call, with its ``survivor_uuid``.

    With ``include_all``, also return repeated input rows and kept calls. Kept calls have a null
    ``survivor_uuid``.
    """
    island_calls = _assign_islands(calls, matching)
    members = "collect_list(_call)"
    row_filter = "true"
    if not include_all:
        island_calls = island_calls.filter("_size > 1")
        members = f"array_distinct({members})"
        row_filter = "survivor_uuid IS NOT NULL"
    islands = summarize(
        island_calls,
        [
            *_ISLAND_KEY,
            f"if(_size > {_CALLS_PER_ISLAND}, _call.id, NULL) AS crowded_id",
        ],
        queue=f"sort_array({members})",
    )
    kept = f"""aggregate(queue, slice(queue, 1, 0), (kept, next) -> if(
        exists(kept, k -> {matching.matches("k", "next")}), kept, concat(kept, array(next))))"""
    result_struct = (
        f"struct(c AS _call, {matching.survivor('c', 'kept')} AS survivor_uuid)"
    )
    result_array = let(f"transform(queue, c -> {result_struct})", kept=kept)
    exploded = islands.selectExpr(
        *_MERGE_KEY, "crowded_id IS NOT NULL AS crowded", f"inline({result_array})"
    )
    island_results = materialize(exploded.filter(f"crowded OR {row_filter}"), "islands")

    columns = [*_MERGE_KEY, "_call", "survivor_uuid"]
    results = [island_results.filter("NOT crowded").select(*columns)]
    unresolved = island_results.filter("crowded").select(*_MERGE_KEY, "_call")
    if not unresolved.isEmpty():
        with_candidates = _with_match_candidates(
            unresolved, _select_surviving_calls(unresolved, matching), matching
        )
        assigned = derive_once(
            with_candidates, survivor_uuid=matching.survivor("_call", "_rivals")
        )
        results.append(
            materialize(assigned.filter(row_filter).select(*columns), "assigned")
        )
    return union_all(results)


def _assign_islands(calls: DataFrame, matching: _MatchExpressions) -> DataFrame:
    """Add the ``_ISLAND_KEY`` columns and the island's ``_size``.

    Along either position, a new island starts when a call is outside the search radius of all
    preceding calls. A merge key group too large for one task is treated as a single island and
    salted with ``_share`` to spread its calls across tasks.
    """
    skewed_keys = summarize(calls, _MERGE_KEY, _size="count(*)").filter(
        f"_size > {_CALLS_PER_KIND}"
    )
    calls = derive(
        calls.join(materialize(skewed_keys, "large-kinds"), _MERGE_KEY, "left"),
        _share="if(_size IS NULL, 0, hash(_call.id))",
    )
    partition_key = ", ".join([*_MERGE_KEY, "_share"])
    for position in ("start", "pos2"):
        window = f"PARTITION BY {partition_key} ORDER BY _at ROWS BETWEEN UNBOUNDED PRECEDING AND"
        calls = derive(calls, _at=f"_call.{position}", _reach=matching.reach("_call"))
        calls = derive(
            calls, _gap=f"_at > max(double(_at) + _reach) OVER ({window} 1 PRECEDING)"
        )
        calls = derive(
            calls, **{f"_by_{position}": f"count_if(_gap) OVER ({window} CURRENT ROW)"}
        )
        partition_key += f", _by_{position}"
    return derive(
        calls, _size=f"coalesce(_size, count(*) OVER (PARTITION BY {partition_key}))"
    )


def _select_surviving_calls(calls: DataFrame, matching: _MatchExpressions) -> DataFrame:
    # Deduplicate calls with identical coordinates, since only the earliest can be kept.
    dedup_key = [*_MERGE_KEY, "_call.start AS start", "_call.pos2 AS pos2"]
    pending = summarize(calls, dedup_key, _call="min(_call)").drop("start", "pos2")
    kept_per_pass = []
    while True:
        regions = matching.blocks() if kept_per_pass else matching.cells()
        pass_result = materialize(_sweep(pending, matching, regions), "kept")
        kept_per_pass.append(pass_result.filter("_call IS NOT NULL").drop("unsettled"))
        if pass_result.filter("unsettled").isEmpty():
            return union_all(kept_per_pass)
        has_match = f"exists(_rivals, r -> {matching.matches('r', '_call')})"
        remaining = _with_match_candidates(pending, kept_per_pass[-1], matching).filter(
            f"{has_match} IS NOT TRUE"
        )
        pending = materialize(remaining.drop("_rivals"), "pending")
        if pending.isEmpty():
            return union_all(kept_per_pass)


def _sweep(
    pending: DataFrame, matching: _MatchExpressions, regions: _RegionExpressions
) -> DataFrame:
    """Run one deduplication pass within each region and return the confirmed survivors.

    Each call has one home region and is replicated to every other region that may hold a match. A
    region therefore sees all matches for its own calls, but not for the replicas. A call is
    confirmed (``sure``) if it is in its home region and matches no earlier call that may be kept.
    """
    region_key = [*_MERGE_KEY, "region"]
    limit = regions.calls_per_pass
    earliest_calls = derive(
        pending.selectExpr("*", f"explode({regions.visited}) AS region"),
        place=f"row_number() OVER (PARTITION BY {', '.join(region_key)} ORDER BY _call)",
    ).filter(f"place <= {limit}")
    entry = (
        f"struct(place, _call AS call, {regions.home} = region AS home, false AS sure)"
    )
    queues = summarize(
        earliest_calls, region_key, queue=f"sort_array(collect_list({entry}))"
    )

    is_match = matching.matches("s.call", "next.call")
    candidate_survivors = f"""aggregate(queue, slice(queue, 1, 0), (standing, next) -> if(
        exists(standing, s -> s.sure AND {is_match}),
        standing,
        concat(standing, array(struct(next.place AS place, next.call AS call, next.home AS home,
            next.home AND NOT exists(standing, s -> NOT s.sure AND {is_match}) AS sure)))))"""
    region_results = derive(
        derive(queues, standing=candidate_survivors),
        unsettled=f"size(queue) = {limit} OR exists(standing, s -> s.home AND NOT s.sure)",
        sure_calls="filter(standing, s -> s.sure).call",
    )
    return region_results.selectExpr(
        *_MERGE_KEY, "unsettled", "explode_outer(sure_calls) AS _call"
    )


def _with_match_candidates(
    calls: DataFrame, kept: DataFrame, matching: _MatchExpressions
) -> DataFrame:
    """Add ``_rivals``: the kept calls close enough to match, or null if there are none.

    Kept calls do not match each other, so each grid cell has only a few candidates.
    """
    cells = matching.cells()
    join_key = [*_MERGE_KEY, "_cell"]
    replicated = kept.selectExpr("*", f"explode({cells.visited}) AS _cell")
    candidates = summarize(replicated, join_key, _rivals="collect_list(_call)")
    binned_calls = derive(calls, _cell=cells.home)
    return binned_calls.join(
        prepare_lookup_for_join(candidates), join_key, "left"
    ).drop("_cell")


def collect_survivor_sources(merged: DataFrame, source_column: str) -> DataFrame:
    """Return each kept SV's duplicate count (``n_absorbed``) and distinct ``sources``.

    ``sources`` collects ``source_column``, such as the caller or its label, from the SV and its
    duplicates. Values are listed in merge order, so the survivor's own comes first.
    """
    per_source = summarize(
        merged,
        ["set_id", "survivor_uuid AS sv_uuid", f"{source_column} AS source"],
        turn=f"min({MERGE_ORDER})",
        n_calls="count(*)",
    )
    return summarize(
        per_source,
        ["set_id", "sv_uuid"],
        sources="sort_array(collect_list(struct(turn, source))).source",
        n_absorbed="sum(n_calls) - 1",
    )
