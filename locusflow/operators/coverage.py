"""Read-depth tracks and coverage statistics for variants and genes."""

from pyspark.sql import DataFrame

from locusflow.functions.contigs import normalize_contig
from locusflow.functions.genotypes import format_index
from locusflow.functions.headers import sample_names
from locusflow.functions.info import info_value
from locusflow.functions.spans import shared_positions
from locusflow.functions.text import first_matching_label, let, to_double, to_long
from locusflow.operators.headers import filter_files_by_kind
from locusflow.operators.intervals import overlap_join, trim_overlaps
from locusflow.operators.keyed import CONTIG, join_by_file, last_wins
from locusflow.operators.range_totals import ContributionFn, compute_range_totals
from locusflow.runtime.frames import derive, derive_once, summarize
from locusflow.runtime.scratch import materialize

TRACK_KEY = ["set_id", "sample_name"]

_BLOCK_SHIFT = 10


def check_coverage_files(files: DataFrame) -> DataFrame:
    """Return coverage files with ``sample_names`` and ``ok``, true for single-sample files."""
    coverage_files = derive(
        filter_files_by_kind(files, "coverage"),
        sample_names=sample_names("header_lines"),
    )
    return derive(coverage_files, ok="size(sample_names) = 1")


def get_latest_coverage_tracks(files: DataFrame) -> DataFrame:
    """Return the latest valid coverage file for each set and sample."""
    valid_files = check_coverage_files(files).filter("ok")
    tracks = valid_files.selectExpr(
        "set_id",
        "get(sample_names, 0) AS sample_name",
        "release",
        "file_rank",
        "file_id",
    )
    return last_wins(tracks, TRACK_KEY, ["file_rank", "file_id"]).drop("file_rank")


def read_windows(records: DataFrame, tracks: DataFrame) -> DataFrame:
    """Parse track records into windows with depth ``cv`` and mapping quality ``mq``.

    ``rejection`` holds the reason a window is invalid, or null if it is valid.
    """

    def parse_format_double(key: str) -> str:
        index = format_index("split(format_keys, ':')", key)
        return to_double(f"get(split(get(samples, 0), ':'), {index})")

    parsed = derive_once(
        join_by_file(records, tracks),
        end=to_long(info_value("info", "END")),
        cv=parse_format_double("CV"),
        mq=parse_format_double("MQ"),
    )
    windows = parsed.selectExpr(
        "file_id",
        "line_no",
        *TRACK_KEY,
        "release",
        f"{normalize_contig('chrom')} AS chrom",
        "pos AS start",
        "end",
        "cv",
        "mq",
    )
    rejection_rules = {
        "no_end": "`end` IS NULL",
        "end_before_start": "`end` < start",
        "no_depth": "cv IS NULL",
        "no_mapping_quality": "mq IS NULL",
    }
    return derive(windows, rejection=first_matching_label(rejection_rules))


def with_mean_depth(
    calls: DataFrame, windows: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Average the sample's coverage track over the span of each row of ``calls``.

    Adds ``n_windows``, the mean depth ``track_anc`` and the rounded mean mapping quality ``amq``.
    Each window is weighted by the fraction of it that the span covers. All three columns are 0 if
    no window overlaps, and null if the sample has no track or the row is not ``depth_relevant``.
    """

    def weight_by_overlap(value: str) -> ContributionFn:
        per_position = f"{value} / (item_end - item_start + 1)"
        return (
            lambda *span: f"{per_position} * {shared_positions('item_start', 'item_end', *span)}"
        )

    join_keys = [*TRACK_KEY, "chrom"]
    sums = compute_range_totals(
        calls.filter("depth_relevant").join(tracks, TRACK_KEY, "left_semi"),
        windows.selectExpr(
            *join_keys, "start AS item_start", "`end` AS item_end", "cv", "mq"
        ),
        join_keys,
        totals={
            "weight": weight_by_overlap("1D"),
            "cv_sum": weight_by_overlap("cv"),
            "mq_sum": weight_by_overlap("mq"),
            "n_ending": lambda low, high: f"if(item_end BETWEEN {low} AND {high}, 1, 0)",
        },
        at_end={"n_running_out": "if(item_start <= `end` AND `end` < item_end, 1, 0)"},
    )
    # Floating-point error depends on summation order. Rounding it off makes results reproducible
    # and prevents a mean of exactly 42.5 from being rounded down.
    means = sums.selectExpr(
        *join_keys,
        "start",
        "end",
        "n_ending + n_running_out AS n_windows",
        "round(cv_sum / nullif(weight, 0D), 12) AS track_anc",
        "try_cast(floor(round(mq_sum / nullif(weight, 0D), 9) + 0.5D) AS INT) AS amq",
    )
    flagged_calls = calls.join(
        tracks.selectExpr(*TRACK_KEY, "true AS has_track"), TRACK_KEY, "left"
    )
    calls_with_depth = flagged_calls.join(
        materialize(means, "depths"), ["start", "end", *join_keys], "left"
    )
    return derive(
        calls_with_depth,
        **{
            name: f"if(has_track AND depth_relevant, coalesce({name}, 0), NULL)"
            for name in ("n_windows", "track_anc", "amq")
        },
    ).drop("has_track")


def gene_coverage(
    windows: DataFrame, transcripts: DataFrame, low_depth: float = 0.7
) -> DataFrame:
    """Compute exon coverage statistics for each track and each gene whose exons it overlaps.

    Positions shared by several transcripts count once and take the maximum depth of the windows
    covering them. Returns ``n_exon_bases``, ``n_measured`` (bases with a depth), ``n_low`` (bases
    with a depth below ``low_depth``) and ``mean_cv`` (mean depth of the measured bases).
    """
    gene_keys = ["release", "gene_id"]
    blocks = materialize(_build_exon_blocks(transcripts), "exons")
    clipped = summarize(
        overlap_join(
            windows,
            blocks,
            ("start", "end"),
            ("block_start", "block_end"),
            bin_shift=12,
        ),
        [*TRACK_KEY, *gene_keys, "chrom", "block_start"]
        + ["greatest(start, block_start) AS lo", "least(`end`, block_end) AS hi"],
        cv="max(cv)",
    )
    per_block = summarize(
        clipped,
        [*TRACK_KEY, *gene_keys, "chrom", "block_start"],
        parts="sort_array(collect_list(struct(lo, hi, cv)))",
    )
    depths = summarize(
        per_block.selectExpr(
            *TRACK_KEY, *gene_keys, f"inline({_max_depth_intervals('parts')})"
        ),
        [*TRACK_KEY, *gene_keys],
        n_measured="sum(hi - lo + 1)",
        n_low=f"sum(if(cv < {low_depth!r}D, hi - lo + 1, 0L))",
        mean_cv="sum(cv * (hi - lo + 1)) / sum(hi - lo + 1)",
    )
    return depths.join(
        summarize(blocks, gene_keys, n_exon_bases="sum(block_end - block_start + 1)"),
        gene_keys,
    )


def _build_exon_blocks(transcripts: DataFrame) -> DataFrame:
    """Split the union of each gene's exons into disjoint blocks, each within a single bin."""
    bins = f"sequence(shiftright(exon_start, {_BLOCK_SHIFT}), shiftright(exon_end, {_BLOCK_SHIFT}))"
    exons = transcripts.selectExpr(*CONTIG, "gene_id", "inline_outer(exons)")
    group_keys = [*CONTIG, "gene_id", "bin"]
    blocks = summarize(
        exons.selectExpr("*", f"explode({bins}) AS bin"),
        [
            *group_keys,
            f"greatest(exon_start, shiftleft(bin, {_BLOCK_SHIFT})) AS block_start",
        ],
        block_end=f"max(least(exon_end, shiftleft(bin + 1, {_BLOCK_SHIFT}) - 1))",
    )
    return trim_overlaps(blocks, group_keys, "block_start", "block_end").drop("bin")


def _max_depth_intervals(intervals: str) -> str:
    """Build SQL that splits sorted intervals into disjoint ones, each with its maximum depth."""
    is_disjoint = f"size(filter({intervals}, (part, i) -> part.lo <= get({intervals}, i - 1).hi)) = 0"
    boundaries = f"sort_array(array_union({intervals}.lo, transform({intervals}, part -> part.hi + 1)))"
    max_depth = (
        f"array_max(filter({intervals}, part -> part.lo <= cut AND cut <= part.hi).cv)"
    )
    subinterval = f"struct(cut AS lo, get(cuts, i + 1) - 1 AS hi, {max_depth} AS cv)"
    subintervals = let(f"transform(cuts, (cut, i) -> {subinterval})", cuts=boundaries)
    return f"if({is_disjoint}, {intervals}, filter({subintervals}, part -> part.cv IS NOT NULL))"
