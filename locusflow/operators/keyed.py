"""Shared join keys and skew-tolerant keyed operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.parallel import fits_broadcast, spread
from locusflow.runtime.scratch import materialize

CONTIG = ["release", "chrom"]
ALLELE_COLUMNS = [*CONTIG, "start", "reference", "alternative"]
# Join key order: Spark sorts on a prefix of the first column, so the most selective one goes first.
ALLELE_KEY = ["start", *CONTIG, "reference", "alternative"]
ALLELE_SCHEMA = (
    "release string, chrom string, start bigint, reference string, alternative string"
)
RECORD_KEY = ["file_id", "line_no"]
RECORD_ALLELE_KEY = [*RECORD_KEY, "allele_no"]
INPUT_ORDER = ["file_rank", *RECORD_KEY]

# Buckets consecutive lines of a file. Line numbers are unique, so bucket size is bounded.
LINE_BUCKET = "shiftright(line_no, 16)"

_MAX_FILTER_KEYS = 1000


def last_wins(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire last row according to ``order``.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in key)
    # The aggregation is sort-based. A leading hash of the key resolves most comparisons early.
    latest = summarize(
        rows,
        [f"xxhash64({', '.join(key)})", *key],
        winner=f"max_by(struct({value_columns}), struct({', '.join(order)}))",
    )
    return latest.selectExpr(
        *(name if name in key else f"winner.{name}" for name in rows.columns)
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric ``key`` occurs in ``keys_df``.

    A small key set becomes an IN predicate, which enables data skipping on tables clustered by
    that key. Larger sets use a semi join.
    """
    distinct_keys = keys_df.select(key).distinct()
    key_values = [row[0] for row in distinct_keys.limit(_MAX_FILTER_KEYS + 1).collect()]
    if len(key_values) > _MAX_FILTER_KEYS:
        return rows.join(distinct_keys, key, "left_semi")
    return rows.filter(f"{key} IN ({', '.join(map(str, key_values)) or 'NULL'})")


def join_by_file(rows: DataFrame, per_file: DataFrame) -> DataFrame:
    """Inner join with a table that has one row per file.

    Broadcasting that table avoids shuffling all records, so it may exceed Spark's usual broadcast
    threshold. If it is still too large, a shuffle join is used and Spark splits skewed partitions.
    """
    if fits_broadcast(per_file, allowance=4):
        per_file = per_file.hint("broadcast")
    return rows.join(per_file, "file_id")


def join_by_release(
    rows: DataFrame, per_release: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join with a table that has one row for each of the two genome releases."""
    return rows.join(per_release.hint("broadcast"), "release", how)


def distinct_alleles(rows: DataFrame) -> DataFrame:
    """Materialize the distinct alleles in ``rows`` as a scratch table and add their ``end``.

    Common alleles recur in most files of a cohort, so values that depend only on the allele are
    computed on this table and joined back.
    """
    alleles = materialize(rows.selectExpr(*ALLELE_KEY).distinct(), "alleles")
    return derive(spread(alleles, *ALLELE_KEY), end="start + length(reference) - 1")


def join_by_allele(
    rows: DataFrame, per_allele: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results computed on ``distinct_alleles`` back to the original rows.

    The results are materialized first so Spark knows whether they are small enough to broadcast.
    If not, the join gets its own shuffle, in which a skewed allele can be split across tasks.
    """
    return rows.join(materialize(per_allele, "per-allele"), ALLELE_KEY, how)


def with_row_number(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    chunk_expr: str,
    order: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number per group in parallel, ordered by ``chunk_expr``, then ``order``.

    ``chunk_expr`` is a non-null expression that splits a group into chunks of bounded size. Rows
    are numbered within their chunk; only the running total of chunk sizes spans the whole group.
    """
    chunked = derive(rows, _chunk=chunk_expr)
    key = [*partition_by, "_chunk"]
    offsets = summarize(chunked, key, _size="count(*)").selectExpr(
        *key,
        f"sum(_size) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY _chunk) - _size AS _offset",
    )
    chunk_row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    numbered = derive(chunked, _place=chunk_row_number).join(offsets, key)
    return derive(numbered, **{name: "_offset + _place"}).drop(
        "_chunk", "_offset", "_place"
    )
