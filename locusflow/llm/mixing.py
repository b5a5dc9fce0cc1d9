"""Weighted source mixing for corpora where a document may belong to several sources.

Documents with the same set of sources form a *pool*. A min-cost flow allocates words from each pool
to each source's quota while minimizing repetition. Each pool's documents are then assigned
cumulative word offsets in a seeded random order, repeated once per epoch, and each source selects
a contiguous range of those offsets.
"""

import json
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from locusflow.functions.text import quote
from locusflow.llm.quotas import compute_capped_targets, min_cost_flow
from locusflow.llm.tasks import collect_at_most, materialize_to_scratch
from locusflow.llm.words import SPACED_WORD
from locusflow.runtime.frames import derive, create_local_dataframe, summarize

Source = str | None

_PLAN_SCHEMA = (
    "pool string, pool_size bigint, n_buckets bigint, "
    "shares array<struct<source: string, source_size: bigint, target: double, "
    "low: bigint, high: bigint>>"
)
_ROW_KEY = ["pool", "doc_id", "fingerprint"]


class Mixer:
    """Computes corpus statistics once, so ``select`` and ``mix`` can be rerun with new weights.

    ``sources`` names a column holding a document's source or an array of sources. Null is a valid
    source, but documents with an empty or null array are never selected. Sizes are counts of words
    delimited by ASCII whitespace, so null or blank texts have size 0 and are never selected either.
    Duplicate rows (same ID, text and sources) each count towards sizes and are selected or dropped
    together. Other columns do not affect selection. Empty input produces empty output.

    Only one row per pool is collected to the driver. Exceeding ``max_pools`` raises an error.
    """

    def __init__(
        self, docs: DataFrame, sources: str = "source", max_pools: int = 100_000
    ):
        source_array = col(sources)
        if not isinstance(docs.select(source_array).schema[0].dataType, ArrayType):
            source_array = array(source_array)
        distinct_sources = array_distinct(
            coalesce(source_array.cast("array<string>"), array())
        )
        self._rows = docs.select(
            to_json(array_sort(distinct_sources)).alias("pool"),
            col("doc_id").cast("bigint").alias("doc_id"),
            xxhash64("text").alias("fingerprint"),
            struct("*").alias("row"),
        )
        size_expr = f"bigint(regexp_count(coalesce(row.text, ''), {quote(SPACED_WORD)})) AS size"
        self._sizes = materialize_to_scratch(
            self._rows.selectExpr(*_ROW_KEY, size_expr), "sizes"
        )
        pools = summarize(self._sizes, ["pool"], size="sum(size)", n_rows="count(*)")
        self._pools = sorted(
            collect_at_most(pools, max_pools, "different sets of sources")
        )
        self._members = [json.loads(pool.pool) for pool in self._pools]

    def source_sizes(self) -> dict[Source, int]:
        """Return the word count per source, sorted by name in code point order with null last."""
        sizes: Counter[Source] = Counter()
        for pool, pool_sources in zip(self._pools, self._members):
            sizes.update(dict.fromkeys(pool_sources, pool.size))
        return dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0])))

    def _plan(
        self, weights: Mapping[Source, float], share: float, max_epochs: int
    ) -> DataFrame:
        sizes = self.source_sizes()
        pool_sizes = [pool.size for pool in self._pools]
        targets = compute_capped_targets(
            {source: weights.get(source, 0) for source in sizes},
            {source: max_epochs * size for source, size in sizes.items()},
            share * sum(pool_sizes),
        )
        quotas = {source: round(target) for source, target in targets.items()}
        flows = min_cost_flow(pool_sizes, self._members, quotas, max_epochs)
        rows = []
        for pool, flow in zip(self._pools, flows):
            flow_offsets = zip(flow.items(), accumulate(flow.values()))
            allocations = [
                (s, sizes[s], targets[s], end - n_words, end)
                for (s, n_words), end in flow_offsets
            ]
            rows.append((pool.pool, pool.size, round(pool.n_rows**0.5), allocations))
        return create_local_dataframe(self._sizes.sparkSession, rows, _PLAN_SCHEMA)

    def _selection(
        self, weights: Mapping[Source, float], share: float, max_epochs: int, seed: int
    ) -> DataFrame:
        plan = broadcast(self._plan(weights, share, max_epochs))
        # Compute each pool's running total in two levels (across and within buckets), so each
        # window partition holds only about sqrt(n_rows) rows.
        bucketed = derive(
            self._sizes.join(plan.select("pool", "n_buckets"), "pool"),
            draw=f"xxhash64({seed}, doc_id, fingerprint)",
        ).selectExpr(*_ROW_KEY, "size", "draw", "pmod(draw, n_buckets) AS bucket")
        bucket_offsets = summarize(
            bucketed, ["pool", "bucket"], size="sum(size)"
        ).selectExpr(
            "pool",
            "bucket",
            "sum(size) OVER (PARTITION BY pool ORDER BY bucket) - size AS before",
        )
        bucket_window = "PARTITION BY pool, bucket ORDER BY draw RANGE BETWEEN"
        midpoints = derive(
            bucketed.join(bucket_offsets, ["pool", "bucket"]),
            middle=f"before + sum(size) OVER ({bucket_window} UNBOUNDED PRECEDING AND CURRENT ROW) "
            f"- (sum(size) OVER ({bucket_window} CURRENT ROW AND CURRENT ROW) + 1) DIV 2",
        )
        # In each epoch, a source gets one copy of every document whose midpoint is in its range.
        in_range = "middle + epoch * pool_size BETWEEN s.low AND s.high - 1"
        copies_expr = f"size(filter(sequence(0, {max_epochs - 1}), epoch -> size > 0 AND {in_range}))"
        usage_expr = (
            f"struct(s.source, s.source_size, s.target, {copies_expr} AS copies)"
        )
        return (
            midpoints.join(plan, "pool")
            .selectExpr(
                *_ROW_KEY, "size", f"transform(shares, s -> {usage_expr}) AS uses"
            )
            .selectExpr("*", "aggregate(uses, 0, (n, use) -> n + use.copies) AS copies")
        )

    def select(
        self,
        weights: Mapping[Source, float],
        share: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> DataFrame:
        """Compute each document's copy count for a mix of ``share`` times the corpus word count.

        Each source's target is proportional to its weight (0 if missing) and capped at
        ``max_epochs`` times its size, with the excess redistributed to other sources. Documents are
        never split and are selected at most ``max_epochs`` times, so each source meets its target
        to within one document per pool, unless overlap between sources makes the targets
        infeasible. The selection is deterministic for a given seed.

        Returns one row per input row: ``doc_id``, ``size``, ``copies`` and ``uses``. For each of
        the document's sources, ``uses`` holds the ``source``, ``source_size``, ``target`` and the
        ``copies`` attributed to that source.
        """
        return self._selection(weights, share, max_epochs, seed).drop(
            "pool", "fingerprint"
        )

    def mix(
        self,
        weights: Mapping[Source, float],
        share: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> DataFrame:
        """Repeat each input row by its copy count from ``select``, preserving all columns."""
        join_key_expr = f"struct({', '.join(_ROW_KEY)}) AS identity"
        selected = self._selection(weights, share, max_epochs, seed).filter(
            "copies > 0"
        )
        selected = materialize_to_scratch(
            selected.selectExpr(join_key_expr, "copies").distinct(), "chosen"
        )
        rows = self._rows.selectExpr(join_key_expr, "row").join(selected, "identity")
        return rows.selectExpr("row", "explode(sequence(1, copies))").select("row.*")
